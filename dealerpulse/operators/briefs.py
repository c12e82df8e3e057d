"""Visit-brief preparation: the inputs of a per-dealer brief for a hosted model,
and the typing of the model's replies.

All of it runs for every dealer in one job; the model call itself happens
outside this library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import json_object, trimmed
from dealerpulse.functions.frames import category_list
from dealerpulse.operators.profiles import BRIEF_EXCLUDED
from dealerpulse.operators.visits import parse_body
from dealerpulse.sources.schemas import PITCH, TOP_ISSUES

# KPI metadata documents in guidance order (position 1 first).
GUIDANCE_ORDER = (
    "mom_decline", "high_turnover_low_activity", "sale_revenue_vs_target", "purchase_revenue_vs_target",
    "abc_segmentation", "customer_trend", "revenue_yoy",
)
# Money units named in guidance.
MONEY_UNITS = ("EUR", "GBP", "USD")
NO_VISIT = "No previous submitted visit is on record for this dealer."

FORM_DATA = (
    "topics_discussed string, biggest_challenge string, biggest_opportunity string, overall_status string, "
    "contact_met string, visit_notes string, competitor_activity struct<observed:boolean,comment:string>, "
    "actions_agreed array<string>"
)
METADATA = (
    "reporting_period_logic map<string,string>, metrics map<string,struct<description:string,unit:string>>, "
    "llm_instructions array<string>"
)


def top_mix_gaps(mix: DataFrame, categories: DataFrame, top_n: int = 5, min_benchmark: float = 1.0) -> DataFrame:
    """Per (dealer, country): the ``top_n`` largest positive mix gaps ('opportunity')
    and most negative ('risk'), among categories whose country share is at least
    ``min_benchmark``.  Windows cover one dealer's categories at most."""
    cats = category_list(categories)
    order_of = F.create_map(*[x for c in cats for x in (F.lit(c.label), F.lit(c.order))])
    gap = F.col("gap_pct")
    candidates = mix.filter(
        (F.col("country_benchmark_mix_pct") >= min_benchmark) & gap.isNotNull() & (gap != 0)
    ).withColumn("kind", F.when(gap > 0, "opportunity").otherwise("risk")).withColumn(
        "o", order_of[F.col("aftersales_category")]
    )
    strength = F.when(F.col("kind") == "opportunity", -gap).otherwise(gap)
    rank = F.row_number().over(Window.partitionBy("dealer_code", "country", "kind").orderBy(strength.asc(), F.col("o").asc()))
    return candidates.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top_n).select(
        "dealer_code", "country", "kind", "rank", "aftersales_category", "gap_pct", "dealer_mix_pct",
        "country_benchmark_mix_pct",
    )


def top_cross_sell_gaps(basket_gaps: DataFrame, top_n: int = 6, min_baskets: int = 10, min_gap: float = 2.0) -> DataFrame:
    """Per dealer the ``top_n`` largest co-ordering gaps with enough antecedent baskets, in ordering terms."""
    kept = basket_gaps.filter(
        (F.col("confidence_gap_pct") >= min_gap) & (F.coalesce(F.col("dealer_antecedent_baskets"), F.lit(0)) >= min_baskets)
    )
    rank = F.row_number().over(Window.partitionBy("dealer_code").orderBy(
        F.col("confidence_gap_pct").desc(), F.col("antecedent_category").asc(), F.col("below_benchmark_category").asc()
    ))
    return kept.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top_n).select(
        "dealer_code", "rank",
        F.col("antecedent_category").alias("ordered_category"),
        F.col("below_benchmark_category").alias("missing_category"),
        F.col("confidence_gap_pct").alias("co_order_gap_pct"),
        F.col("country_confidence_pct").alias("country_co_order_pct"),
        F.col("dealer_confidence_pct").alias("dealer_co_order_pct"),
        F.col("dealer_antecedent_baskets").alias("dealer_antecedent_orders"),
    )


def last_visit_digest(profiles: DataFrame, last_visits: DataFrame) -> DataFrame:
    """Per profiled dealer, a digest of its last submitted visit capture, with defaults for missing parts."""
    visits = last_visits.select(
        "dealer_code", "visit_id", "visit_date", "submitted_by", F.from_json("form_data", FORM_DATA).alias("f"),
        F.lit(True).alias("has_visit"),
    )
    joined = profiles.select("dealer_code").join(visits, "dealer_code", "left")
    has = F.coalesce(F.col("has_visit"), F.lit(False))
    f = F.col("f")
    actions = F.when(F.coalesce(F.size(f["actions_agreed"]), F.lit(0)) > 0, F.array_join(f["actions_agreed"], "; "))
    competitor = F.when(
        F.coalesce(f["competitor_activity"]["observed"], F.lit(False)), f["competitor_activity"]["comment"]
    ).otherwise(F.lit("None observed"))
    cols = {
        "visit_date": F.coalesce(F.col("visit_date"), F.lit("unknown")),
        "submitted_by": F.coalesce(F.col("submitted_by"), F.lit("unknown")),
        "overall_status": f["overall_status"],
        "competitor_note": competitor,
        "actions": F.coalesce(actions, F.lit("None recorded")),
    }

    def line(label: str, value: Column) -> Column:
        return F.concat(F.lit(label + ": "), F.coalesce(value, F.lit("not recorded")))

    digest = F.concat_ws(
        "\n",
        F.concat(F.lit("Last submitted visit "), F.col("visit_id"), F.lit(" on "), cols["visit_date"],
                 F.lit(" by "), cols["submitted_by"]),
        line("Overall status", cols["overall_status"]),
        line("Contact met", f["contact_met"]),
        line("Topics discussed", f["topics_discussed"]),
        line("Biggest challenge", f["biggest_challenge"]),
        line("Biggest opportunity", f["biggest_opportunity"]),
        line("Competitor activity", cols["competitor_note"]),
        line("Actions agreed", cols["actions"]),
        line("Notes", f["visit_notes"]),
    )
    return joined.select(
        "dealer_code", has.alias("has_visit"),
        F.when(has, F.col("visit_id")).alias("visit_id"),
        *[F.when(has, v).alias(k) for k, v in cols.items()],
        F.when(has, digest).otherwise(F.lit(NO_VISIT)).alias("digest"),
    )


def kpi_guidance(metadata: DataFrame, order: Sequence[str] = GUIDANCE_ORDER) -> DataFrame:
    """One guidance block per KPI with notes: period lines, money units and notes, in a fixed order."""
    position = F.create_map(*[x for i, name in enumerate(order, 1) for x in (F.lit(name), F.lit(i))])
    doc = F.from_json("document", METADATA)
    is_object = json_object(F.col("document")).isNotNull()
    parsed = metadata.filter(F.col("kpi_name").isin(list(order))).select("kpi_name", is_object.alias("ok"), doc.alias("d"))
    units = F.filter(
        F.transform(F.map_values(F.col("d.metrics")), lambda m: m["unit"]), lambda u: u.isin(*MONEY_UNITS)
    )
    return parsed.filter(F.col("ok") & (F.coalesce(F.size("d.llm_instructions"), F.lit(0)) > 0)).select(
        position[F.col("kpi_name")].cast("int").alias("position"),
        "kpi_name",
        F.transform(F.map_entries(F.coalesce(F.col("d.reporting_period_logic"), F.create_map().cast("map<string,string>"))),
                    lambda e: F.concat(e["key"], F.lit(": "), e["value"])).alias("period_lines"),
        F.array_sort(F.array_distinct(F.coalesce(units, F.array().cast("array<string>")))).alias("units"),
        F.col("d.llm_instructions").alias("notes"),
    )


def guidance_text(guidance: DataFrame) -> str:
    """The guidance blocks as one text, for embedding in every brief context.

    The metadata table holds one document per KPI (a fixed handful of rows),
    so it is brought to the driver once and broadcast as a literal.
    """
    blocks = []
    for row in guidance.orderBy("position").collect():
        parts = [f"[{row['kpi_name']}]"]
        parts += [f"period {line}" for line in row["period_lines"] or []]
        if row["units"]:
            parts.append("money units: " + ", ".join(row["units"]))
        parts += [f"note: {n}" for n in row["notes"] or []]
        blocks.append("\n".join(parts))
    return "\n\n".join(blocks)


def brief_context(profiles: DataFrame, peers: DataFrame, mix_gaps: DataFrame, cross_sell: DataFrame,
                  visits: DataFrame, guidance: str, include_basket: bool = False) -> DataFrame:
    """One model-ready brief context per profiled dealer.

    Per-dealer lists (peers, gaps) are bounded by the category list; the text is
    assembled with ``to_json`` and ``concat_ws`` on the executors.
    """
    kpi_fields = [f for f in profiles.schema["kpis"].dataType.fieldNames() if f not in BRIEF_EXCLUDED]
    peer = peers.groupBy("dealer_code").agg(
        F.min("peer_match").alias("peer_match"),
        F.array_sort(F.collect_list(F.struct("aftersales_category", "avg_sales_per_dealer", "median_sales_per_dealer",
                                             "avg_customers_per_dealer"))).alias("peers"),
    )
    gaps = mix_gaps.groupBy("dealer_code").agg(
        F.count_if(F.col("kind") == "opportunity").cast("int").alias("mix_opportunities"),
        F.count_if(F.col("kind") == "risk").cast("int").alias("mix_risks"),
        F.array_sort(F.collect_list(F.struct("kind", "rank", "aftersales_category", "gap_pct"))).alias("gaps"),
    )
    cross = cross_sell.groupBy("dealer_code").agg(
        F.count(F.lit(1)).cast("int").alias("cross_sell_rows"),
        F.array_sort(F.collect_list(F.struct("rank", "ordered_category", "missing_category", "co_order_gap_pct"))).alias("cross"),
    )
    rows = (
        profiles.join(peer, "dealer_code", "left")
        .join(gaps, "dealer_code", "left")
        .join(cross, "dealer_code", "left")
        .join(visits.select("dealer_code", "has_visit", "digest"), "dealer_code", "left")
    )
    sections = F.filter("kpi_sections", lambda s: ~s.isin(*BRIEF_EXCLUDED))
    cross_count = F.coalesce(F.col("cross_sell_rows"), F.lit(0)) if include_basket else F.lit(0)
    kpis = F.to_json(F.struct(*[F.col(f"kpis.{f}").alias(f) for f in kpi_fields])) if kpi_fields else F.lit("{}")
    text_parts = [
        F.concat(F.lit("Dealer: "), F.col("dealer_code"), F.lit(" "), F.coalesce(F.col("dealer_name"), F.lit(""))),
        F.concat(F.lit("Run date: "), F.col("run_date")),
        F.concat(F.lit("KPI sections: "), F.array_join(sections, ", ")),
        F.concat(F.lit("KPIs: "), kpis),
        F.concat(F.lit("Peer benchmark ("), F.coalesce(F.col("peer_match"), F.lit("none")), F.lit("): "),
                 F.coalesce(F.to_json("peers"), F.lit("[]"))),
        F.concat(F.lit("Category mix gaps: "), F.coalesce(F.to_json("gaps"), F.lit("[]"))),
    ]
    if include_basket:
        text_parts.append(F.concat(F.lit("Cross-sell gaps: "), F.coalesce(F.to_json("cross"), F.lit("[]"))))
    text_parts += [
        F.concat(F.lit("Last visit:\n"), F.coalesce(F.col("digest"), F.lit(NO_VISIT))),
        F.concat(F.lit("Guidance:\n"), F.lit(guidance)),
    ]
    return rows.select(
        "dealer_code", "run_date", "dealer_name",
        sections.alias("kpi_sections"),
        F.coalesce(F.col("peer_match"), F.lit("none")).alias("peer_match"),
        F.coalesce(F.col("mix_opportunities"), F.lit(0)).alias("mix_opportunities"),
        F.coalesce(F.col("mix_risks"), F.lit(0)).alias("mix_risks"),
        cross_count.cast("int").alias("cross_sell_count"),
        F.coalesce(F.col("has_visit"), F.lit(False)).alias("has_last_visit"),
        F.concat_ws("\n\n", *text_parts).alias("context"),
    )


REPLY_SCHEMA = f"summary string, pitch {PITCH.simpleString()}, top_issues {TOP_ISSUES.simpleString()}"


def parse_brief_responses(replies: DataFrame) -> DataFrame:
    """Type model replies into insight records with a status instead of failing.

    status: ``truncated`` (stopped at the token limit), ``malformed`` (no JSON
    object after removing a code fence), ``empty_pitch`` or ``ok``.
    """
    text = trimmed(F.array_join(F.transform(F.filter("content", lambda b: b["type"] == "text"), lambda b: b["text"]), ""))
    with_text = replies.withColumn("text", text)
    fenced = F.col("text").startswith("```")
    inner = F.regexp_replace(F.element_at(F.split(F.col("text"), "```", -1), 2), "^json", "")
    candidate = trimmed(F.when(fenced, F.coalesce(inner, F.lit(""))).otherwise(F.col("text")))
    parsed = with_text.withColumn("candidate", candidate).withColumn(
        "is_object", json_object(F.col("candidate")).isNotNull()
    ).withColumn("obj", F.from_json("candidate", REPLY_SCHEMA))
    status = (
        F.when(F.coalesce(F.col("stop_reason") == "max_tokens", F.lit(False)), "truncated")
        .when(~F.col("is_object"), "malformed")
        .when(F.coalesce(F.size("obj.pitch"), F.lit(0)) <= 0, "empty_pitch")
        .otherwise("ok")
    )
    valid = status.isin("ok", "empty_pitch")
    return parsed.select(
        "reply_id", "dealer_code", "run_date", status.alias("status"),
        F.when(valid, F.col("obj.summary")).alias("summary"),
        F.when(valid, F.col("obj.pitch")).alias("pitch"),
        F.when(valid, F.col("obj.top_issues")).alias("top_issues"),
    )


def submitted_captures(changes: DataFrame) -> DataFrame:
    """Capture writes whose body is a JSON object with status exactly ``submitted``, keyed by dealer."""
    doc = F.col("doc")
    return (
        parse_body(changes.filter(F.col("target") == "capture"))
        .filter(doc.isNotNull() & (doc["status"] == "submitted"))
        .select(F.coalesce(doc["dealer_code"], F.col("path_dealer_code")).alias("dealer_code"), "received_at", "seq")
    )


def stale_briefs(profiles: DataFrame, briefs: DataFrame, changes: DataFrame, run_date: str) -> DataFrame:
    """Profiled dealers whose stored brief must be regenerated, with the first reason that applies:
    ``no_brief``, ``old_run`` or ``new_capture`` (a submitted capture received after the brief).

    Captures are reduced to each dealer's latest receipt before the join, so
    the join runs on dealer-grain rows whatever a single dealer's share of
    the changelog.
    """
    stored = briefs.select(
        "dealer_code", F.col("run_date").alias("stored_run_date"), "generated_at", F.lit(True).alias("has_brief")
    )
    latest_capture = submitted_captures(changes).groupBy("dealer_code").agg(F.max("received_at").alias("last_capture"))
    newer = (
        latest_capture.join(stored, "dealer_code")
        .filter(F.col("last_capture") > F.col("generated_at"))
        .select("dealer_code", F.lit(True).alias("new_capture"))
    )
    reason = (
        F.when(F.col("has_brief").isNull(), "no_brief")
        .when(~F.col("stored_run_date").eqNullSafe(F.lit(run_date)), "old_run")
        .when(F.coalesce(F.col("new_capture"), F.lit(False)), "new_capture")
    )
    return (
        profiles.select("dealer_code").join(stored, "dealer_code", "left").join(newer, "dealer_code", "left")
        .select("dealer_code", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def brief_lookup(profiles: DataFrame, briefs: DataFrame, changes: DataFrame, run_date: str, codes: Sequence[str] | None = None) -> DataFrame:
    """The stored briefs, unchanged, of profiled dealers whose brief is still valid: those that ``stale_briefs`` does not list.

    ``codes`` limits the dealers, by exact text; a repeated code counts once.
    """
    asked = profiles.select("dealer_code", "run_date")
    if codes is not None:
        asked = asked.where(F.col("dealer_code").isin(list(codes)))
    current = asked.distinct().where(F.col("run_date") == run_date).select("dealer_code")
    stale = stale_briefs(current, briefs, changes, run_date)
    return briefs.join(current, "dealer_code", "left_semi").join(stale, "dealer_code", "left_anti")
