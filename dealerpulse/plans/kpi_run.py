"""The scheduled KPI run: eleven sections, summaries, profiles and the report, published under one run id."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.config import SECTIONS
from dealerpulse.functions.exprs import in_scope
from dealerpulse.functions.frames import category_list
from dealerpulse.functions.months import add_months, month_start
from dealerpulse.operators import (
    basket,
    decline,
    mix,
    profiles,
    rollups,
    segmentation,
    summaries,
    targets,
    turnover,
    yoy,
)
from dealerpulse.session import stored
from dealerpulse.sources import snapshots, versioned
from dealerpulse.sources.tables import SalesTables

log = logging.getLogger(__name__)


def benchmark_window(as_of: date) -> tuple[date, date]:
    """The benchmark window of a reporting date: the 13 months before as_of's month."""
    end = month_start(as_of)
    return add_months(end, -13), end


class KpiRun:
    """Lazily built KPI sections of one reporting date, sharing their common pieces.

    Shared dealer-grain frames (attribute sets, latest attributes, the long
    decline figures) are stored once and reused by every section that
    needs them; fact-scale scans stay separate because each reads its own
    date range, which the scan prunes.  With ``share=False`` nothing is
    stored: for a single section, or for a part of many.
    """

    def __init__(self, tables: SalesTables, as_of: date = config.AS_OF,
                 scope: Sequence[str] | None = config.SCOPE, share: bool = True) -> None:
        self.t = tables
        self.share = share
        self.categories = category_list(tables.categories)
        self.as_of = as_of
        self.scope = scope
        self.start, self.end = benchmark_window(as_of)
        self._shared: dict[str, DataFrame] = {}
        self._anchor: date | None = None
        self._locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)

    def _keep(self, name: str, build) -> DataFrame:
        with self._locks[name]:
            if name not in self._shared:
                self._shared[name] = stored(build(), name) if self.share else build()
            return self._shared[name]

    def materialize_shared(self, workers: int = 4) -> None:
        """Compute the shared frames once, in parallel jobs, before the sections read them."""
        frames = [self.attr_sets, self.latest_attrs, self.mom_long, self.basket_gaps, self.category_mix]
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(lambda build: build(), frames))
        self.anchor()

    @property
    def dedup(self) -> bool:
        return self.t.lines_deduplicated

    def attr_dates(self) -> DataFrame:
        """The one pass over the lines of all dates; what needs only attributes and latest dates starts from it."""
        return self._keep("attr_dates", lambda: rollups.attribute_dates(self.t.lines))

    def attr_sets(self) -> DataFrame:
        return self._keep("attr_sets", lambda: rollups.attribute_sets(self.attr_dates()))

    def latest_attrs(self) -> DataFrame:
        return self._keep("latest_attrs", lambda: rollups.dealer_latest_attrs(self.attr_dates()))

    def mom_long(self) -> DataFrame:
        return self._keep("mom_long", lambda: decline.mom_decline_long(
            self.t.lines, self.categories, self.as_of, self.scope, self.dedup))

    def basket_gaps(self) -> DataFrame:
        return self._keep("basket_gaps", lambda: basket.build_basket_gaps(
            self.t.orders, self.t.dealers, self.attr_dates(), self.start, self.end))

    def category_mix(self) -> DataFrame:
        return self._keep("category_mix", lambda: mix.build_category_mix(
            self.t.lines, self.categories, self.start, self.end, self.dedup))

    def anchor(self) -> date:
        with self._locks["anchor"]:
            if self._anchor is None:
                self._anchor = turnover.turnover_anchor(self.t.lines)
            return self._anchor

    def section(self, name: str) -> DataFrame:
        t, a, s = self.t, self.as_of, self.scope
        if name == "abc_segmentation":
            return segmentation.abc_segmentation(t.monthly, t.dealers, a, s)
        if name == "mom_decline":
            return decline.mom_decline(t.lines, self.categories, a, s, self.dedup, long=self.mom_long())
        if name == "yoy_comparison":
            return yoy.yoy_comparison(t.lines, self.categories, a, s, self.dedup, self.attr_sets())
        if name == "revenue_yoy":
            return yoy.revenue_yoy(t.monthly, t.dealers, a, s)
        if name == "customer_trend":
            return decline.customer_trend(t.lines, a, s, self.dedup, self.attr_sets())
        if name == "comp_customer_count":
            return yoy.comp_customer_count(t.lines, a, s, self.dedup, self.attr_sets())
        if name == "high_turnover_low_activity":
            return turnover.high_turnover_low_activity(t.lines, s, self.anchor(), self.dedup, self.latest_attrs())
        if name == "sale_revenue_vs_target":
            return targets.sale_revenue_vs_target(t.monthly, t.dealers, t.lines, a, s, self.attr_sets())
        if name == "purchase_revenue_vs_target":
            return targets.purchase_revenue_vs_target(t.monthly, t.dealers, t.lines, a, s, self.attr_sets())
        if name == "market_basket_opportunities":
            return basket.market_basket_opportunities(self.basket_gaps(), s)
        if name == "category_mix_benchmark":
            return mix.category_mix_benchmark(self.category_mix(), self.categories)
        raise KeyError(name)

    def sections(self, names: Iterable[str] = SECTIONS) -> dict[str, DataFrame]:
        return {n: self.section(n) for n in names}

    def dealer_codes(self) -> DataFrame:
        """The dealers that have a profile: those found in any section.

        A section of a scope holds dealers with an in-scope line, or with an in-scope row of the dealer master, which
        ``sale_revenue_vs_target`` has all of; only the category mix covers every region.  Without a scope all sections
        are asked.
        """
        run = KpiRun(self.t, self.as_of, self.scope, share=False)
        if self.scope is None:
            return reduce(DataFrame.union, [df.select("dealer_code") for df in run.sections().values()]).distinct()
        keys = [self.t.lines.where(in_scope(F.col("region"), self.scope)), run.section("sale_revenue_vs_target"), run.section("category_mix_benchmark")]
        return reduce(DataFrame.union, [df.select("dealer_code").distinct() for df in keys]).distinct()

    def release(self) -> None:
        self._shared.clear()


def section_counts(sections: Mapping[str, DataFrame | None]) -> DataFrame | None:
    """``(section, n)`` row counts of the given sections, as one union of small aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("section"), "n")
        for name, df in sections.items() if df is not None
    ]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def combine_results(spark: SparkSession, sections: Mapping[str, DataFrame | None], failures: Iterable[str],
                    processed_at: datetime, names: Sequence[str] = SECTIONS) -> DataFrame:
    """Run manifest: one row per section with status, row count and the partial-failure flags.

    Raises when every section failed.
    """
    failed = sorted(set(failures) & set(names))
    if len(failed) == len(names):
        raise RuntimeError("every KPI section failed; nothing to combine")
    base = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("section"))
    counts = section_counts({n: sections.get(n) for n in names if n not in failed})
    if counts is not None:
        base = base.join(counts, "section", "left")
    else:
        base = base.withColumn("n", F.lit(None).cast("bigint"))
    status = F.when(F.col("section").isin(failed), "failed").when(F.col("n") > 0, "ok").otherwise("empty")
    return base.select(
        "section",
        status.alias("status"),
        F.when(status == "ok", F.col("n")).cast("bigint").alias("rows"),
        F.lit(0 < len(failed) < len(names)).alias("partial"),
        F.array(*[F.lit(f) for f in failed]).cast("array<string>").alias("failed_queries"),
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )


def run_summaries(run: KpiRun, ok: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Summary sections over the sections that produced rows."""
    out: dict[str, DataFrame] = {}
    cats = run.categories
    if "abc_segmentation" in ok:
        out["summarize_abc"] = summaries.summarize_abc(ok["abc_segmentation"])
    if "mom_decline" in ok:
        out["summarize_mom"] = summaries.summarize_mom(run.mom_long())
    if "yoy_comparison" in ok:
        out["summarize_yoy"] = summaries.summarize_yoy(ok["yoy_comparison"], cats)
    if "high_turnover_low_activity" in ok:
        out["summarize_turnover"] = summaries.summarize_turnover(ok["high_turnover_low_activity"])
    if "revenue_yoy" in ok:
        out["summarize_revenue_yoy"] = summaries.summarize_revenue_yoy(ok["revenue_yoy"])
    if "comp_customer_count" in ok:
        out["summarize_customer_health"] = summaries.summarize_customer_health(ok["comp_customer_count"])
    if "customer_trend" in ok:
        out["summarize_customer_trend"] = summaries.summarize_customer_trend(ok["customer_trend"])
    if "sale_revenue_vs_target" in ok:
        out["summarize_vs_target"] = summaries.summarize_vs_target(ok["sale_revenue_vs_target"])
    if "market_basket_opportunities" in ok:
        out["summarize_market_basket"] = summaries.summarize_market_basket(ok["market_basket_opportunities"])
    if "category_mix_benchmark" in ok:
        out["summarize_category_mix"] = summaries.summarize_category_mix(run.category_mix())
    return out


def run_report(spark: SparkSession, run: KpiRun, ok: Mapping[str, DataFrame], summary: Mapping[str, DataFrame]) -> DataFrame:
    """Report rows; sections whose inputs are missing render without rows."""
    def or_empty(name: str, schema: str) -> DataFrame:
        return summary[name] if name in summary else spark.createDataFrame([], schema)

    abc_s = or_empty("summarize_abc", "segment string, dealers bigint, dealer_codes array<string>, total_dealers bigint")
    mom_s = or_empty("summarize_mom", "rank int, dealer_code string, declining_categories bigint, "
                     "dealers_with_decline bigint, dealers_without_decline bigint, total_dealers bigint")
    yoy_s = or_empty("summarize_yoy", "list string, rank int, category string, avg_yoy_pct double")
    tgt = ok.get("sale_revenue_vs_target")
    if tgt is None:
        tgt = spark.createDataFrame([], "dealer_code string, dealer_name string, M1_AchvPct double")
    return summaries.report_lines(abc_s, mom_s, yoy_s, tgt)


def write_sections(spark: SparkSession, run: KpiRun, folder: str, workers: int = 4,
                   names: Sequence[str] = SECTIONS) -> tuple[list[tuple[str, str, int]], dict[str, DataFrame], list[str]]:
    """Write each section to ``folder/<section>`` and read it back.

    Returns (statuses, sections with rows read from what was written, failed
    names).  Sections are independent jobs submitted from ``workers``
    threads once the frames they share are computed; a section that raises
    is reported as failed instead of stopping the others.
    """
    def write_one(name: str) -> tuple[str, str, int, DataFrame | None]:
        path = f"{folder.rstrip('/')}/{name}"
        try:
            run.section(name).write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
            n = written.count()
        except Exception as exc:
            log.warning("section %s failed: %s", name, exc)
            return name, "failed", 0, None
        return name, ("ok" if n > 0 else "empty"), n, written

    try:
        run.materialize_shared(workers)
    except Exception as exc:
        log.warning("shared inputs could not be prepared up front: %s", exc)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(write_one, names))
    statuses = [(name, status, n) for name, status, n, _ in results]
    ok = {name: df for name, status, _, df in results if status == "ok"}
    failed = [name for name, status, _, _ in results if status == "failed"]
    return statuses, ok, failed


class SectionsFailed(RuntimeError):
    """Some KPI sections of a run failed."""


def written_profiles(spark: SparkSession, run: KpiRun, folder: str, run_date: str, workers: int = 4) -> DataFrame:
    """Dealer profiles built from sections first written below ``folder`` (lineage cut at the written tables).

    Raises ``SectionsFailed`` if any section failed: profiles without it would replace complete ones.
    """
    long_path = f"{folder.rstrip('/')}/mom_decline_long"
    try:
        _, ok, failed = write_sections(spark, run, folder, workers)
        if failed:
            raise SectionsFailed(f"no profiles built: {', '.join(failed)} failed")
        run.mom_long().write.mode("overwrite").parquet(long_path)
    finally:
        run.release()
    return profiles.dealer_profiles(ok, run_date, spark.read.parquet(long_path) if "mom_decline" in ok else None)


def scheduled_kpi_run(spark: SparkSession, tables: SalesTables, root: str, run_id: str, processed_at: datetime,
                      as_of: date = config.AS_OF, scope: Sequence[str] | None = config.SCOPE,
                      run_date: str | None = None, workers: int = 4) -> DataFrame:
    """Weekday full recompute, published under ``run_id`` below ``root``.

    Each section is written to ``runs/<run_id>/kpi/<section>`` and counted
    from what was written; a section that raises is recorded as failed and
    the run goes on.  The sections are independent Spark jobs submitted from
    ``workers`` threads, after the frames they share are computed once.  Then
    the summary snapshot and its latest pointer, the upserted profile store
    and the report lines are written.  Re-running with the same run id
    replaces that run's outputs only.
    """
    run = KpiRun(tables, as_of, scope)
    run_date = run_date or as_of.isoformat()
    base = f"{root.rstrip('/')}/runs/{run_id}"
    statuses, ok, failed = write_sections(spark, run, f"{base}/kpi", workers)
    if len(failed) == len(SECTIONS):
        run.release()
        raise RuntimeError("every KPI section failed; nothing was published")

    summary = run_summaries(run, ok)
    summary["run_manifest"] = combine_results(spark, ok, failed, processed_at)
    snapshots.publish_snapshot(spark, summary, f"{root.rstrip('/')}/published", run_id, processed_at)

    store_root = f"{root.rstrip('/')}/profiles"
    previous = versioned.read_current(spark, store_root)
    if failed and previous is not None:
        log.warning("stored profiles stay as they are: %s failed", ", ".join(failed))
    elif ok:
        new_profiles = profiles.dealer_profiles(ok, run_date, run.mom_long() if "mom_decline" in ok else None)
        merged = new_profiles if previous is None else profiles.upsert_profiles(previous, new_profiles)
        versioned.write_snapshot(merged, store_root, run_id)

    run_report(spark, run, ok, summary).write.mode("overwrite").parquet(f"{base}/report_lines")
    run.release()
    return spark.createDataFrame(
        [(run_id, processed_at, name, status, int(n)) for name, status, n in statuses],
        "run_id string, processed_at timestamp, section string, status string, row_count bigint",
    )
