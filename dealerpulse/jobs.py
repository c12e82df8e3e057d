"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
tables it needs under their declared schemas and returns the result
DataFrame (lazily; nothing is collected).  Jobs that publish output write
below the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.operators import (
    alerts,
    balance,
    benchmarks,
    briefs,
    customers,
    decline,
    history,
    outcomes,
    outliers,
    profiles,
    quality,
    reach,
    rollups,
    scorecard,
    segmentation,
    summaries,
    targets,
    turnover,
    visits,
    yoy,
)
from dealerpulse.plans import briefs as plan_briefs
from dealerpulse.plans import kpi_run
from dealerpulse.plans.briefs import BriefInputs
from dealerpulse.plans.kpi_run import KpiRun
from dealerpulse.session import new_work_dir, stored
from dealerpulse.sources import csv_io, snapshots, tables, versioned
from dealerpulse.sources.tables import SalesTables, load_sales_tables, read_table
from dealerpulse.streaming import briefs as stream_briefs
from dealerpulse.streaming import invoices as stream_invoices
from dealerpulse.streaming import visits as stream_visits
from dealerpulse.streaming.common import run_to_end

# Fixed processing time of the default run, so re-runs give identical rows.
PROCESSED_AT = datetime(2026, 9, 1, 7, 0, tzinfo=timezone.utc)
PROFILE_COLUMNS = ("dealer_code", "run_date", "dealer_name", "kpi_sections")


def _t(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


# --- KPI sections -----------------------------------------------------------------------------

def abc_segmentation(spark: SparkSession, source: str) -> DataFrame:
    return segmentation.abc_segmentation(_t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"))


def weekly_growth_abc(spark: SparkSession, source: str) -> DataFrame:
    return segmentation.weekly_growth_abc(_t(spark, source, "invoice_lines"))


def mom_decline_long(spark: SparkSession, source: str) -> DataFrame:
    return decline.mom_decline_long(_t(spark, source, "invoice_lines"), _t(spark, source, "categories")).drop(
        "category_order"
    )


def mom_decline(spark: SparkSession, source: str) -> DataFrame:
    return decline.mom_decline(_t(spark, source, "invoice_lines"), _t(spark, source, "categories"))


def yoy_comparison(spark: SparkSession, source: str) -> DataFrame:
    return yoy.yoy_comparison(_t(spark, source, "invoice_lines"), _t(spark, source, "categories"))


def revenue_yoy(spark: SparkSession, source: str) -> DataFrame:
    return yoy.revenue_yoy(_t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"))


def customer_trend(spark: SparkSession, source: str) -> DataFrame:
    return decline.customer_trend(_t(spark, source, "invoice_lines"))


def comp_customer_count(spark: SparkSession, source: str) -> DataFrame:
    return yoy.comp_customer_count(_t(spark, source, "invoice_lines"))


def high_turnover_low_activity(spark: SparkSession, source: str) -> DataFrame:
    return turnover.high_turnover_low_activity(_t(spark, source, "invoice_lines"))


def turnover_activity_tags(spark: SparkSession, source: str) -> DataFrame:
    return turnover.turnover_activity_tags(high_turnover_low_activity(spark, source))


def sale_revenue_vs_target(spark: SparkSession, source: str) -> DataFrame:
    return targets.sale_revenue_vs_target(
        _t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"), _t(spark, source, "invoice_lines")
    )


def purchase_revenue_vs_target(spark: SparkSession, source: str) -> DataFrame:
    return targets.purchase_revenue_vs_target(
        _t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"), _t(spark, source, "invoice_lines")
    )


def turnover_recency_flag(spark: SparkSession, source: str) -> DataFrame:
    return turnover.turnover_recency_flag(_t(spark, source, "invoice_lines"))


# --- shared rollups ---------------------------------------------------------------------------

def dealer_month_category_rollup(spark: SparkSession, source: str) -> DataFrame:
    return rollups.dealer_month_category_rollup(_t(spark, source, "invoice_lines"))


def dealer_month_activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    return rollups.dealer_month_activity_rollup(_t(spark, source, "invoice_lines"))


def dealer_latest_attrs(spark: SparkSession, source: str) -> DataFrame:
    return rollups.dealer_latest_attrs(_t(spark, source, "invoice_lines"))



# --- benchmark builders and brief inputs --------------------------------------------------------

def _tables(spark: SparkSession, source: str) -> SalesTables:
    return load_sales_tables(spark, source)


def _run(spark: SparkSession, source: str, as_of: date = config.AS_OF, share: bool = False) -> KpiRun:
    """A KPI run; ``share`` stores what several sections need."""
    return KpiRun(_tables(spark, source), as_of, config.SCOPE, share)


def _brief_inputs(spark: SparkSession, source: str, run_date: str = config.RUN_DATE) -> BriefInputs:
    return BriefInputs(_run(spark, source, share=True), run_date, _t(spark, source, "visit_changes"), _t(spark, source, "kpi_metadata"),
                       new_work_dir(spark, "sections"))


def build_basket_gaps(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).basket_gaps()


def market_basket_opportunities(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).section("market_basket_opportunities")


def build_category_mix(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).category_mix()


def category_mix_benchmark(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).section("category_mix_benchmark")


def build_peer_benchmarks(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    segments = segmentation.abc_segmentation(t.monthly, t.dealers, config.AS_OF, None)
    return benchmarks.build_peer_benchmarks(t.lines, t.categories, segments)


def benchmark_by_category(spark: SparkSession, source: str) -> DataFrame:
    return benchmarks.benchmark_by_category(build_peer_benchmarks(spark, source))


def match_peer_benchmark(spark: SparkSession, source: str) -> DataFrame:
    return _brief_inputs(spark, source).peers()


def approx_peer_medians(spark: SparkSession, source: str) -> DataFrame:
    return benchmarks.approx_peer_medians(_t(spark, source, "invoice_lines"), _t(spark, source, "categories"))


def top_mix_gaps(spark: SparkSession, source: str) -> DataFrame:
    return briefs.top_mix_gaps(build_category_mix(spark, source), _t(spark, source, "categories"))


def top_cross_sell_gaps(spark: SparkSession, source: str) -> DataFrame:
    return briefs.top_cross_sell_gaps(build_basket_gaps(spark, source))


def kpi_guidance(spark: SparkSession, source: str) -> DataFrame:
    return briefs.kpi_guidance(_t(spark, source, "kpi_metadata"))


def last_visit_digest(spark: SparkSession, source: str) -> DataFrame:
    return _brief_inputs(spark, source).digest()


def brief_context(spark: SparkSession, source: str) -> DataFrame:
    return _brief_inputs(spark, source).context()


def parse_brief_responses(spark: SparkSession, source: str) -> DataFrame:
    return briefs.parse_brief_responses(_t(spark, source, "model_replies"))


def stale_briefs(spark: SparkSession, source: str) -> DataFrame:
    dealers = _run(spark, source).dealer_codes()
    return briefs.stale_briefs(dealers, _t(spark, source, "brief_store"), _t(spark, source, "visit_changes"), config.RUN_DATE)


def brief_lookup(spark: SparkSession, source: str, codes: list[str] | None = None) -> DataFrame:
    """Stored briefs that are still valid for their dealer's current profile."""
    current = stored(_run(spark, source).dealer_codes(), "dealer-codes").withColumn("run_date", F.lit(config.RUN_DATE))
    return briefs.brief_lookup(current, _t(spark, source, "brief_store"), _t(spark, source, "visit_changes"), config.RUN_DATE, codes)


# --- summaries, profiles and alerts -------------------------------------------------------------

def summarize_abc(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_abc(abc_segmentation(spark, source))


def summarize_mom(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_mom(mom_decline_long(spark, source))


def summarize_yoy(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_yoy(yoy_comparison(spark, source), _t(spark, source, "categories"))


def summarize_turnover(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_turnover(high_turnover_low_activity(spark, source))


def summarize_revenue_yoy(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_revenue_yoy(revenue_yoy(spark, source))


def summarize_customer_health(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_customer_health(comp_customer_count(spark, source))


def summarize_customer_trend(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_customer_trend(customer_trend(spark, source))


def summarize_vs_target(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_vs_target(sale_revenue_vs_target(spark, source))


def summarize_category_mix(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_category_mix(build_category_mix(spark, source))


def summarize_market_basket(spark: SparkSession, source: str) -> DataFrame:
    return summaries.summarize_market_basket(market_basket_opportunities(spark, source))


def report_lines(spark: SparkSession, source: str) -> DataFrame:
    return summaries.report_lines(
        summarize_abc(spark, source), summarize_mom(spark, source), summarize_yoy(spark, source),
        sale_revenue_vs_target(spark, source),
    )


def combine_results(spark: SparkSession, source: str) -> DataFrame:
    return kpi_run.combine_results(spark, _run(spark, source).sections(), [], PROCESSED_AT)


def index_by_dealer(spark: SparkSession, source: str) -> DataFrame:
    return profiles.index_by_dealer(
        customer_trend(spark, source),
        ["customer_count_last_3_months", "customer_count_trend", "region"],
        ["country", "dealer_master_country", "region", "dealer_city", "district_area"],
    )


def _profiles(spark: SparkSession, source: str, as_of: date = config.AS_OF, run_date: str = config.RUN_DATE) -> DataFrame:
    run = _run(spark, source, as_of, share=True)
    return kpi_run.written_profiles(spark, run, new_work_dir(spark, "sections"), run_date)


def dealer_profiles(spark: SparkSession, source: str) -> DataFrame:
    return _profiles(spark, source)


def upsert_profiles(spark: SparkSession, source: str) -> DataFrame:
    old = _profiles(spark, source, date(2026, 8, 1), "2026-08-01")
    new = _profiles(spark, source)
    path = versioned.write_snapshot(profiles.upsert_profiles(old, new), new_work_dir(spark, "profiles"), "upsert")
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def dealer_overview(spark: SparkSession, source: str) -> DataFrame:
    return profiles.dealer_overview(_profiles(spark, source))


def dealer_lookup(spark: SparkSession, source: str) -> DataFrame:
    codes = ["90000001", "10000001", "99999999", "90000001"]
    return profiles.dealer_lookup(_profiles(spark, source), codes).select(*PROFILE_COLUMNS)


def target_alerts(spark: SparkSession, source: str) -> DataFrame:
    return alerts.target_alerts(sale_revenue_vs_target(spark, source))


def decline_alerts(spark: SparkSession, source: str) -> DataFrame:
    return alerts.decline_alerts(mom_decline_long(spark, source))


def segment_alerts(spark: SparkSession, source: str) -> DataFrame:
    return alerts.segment_alerts(abc_segmentation(spark, source))


def dealer_alert_board(spark: SparkSession, source: str) -> DataFrame:
    """Combined alerts per dealer, from the sections that were written for its profile."""
    folder = new_work_dir(spark, "sections")
    stored = kpi_run.written_profiles(spark, _run(spark, source, share=True), folder, config.RUN_DATE)

    def section(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    return alerts.dealer_alert_board(
        stored,
        alerts.segment_alerts(section("abc_segmentation")),
        alerts.target_alerts(section("sale_revenue_vs_target")),
        alerts.decline_alerts(section("mom_decline_long")),
        section("high_turnover_low_activity"),
    )


# --- visits ----------------------------------------------------------------------------------------

def upsert_visits(spark: SparkSession, source: str) -> DataFrame:
    """Current visit records; skipped writes are kept with their seq in a folder of their own for review."""
    changes = _t(spark, source, "visit_changes")
    visits.rejected_writes(changes).write.parquet(f"{new_work_dir(spark, 'visits')}/rejected_writes")
    return visits.upsert_visits(changes)


def latest_draft(spark: SparkSession, source: str) -> DataFrame:
    return visits.latest_draft(upsert_visits(spark, source))


def search_visits(spark: SparkSession, source: str) -> DataFrame:
    return visits.search_visits(upsert_visits(spark, source))


def last_submitted_visit(spark: SparkSession, source: str) -> DataFrame:
    return visits.last_submitted_visit(upsert_visits(spark, source))


# --- data quality -------------------------------------------------------------------------------------

def invoice_load_validation(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Validate raw lines; write each once, by status and invoice month, quarantined ones with reasons.

    The folder written (``work``) can feed later runs through
    ``load_sales_tables(..., validated_root=work)``.
    """
    work = work or new_work_dir(spark, "invoice-validation")
    lines = read_table(spark, source, "invoice_lines", check=True)
    return quality.validation_summary(quality.write_validated(quality.validate_lines(lines), f"{work}/lines"))


def late_line_restatement(spark: SparkSession, source: str) -> DataFrame:
    return quality.late_line_restatement(_t(spark, source, "invoice_lines"))


def approx_customer_counts(spark: SparkSession, source: str) -> DataFrame:
    return quality.approx_customer_counts(_t(spark, source, "invoice_lines"))


# --- sources and sinks ----------------------------------------------------------------------------

def scan_sales_tables(spark: SparkSession, source: str) -> DataFrame:
    lines, _monthly, _dealers = tables.scan_sales_tables(spark, source)
    return lines


def write_result_csv(spark: SparkSession, source: str) -> DataFrame:
    abc = abc_segmentation(spark, source)
    path = f"{new_work_dir(spark, 'csv')}/abc_segmentation"
    csv_io.write_result_csv(abc, path)
    return csv_io.read_csv_text(spark, path, abc.columns)


def _publish_two_runs(spark: SparkSession, source: str) -> str:
    """Publish the runs of 2026-08-01 ('r1') and 2026-09-01 ('r2'), in that order; returns the snapshot root."""
    root = new_work_dir(spark, "published")
    tables_ = _tables(spark, source)
    for run_id, as_of in (("r1", date(2026, 8, 1)), ("r2", config.AS_OF)):
        kpi_run.scheduled_kpi_run(spark, tables_, root, run_id, PROCESSED_AT, as_of)
    return f"{root}/published"


def publish_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return snapshots.published_runs(spark, _publish_two_runs(spark, source))


def read_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return snapshots.read_snapshot(spark, _publish_two_runs(spark, source))


# --- end-to-end jobs ---------------------------------------------------------------------------------

def scheduled_kpi_run(spark: SparkSession, source: str) -> DataFrame:
    return kpi_run.scheduled_kpi_run(
        spark, _tables(spark, source), new_work_dir(spark, "kpi-run"), "run-" + config.RUN_DATE, PROCESSED_AT
    )


def visit_brief_refresh(spark: SparkSession, source: str) -> DataFrame:
    return plan_briefs.visit_brief_refresh(
        spark, _tables(spark, source), _t(spark, source, "brief_store"), _t(spark, source, "visit_changes"),
        _t(spark, source, "kpi_metadata"), new_work_dir(spark, "brief-refresh"),
    )


def brief_reply_store(spark: SparkSession, source: str) -> DataFrame:
    return plan_briefs.brief_reply_store(
        spark, _t(spark, source, "brief_store"), _t(spark, source, "model_replies"), PROCESSED_AT,
        new_work_dir(spark, "brief-store"), "replies-" + config.RUN_DATE,
    ).select(*plan_briefs.STORE_COLUMNS)


def profile_store_refresh(spark: SparkSession, source: str) -> DataFrame:
    return plan_briefs.profile_store_refresh(
        spark, _tables(spark, source), new_work_dir(spark, "profile-store"), config.RUN_DATE
    ).select(*PROFILE_COLUMNS)


def monthly_kpi_backfill(spark: SparkSession, source: str) -> DataFrame:
    return yoy.monthly_kpi_backfill(
        _t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"), date(2025, 2, 1), date(2026, 9, 1)
    )


# --- streams -----------------------------------------------------------------------------------------

def _stream_location(source: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream one table from."""
    path = tables.table_path(source, name)
    if "://" not in path and not os.path.isdir(path):
        return source, f"{name}.parquet"
    return path, None


def visit_changes_stream(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "visit-stream")
    folder, glob = _stream_location(source, "visit_changes")
    query = stream_visits.start_visit_changes_stream(spark, folder, f"{work}/tables", f"{work}/checkpoint", glob)
    run_to_end(query)
    return stream_visits.current_visit_records(spark, f"{work}/tables")


def invoice_stream_monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "invoice-stream")
    folder, glob = _stream_location(source, "invoice_lines")
    query = stream_invoices.start_invoice_monthly_totals(spark, folder, f"{work}/totals", f"{work}/checkpoint", glob)
    run_to_end(query)
    return stream_invoices.current_monthly_totals(spark, f"{work}/totals")


def brief_invalidation_stream(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "brief-invalidation")
    folder, glob = _stream_location(source, "visit_changes")
    query = stream_briefs.start_brief_invalidation(
        spark, folder, _t(spark, source, "brief_store"), f"{work}/stale", f"{work}/checkpoint", glob
    )
    run_to_end(query)
    return stream_briefs.current_invalidations(spark, f"{work}/stale")


def dealer_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    return rollups.dealer_lifecycle(_t(spark, source, "invoice_lines"), config.AS_OF)


# --- explaining a dealer's figures ---------------------------------------------------------------------

def visit_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return outcomes.visit_outcomes(visits.upsert_visits(_t(spark, source, "visit_changes")), _t(spark, source, "invoice_lines"))


def category_decline_history(spark: SparkSession, source: str) -> DataFrame:
    return decline.category_decline_history(_t(spark, source, "invoice_lines"), _t(spark, source, "categories"))


def oversized_lines(spark: SparkSession, source: str) -> DataFrame:
    return outliers.oversized_lines(_t(spark, source, "invoice_lines"))


def lost_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.lost_customers(_t(spark, source, "invoice_lines"))


def purchase_sellout_ratio(spark: SparkSession, source: str) -> DataFrame:
    return balance.purchase_sellout_ratio(_t(spark, source, "invoice_lines"))


def sales_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return balance.sales_reconciliation(_t(spark, source, "invoice_lines"), _t(spark, source, "dealer_month"))


def region_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return scorecard.region_scorecard(_t(spark, source, "dealer_month"), _t(spark, source, "dealer_master"))


def dealer_attribute_history(spark: SparkSession, source: str) -> DataFrame:
    return history.dealer_attribute_history(_t(spark, source, "invoice_lines"))


def customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Customers of the last twelve months at every month, from summaries stored for any other range."""
    return reach.customer_reach(stored(reach.customer_summaries(_t(spark, source, "invoice_lines")), "customer-summaries"))
