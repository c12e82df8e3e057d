"""Brief jobs: choose dealers whose visit brief is stale and build their model
inputs; store the typed model replies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.operators import benchmarks, briefs, profiles, segmentation, visits
from dealerpulse.plans.kpi_run import KpiRun, written_profiles
from dealerpulse.sources import versioned
from dealerpulse.sources.tables import SalesTables


class BriefInputs:
    """Everything a visit brief needs, built lazily for one reporting date."""

    def __init__(self, run: KpiRun, run_date: str, changes: DataFrame, metadata: DataFrame,
                 sections_folder: str | None = None) -> None:
        self.run = run
        self.sections_folder = sections_folder
        self.run_date = run_date
        self.changes = changes
        self.metadata = metadata
        self._profiles: DataFrame | None = None

    def profiles(self) -> DataFrame:
        if self._profiles is None:
            if self.sections_folder is not None:
                self._profiles = written_profiles(self.run.t.lines.sparkSession, self.run, self.sections_folder,
                                                  self.run_date)
            else:
                self._profiles = profiles.dealer_profiles(self.run.sections(), self.run_date, self.run.mom_long())
        return self._profiles

    def peers(self) -> DataFrame:
        t = self.run.t
        all_regions = segmentation.abc_segmentation(t.monthly, t.dealers, self.run.as_of, None)
        bench = benchmarks.build_peer_benchmarks(t.lines, self.run.categories, all_regions, self.run.start, self.run.end,
                                                 self.run.dedup)
        segmented = segmentation.abc_segmentation(t.monthly, t.dealers, self.run.as_of, self.run.scope)
        return benchmarks.match_peer_benchmark(segmented, benchmarks.benchmark_by_category(bench))

    def mix_gaps(self) -> DataFrame:
        return briefs.top_mix_gaps(self.run.category_mix(), self.run.categories)

    def cross_sell(self) -> DataFrame:
        return briefs.top_cross_sell_gaps(self.run.basket_gaps())

    def last_visits(self) -> DataFrame:
        return visits.last_submitted_visit(visits.upsert_visits(self.changes))

    def digest(self) -> DataFrame:
        """Digests of all profiled dealers; their codes are enough, unless profiles are there already."""
        return briefs.last_visit_digest(self._profiles if self._profiles is not None else self.run.dealer_codes(), self.last_visits())

    def guidance(self) -> DataFrame:
        return briefs.kpi_guidance(self.metadata)

    def context(self, include_basket: bool = False, dealers: DataFrame | None = None) -> DataFrame:
        base = self.profiles() if dealers is None else self.profiles().join(dealers, "dealer_code", "left_semi")
        return briefs.brief_context(base, self.peers(), self.mix_gaps(), self.cross_sell(), self.digest(),
                                    briefs.guidance_text(self.guidance()), include_basket)


def visit_brief_refresh(spark: SparkSession, tables: SalesTables, brief_store: DataFrame, changes: DataFrame,
                        metadata: DataFrame, out_root: str, as_of: date = config.AS_OF,
                        run_date: str = config.RUN_DATE, scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """Stale dealers with their model-ready context written to ``out_root/brief_context``.

    Returns ``(dealer_code, stale_reason, peer_match, has_last_visit)``.
    """
    inputs = BriefInputs(KpiRun(tables, as_of, scope), run_date, changes, metadata, f"{out_root.rstrip('/')}/sections")
    stale = briefs.stale_briefs(inputs.profiles(), brief_store, changes, run_date)
    path = f"{out_root.rstrip('/')}/brief_context"
    inputs.context(dealers=stale.select("dealer_code")).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    inputs.run.release()
    return stale.join(written, "dealer_code").select(
        "dealer_code", F.col("reason").alias("stale_reason"), "peer_match", F.col("has_last_visit")
    )


STORE_COLUMNS = ("dealer_code", "run_date", "generated_at", "summary", "pitch", "top_issues")


def merge_replies(store: DataFrame, replies: DataFrame, processed_at: datetime) -> tuple[DataFrame, DataFrame]:
    """(store after upsert, rejected replies).

    Per dealer the valid reply with the greatest run date (then reply id)
    replaces the stored brief when its run date is not earlier (ISO text).
    """
    parsed = briefs.parse_brief_responses(replies)
    valid = parsed.filter(F.col("status").isin("ok", "empty_pitch"))
    best = valid.groupBy("dealer_code").agg(
        F.max_by(F.struct("run_date", "summary", "pitch", "top_issues"), F.struct("run_date", "reply_id")).alias("r")
    ).select("dealer_code", F.col("r.run_date").alias("new_run_date"), F.col("r").alias("r"))
    joined = store.join(best, "dealer_code", "full_outer")
    take_new = F.col("r").isNotNull() & (F.col("run_date").isNull() | (F.col("new_run_date") >= F.col("run_date")))
    merged = joined.select(
        "dealer_code",
        F.when(take_new, F.col("r.run_date")).otherwise(F.col("run_date")).alias("run_date"),
        F.when(take_new, F.lit(processed_at).cast("timestamp")).otherwise(F.col("generated_at")).alias("generated_at"),
        F.when(take_new, F.col("r.summary")).otherwise(F.col("summary")).alias("summary"),
        F.when(take_new, F.col("r.pitch")).otherwise(F.col("pitch")).alias("pitch"),
        F.when(take_new, F.col("r.top_issues")).otherwise(F.col("top_issues")).alias("top_issues"),
    )
    rejected = parsed.filter(~F.col("status").isin("ok", "empty_pitch"))
    return merged, rejected


def brief_reply_store(spark: SparkSession, store: DataFrame, replies: DataFrame, processed_at: datetime,
                      store_root: str, label: str) -> DataFrame:
    """Upsert typed replies into the brief store as a new snapshot; rejected replies are kept for review."""
    merged, rejected = merge_replies(store, replies, processed_at)
    rejected.write.mode("overwrite").parquet(f"{store_root.rstrip('/')}/rejected/{label}")
    path = versioned.write_snapshot(merged, store_root, label)
    return spark.read.parquet(path)


def profile_store_refresh(spark: SparkSession, tables: SalesTables, store_root: str, run_date: str,
                          as_of: date = config.AS_OF, scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """Merge this run's dealer profiles into the stored profiles (new snapshot); returns the merged store."""
    run = KpiRun(tables, as_of, scope)
    new = written_profiles(spark, run, f"{store_root.rstrip('/')}/sections/{run_date}", run_date)
    previous = versioned.read_current(spark, store_root)
    merged = new if previous is None else profiles.upsert_profiles(previous, new)
    path = versioned.write_snapshot(merged, store_root, run_date)
    run.release()
    return spark.read.parquet(path)


__all__ = ["visit_brief_refresh", "brief_reply_store", "profile_store_refresh", "merge_replies"]
