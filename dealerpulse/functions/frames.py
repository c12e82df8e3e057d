"""Frame-level helpers: de-duplication, date windows, per-key picks, exact
tiles, one-row totals and the category list.

Per-key picks are aggregations (``max_by`` / ``min_by`` with partial,
map-side aggregation), never windows partitioned by dealer: one dealer may
hold a large share of all rows, and a window would sort all of them in one
task.  For the same reason rows are numbered inside ranges (``row_numbers``)
rather than over a whole group, and tiles follow from these numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.functions.joins import join_null_safe
from dealerpulse.session import stored


def unique_lines(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Invoice lines with each ``line_id`` once (re-sent copies are identical).

    Callers filter and project first, so the shuffle carries only the needed
    columns of the needed dates.
    """
    return lines if deduplicated else lines.dropDuplicates(["line_id"])


def dated_between(lines: DataFrame, *ranges: tuple) -> DataFrame:
    """Lines whose ``invoice_date`` falls in any of the half-open ``(start, end)`` ranges.

    The literal bounds reach the Parquet scan as pushed filters.  When the
    table is stored partitioned by ``invoice_month`` (as the validated clean
    lines are), the same ranges are applied to that column too, so whole
    month folders are pruned before any file is opened.
    """
    d = F.col("invoice_date")
    cond = None
    month_cond = None
    for start, end in ranges:
        hit = (d >= F.lit(start)) & (d < F.lit(end))
        cond = hit if cond is None else (cond | hit)
        if "invoice_month" in lines.columns:
            m = F.col("invoice_month")
            month_hit = (m >= F.lit(start.replace(day=1))) & (m < F.lit(end))
            month_cond = month_hit if month_cond is None else (month_cond | month_hit)
    out = lines.filter(cond)
    return out if month_cond is None else out.filter(month_cond)


def numbered(df: DataFrame, key: Column, columns: Sequence[str], name: str = "rank") -> DataFrame:
    """Rows of a tiny frame (a top-k result) numbered 1.. in ascending ``key`` order.

    One aggregation collects the rows into a sorted array and ``posexplode``
    numbers them; ``key`` is usually a struct (negate numbers for descending
    order; NULL fields sort first).
    """
    rows = df.agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.struct(*[F.col(c) for c in columns]).alias("r"))))
                  .alias("a"))
    return rows.select(F.posexplode("a").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias(name), *[F.col("e.r")[c].alias(c) for c in columns]
    )


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes a scalar subquery: Spark computes it once and
    inlines the value, so there is no join (and no cross join) at all.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in names])).scalar()
    return df.withColumn("__scalars", packed).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col("__scalars")[c].alias(c) for c in names]
    )


def pick_first(df: DataFrame, keys: Sequence[str], rank: str, tie_break: str, columns: Sequence[str],
               nulls_last: bool = True) -> DataFrame:
    """Per key, the row with the greatest ``rank`` value (NULL lowest when
    ``nulls_last``), ties to the lowest ``tie_break``.

    Two partial aggregations and no join: first the lowest ``tie_break`` per
    (keys, rank value), which leaves one row per rank value, then the greatest
    rank value per key.  A key holding most of the rows is still reduced
    map-side and never sorted in one task.
    """
    payload = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    per_value = df.groupBy(*keys, rank).agg(F.min_by(row, F.col(tie_break)).alias("__row"))
    order = F.struct(F.col(rank).isNotNull(), F.col(rank)) if nulls_last else F.col(rank)
    best = per_value.groupBy(*keys).agg(F.max_by(F.col("__row"), order).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in payload])


@dataclass(frozen=True)
class Category:
    order: int
    label: str
    column_name: str


def category_list(categories) -> list[Category]:
    """The ordered category list (a fixed-size configuration table) on the driver.

    Its labels become pivot values and output column names, which Spark needs
    when it plans the query.  An already collected list is returned as is.
    """
    if isinstance(categories, (list, tuple)):
        return list(categories)
    rows = categories.select("category_order", "aftersales_category", "column_name").orderBy("category_order").collect()
    return [Category(r[0], r[1], r[2]) for r in rows]


def category_array(cats: Sequence[Category]) -> Column:
    """Literal array of (category_order, category) structs, for dense grids via ``explode``."""
    return F.array(*[
        F.struct(F.lit(c.order).alias("category_order"), F.lit(c.label).alias("category")) for c in cats
    ])


def listed_label(col: Column, unknown_takes_literal: bool = True) -> Column:
    """Category label used for matching the list.

    NULL or blank (after trimming) becomes ``Unknown``; other labels are kept
    exactly.  With ``unknown_takes_literal=False`` the stored text ``Unknown``
    is not counted as the Unknown category.
    """
    blank = col.isNull() | (F.trim(col) == "")
    label = F.when(blank, F.lit("Unknown")).otherwise(col)
    if not unknown_takes_literal:
        label = F.when(~blank & (col == "Unknown"), F.lit(None).cast("string")).otherwise(label)
    return label


def ntile_by(df: DataFrame, tiles: int, value: Column, descending: bool, tie_break: Sequence[Column],
             partition: Sequence[str] = (), name: str = "tile") -> DataFrame:
    """Exact ``ntile(tiles)`` over ``value`` (then ``tie_break``), within ``partition``, without a window that holds a
    whole group or all rows of one value in one task.

    The tile follows from the row's number and its group's size with NTILE's rule (sizes differ by at most one,
    earlier tiles larger).  ``value`` must not be NULL.
    """
    order = F.col("__value").desc() if descending else F.col("__value").asc()
    ranked = row_numbers(df.withColumn("__value", value), list(partition), [order, *tie_break], "__row", "__rows")
    r, n = F.col("__row"), F.col("__rows")
    q, rem = F.floor(n / tiles), n % tiles
    big = rem * (q + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(rem + F.floor((r - big - 1) / q) + 1)
    return ranked.withColumn(name, tile.cast("int")).drop("__value", "__row", "__rows")


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank", size: str | None = None) -> DataFrame:
    """Exact row numbers within each key, in ``order``, also where one key holds most of the rows.

    Rows are dealt by ranges of (key, order), so a large key covers several ranges however many of its values are
    equal.  They are numbered inside their range, and each range starts after the rows that earlier ones hold of the
    same key.  ``order`` must be unique within a key.  ``size`` names a column for the number of rows of the key.
    """
    dealt = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("__range", F.spark_partition_id())
    dealt = stored(dealt, "ranges")  # where ranges end is sampled, so it must be decided once
    local = F.row_number().over(Window.partitionBy("__range", *keys).orderBy(*order))
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "__range").count().select(*keys, "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"),
                                                             F.sum("count").over(Window.partitionBy(*keys)).alias("__size"))
    numbered_ = join_null_safe(dealt.withColumn("__local", local), starts, [*keys, "__range"])
    sizes = [F.col("__size").alias(size)] if size else []
    return numbered_.select(*df.columns, (F.col("__local") + F.col("__start")).alias(name), *sizes)
