"""Month-over-month decline KPIs: category sales and customer counts.

Both use the same rule (``decline_kernel``): of the three steps between the
last four complete months, two or more declines flag a sustained decline.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, decline_kernel, fixed2, in_scope, money
from dealerpulse.functions.frames import category_array, category_list, dated_between, listed_label, unique_lines
from dealerpulse.functions.months import Months, add_months, month_number
from dealerpulse.operators.rollups import ATTRS, attribute_sets


def month_index(date_col: Column, months: Months, count: int) -> Column:
    """n when the date falls in Mn (1..count), else NULL."""
    idx = None
    for n in range(1, count + 1):
        cond = (date_col >= F.lit(months.start(n))) & (date_col < F.lit(months.end(n)))
        idx = F.when(cond, n) if idx is None else idx.when(cond, n)
    return idx


def _recent_lines(lines: DataFrame, months: Months, count: int, columns: Sequence[str], deduplicated: bool) -> DataFrame:
    window = dated_between(lines, (months.start(count), months.end(1)))
    base = unique_lines(window.select("line_id", "invoice_date", *columns), deduplicated)
    return base.withColumn("mi", month_index(F.col("invoice_date"), months, count))


def mom_decline_long(lines: DataFrame, categories: DataFrame, as_of: date = config.AS_OF,
                     scope: Sequence[str] | None = config.SCOPE, deduplicated: bool = False) -> DataFrame:
    """Per in-scope dealer and listed category: sales in M4..M1 and the decline flag.

    Dealers are those with an in-scope line in M1..M3.  The lines are read once and reduced to one row for each dealer
    and label; a dealer's few rows then fill the fixed category list, without a join, so unlisted labels drop out and
    silent categories show zeros.
    """
    cats = category_list(categories)
    recent = _recent_lines(
        lines, Months(as_of), 4,
        ["dealer_code", "region", "aftersales_category", "net_amount", "sales_actual"], deduplicated,
    )
    label = listed_label(F.col("aftersales_category"))
    month_sums = [F.sum(F.when(F.col("mi") == n, amount())).alias(f"m{n}") for n in (4, 3, 2, 1)]
    sums = recent.groupBy("dealer_code", F.when(label.isin([c.label for c in cats]), label).alias("category")).agg(
        *month_sums, F.max((F.col("mi") <= 3) & F.coalesce(in_scope(F.col("region"), scope), F.lit(False))).alias("scoped")
    )
    dealers = sums.groupBy("dealer_code").agg(
        F.collect_list(F.struct("category", "m4", "m3", "m2", "m1")).alias("sums"), F.max("scoped").alias("scoped")
    ).filter("scoped")
    grid = dealers.select("dealer_code", "sums", F.explode(category_array(cats)).alias("c"))
    own = F.get(F.filter("sums", lambda x: x["category"] == F.col("c.category")), F.lit(0))
    filled = grid.select("dealer_code", F.col("c.category").alias("category"), F.col("c.category_order").alias("category_order"), own.alias("own")).select(
        "dealer_code", "category", "category_order",
        *[money(F.coalesce(F.col("own")[f"m{n}"], F.lit(0))).alias(f"m{n}") for n in (4, 3, 2, 1)],
    )
    count, avg = decline_kernel([F.col("m4"), F.col("m3"), F.col("m2"), F.col("m1")])
    return filled.select(
        "dealer_code", "category", "m4", "m3", "m2", "m1",
        count.alias("decline_month_count"), avg.alias("avg_decline_pct"), "category_order",
    )


def mom_decline(lines: DataFrame, categories: DataFrame, as_of: date = config.AS_OF,
                scope: Sequence[str] | None = config.SCOPE, deduplicated: bool = False,
                long: DataFrame | None = None) -> DataFrame:
    """Wide view: per dealer attribute set, the ``'m3, m2, m1'`` text of every
    listed category and the list of categories in sustained decline.

    The long figures are pivoted with explicit values in one aggregation;
    rows are the distinct attribute sets of in-scope lines in M1..M3.
    """
    cats = category_list(categories)
    months = Months(as_of)
    if long is None:
        long = mom_decline_long(lines, categories, as_of, scope, deduplicated)
    series = F.concat_ws(", ", fixed2(F.col("m3")), fixed2(F.col("m2")), fixed2(F.col("m1")))
    flagged = F.when(
        F.col("decline_month_count") >= 2,
        F.struct(
            F.col("category_order").alias("o"),
            F.concat(F.col("category"), F.lit(": "), fixed2(F.col("avg_decline_pct")), F.lit("%")).alias("t"),
        ),
    )
    wide = long.groupBy("dealer_code").agg(
        *[F.max(F.when(F.col("category_order") == c.order, series)).alias(c.column_name) for c in cats],
        F.array_sort(F.collect_list(flagged)).alias("flags"),
    )
    decline_text = F.when(F.size("flags") > 0, F.array_join(F.transform("flags", lambda x: x["t"]), ", ")).otherwise(
        F.lit("None")
    )
    attr_rows = (
        _recent_lines(lines, months, 3, ["dealer_code", *ATTRS], True)
        .filter(in_scope(F.col("region"), scope))
        .select("dealer_code", *ATTRS)
        .distinct()
    )
    return attr_rows.join(wide, "dealer_code").select(
        "dealer_code", *ATTRS, *[c.column_name for c in cats], decline_text.alias("Categories_With_Decline_Pct")
    )


def category_decline_history(lines: DataFrame, categories: DataFrame, first_as_of: date = date(2024, 5, 1), last_as_of: date = config.AS_OF,
                             scope: Sequence[str] | None = config.SCOPE, deduplicated: bool = False) -> DataFrame:
    """``mom_decline_long``'s flag for every month start in a range, and for how many months in a row it has held.

    The lines are read and reduced to sums per dealer, category and month once, whatever the number of dates.  From
    there a dealer is one row of at most categories x months sums, and each date takes its four months from it.  A
    month without a row of the dealer ends a run.
    """
    cats = category_list(categories)
    zero, last = month_number(F.lit(first_as_of)), (last_as_of.year - first_as_of.year) * 12 + last_as_of.month - first_as_of.month
    window = dated_between(lines, (add_months(first_as_of, -4), add_months(last_as_of, 0)))
    base = unique_lines(window.select("line_id", "invoice_date", "dealer_code", "region", "aftersales_category", "net_amount", "sales_actual"), deduplicated)
    label = listed_label(F.col("aftersales_category"))
    sums = base.groupBy("dealer_code", F.when(label.isin([c.label for c in cats]), label).alias("category"), (month_number(F.col("invoice_date")) - zero).alias("month")).agg(
        money(F.sum(amount())).alias("sales"), F.max(F.coalesce(in_scope(F.col("region"), scope), F.lit(False))).alias("scoped"))
    dealers = sums.groupBy("dealer_code").agg(F.collect_list(F.struct("category", "month", "sales", "scoped")).alias("sums"))
    # Dates at which the dealer has an in-scope line in one of the three months before.
    scoped = F.transform(F.filter("sums", lambda x: x["scoped"]), lambda x: x["month"])
    dates = F.filter(F.sequence(F.lit(0), F.lit(last)), lambda i: F.arrays_overlap(scoped, F.array(i - 1, i - 2, i - 3)))
    grid = dealers.withColumn("dates", dates).select("dealer_code", "dates", "sums", F.explode(category_array(cats)).alias("c"))
    own = F.filter("sums", lambda x: x["category"] == F.col("c.category"))
    by_month = F.map_from_entries(F.transform(own, lambda x: F.struct(x["month"], x["sales"])))
    rows = grid.select("dealer_code", F.col("c.category").alias("category"), by_month.alias("sales"), F.explode("dates").alias("i"))
    series = rows.select("dealer_code", "category", "i", *[money(F.coalesce(F.col("sales")[F.col("i") - n], F.lit(0))).alias(f"m{n}") for n in (4, 3, 2, 1)])
    count, avg = decline_kernel([F.col("m4"), F.col("m3"), F.col("m2"), F.col("m1")])
    flagged = series.select("dealer_code", "category", "i", count.alias("decline_month_count"), avg.alias("avg_decline_pct"), (count >= 2).alias("in_decline"))
    # Within a run the date's number and the row's number rise together.
    kept = ["dealer_code", "category", "in_decline"]
    runs = flagged.withColumn("run", F.col("i") - F.row_number().over(Window.partitionBy(*kept).orderBy("i")))
    length = F.row_number().over(Window.partitionBy(*kept, "run").orderBy("i"))
    return runs.select(
        F.add_months(F.lit(add_months(first_as_of, 0)), F.col("i")).alias("as_of"), "dealer_code", "category", "decline_month_count", "avg_decline_pct", "in_decline",
        F.when(F.col("in_decline"), length).otherwise(0).alias("months_in_decline"),
    )


def customer_trend(lines: DataFrame, as_of: date = config.AS_OF, scope: Sequence[str] | None = config.SCOPE,
                   deduplicated: bool = False, attr_sets: DataFrame | None = None) -> DataFrame:
    """Distinct customers per dealer in M4..M1 and a decline label.

    Counts are exact: a two-phase distinct aggregation keyed by
    (dealer, month, customer) first, so one busy dealer is spread over tasks.
    Rows are the dealer's attribute sets over all its lines.
    """
    months = Months(as_of)
    recent = _recent_lines(lines, months, 4, ["dealer_code", "customer_code"], True)  # copies change no distinct count
    per_month = recent.groupBy("dealer_code", "mi").agg(F.countDistinct("customer_code").alias("n"))
    counts = per_month.groupBy("dealer_code").agg(
        *[F.coalesce(F.max(F.when(F.col("mi") == n, F.col("n"))), F.lit(0)).alias(f"c{n}") for n in (4, 3, 2, 1)]
    )
    count, avg = decline_kernel([F.col("c4"), F.col("c3"), F.col("c2"), F.col("c1")])
    if attr_sets is None:
        attr_sets = attribute_sets(lines)
    rows = attr_sets.filter(in_scope(F.col("region"), scope))
    return rows.join(counts, "dealer_code").select(
        "dealer_code", *ATTRS,
        F.concat_ws(", ", *[F.col(f"c{n}").cast("string") for n in (3, 2, 1)]).alias("customer_count_last_3_months"),
        F.when(count >= 2, F.concat(F.lit("Declining: "), fixed2(avg), F.lit("%")))
        .otherwise(F.lit("Stable"))
        .alias("customer_count_trend"),
    )
