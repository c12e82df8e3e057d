"""Column expressions shared by the KPI operators.

Numeric conventions: money is summed as ``decimal`` (exact), cast to double
once, divided once, and rounded half away from zero with
``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``.  The same steps in any SQL
engine give bit-identical doubles, which native ``round`` on doubles does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Health tier labels of a three-way split, lowest tile first.
HEALTH_TAGS = ("Critical", "Needs Monitoring", "Stable")


def trimmed(col: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def json_object(col: Column) -> Column:
    """The fields of a JSON object as text, nested ones as JSON; NULL for anything but exactly one object.

    Spark stops reading where a value is complete, whatever follows.  So the text is also read as a part of a larger
    object: text that closes or continues that part leaves its last field unread or adds further ones.  That field holds
    a hash of the text, which the text itself cannot name.
    """
    strict = {"allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,string>>", strict)
    end = F.xxhash64(col).cast("string")
    around = F.from_json(F.concat(F.lit('{"text":['), col, F.lit('],"end":"'), end, F.lit('"}')), "map<string,string>", strict)
    whole = (F.size(F.map_keys(around)) == 2) & (F.get(F.map_values(around), F.lit(1)) == end)
    return F.when(whole & (F.size(parsed) == 1), F.get(parsed, F.lit(0)))


def calendar_date(col: Column) -> Column:
    """The date of a text that writes a real one as YYYY-MM-DD; NULL for any other text."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), col.try_cast("date"))


def money(col: Column) -> Column:
    """Cast an exact sum back to the money type."""
    return col.cast(MONEY)


def amount() -> Column:
    """Sales amount of a line: net amount, else the sales actual, else 0."""
    return F.coalesce(F.col("net_amount"), F.col("sales_actual"), F.lit(0).cast(MONEY))


def purchase_amount() -> Column:
    """Purchase amount of a line: landing price, else the purchase actual, else 0."""
    return F.coalesce(F.col("dealer_landing_price"), F.col("purchase_actual"), F.lit(0).cast(MONEY))


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero; NULL stays NULL."""
    scale = float(10 ** digits)
    x = col.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` in double; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(100.0) * numerator.cast("double") / den)


def fixed2(col: Column) -> Column:
    """Text of a number with exactly two decimals, e.g. ``35.00``."""
    return col.cast("decimal(38,2)").cast("string")


def in_scope(col: Column, scope: Sequence[str] | None) -> Column:
    """Region filter; ``None`` keeps every row, a list keeps listed regions only."""
    if scope is None:
        return F.lit(True)
    return col.isin(list(scope))


def health_tag(tile: Column) -> Column:
    """Label of a tile from a three-way ``ntile``."""
    return (
        F.when(tile == 1, HEALTH_TAGS[0])
        .when(tile == 2, HEALTH_TAGS[1])
        .when(tile == 3, HEALTH_TAGS[2])
    )


def decline_kernel(series: Sequence[Column]) -> tuple[Column, Column]:
    """Sustained-decline rule over a series given oldest first.

    A step is a decline when ``prev > 0 and cur < prev``; its size is
    ``100 * (prev - cur) / prev``.  Returns the number of declining steps and,
    when there are two or more, the mean size of the declining steps (2 dp).
    Steps are summed in series order so the double result is reproducible.
    """
    count = F.lit(0)
    total = F.lit(0.0)
    for prev, cur in zip(series, series[1:]):
        declining = (prev > 0) & (cur < prev)
        size = F.lit(100.0) * (prev - cur).cast("double") / prev.cast("double")
        count = count + F.when(declining, 1).otherwise(0)
        total = total + F.when(declining, size).otherwise(F.lit(0.0))
    avg = F.when(count >= 2, round_half_away(total / count.cast("double"), 2))
    return count.cast("int"), avg
