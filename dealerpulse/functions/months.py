"""Calendar helpers: reporting months are computed once on the driver as
literals, so date predicates fold to constants and reach the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def add_months(d: date, n: int) -> date:
    """First day of the month ``n`` months after the month of ``d``."""
    index = d.year * 12 + (d.month - 1) + n
    return date(index // 12, index % 12 + 1, 1)


def month_number(day: Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


@dataclass(frozen=True)
class Months:
    """Complete months before ``as_of``: M1 is the month before as_of's month.

    ``start(n)`` / ``end(n)`` give the half-open range of Mn, ``ly_start`` and
    ``ly_end`` the range of M1 one year earlier.
    """

    as_of: date

    @property
    def current(self) -> date:
        return month_start(self.as_of)

    def start(self, n: int) -> date:
        return add_months(self.current, -n)

    def end(self, n: int) -> date:
        return add_months(self.current, -n + 1)

    @property
    def ly_start(self) -> date:
        return add_months(self.current, -13)

    @property
    def ly_end(self) -> date:
        return add_months(self.current, -12)
