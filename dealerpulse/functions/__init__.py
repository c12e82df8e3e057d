"""Column expressions and small frame helpers shared by the operators."""

from dealerpulse.functions.exprs import (
    amount,
    decline_kernel,
    fixed2,
    health_tag,
    in_scope,
    money,
    purchase_amount,
    ratio_pct,
    round_half_away,
)
from dealerpulse.functions.months import Months, add_months, month_start

__all__ = [
    "Months",
    "add_months",
    "amount",
    "decline_kernel",
    "fixed2",
    "health_tag",
    "in_scope",
    "money",
    "month_start",
    "purchase_amount",
    "ratio_pct",
    "round_half_away",
]
