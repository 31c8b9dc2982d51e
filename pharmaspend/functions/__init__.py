"""Column expressions and distributed ranking helpers shared by the operators."""

from pharmaspend.functions.columns import (
    month_end,
    round_half_up,
    safe_pct,
    zero_if_missing,
)
from pharmaspend.functions.ranking import (
    exact_quantiles,
    ranked_top_k,
    with_positions,
)

__all__ = [
    "exact_quantiles",
    "month_end",
    "ranked_top_k",
    "round_half_up",
    "safe_pct",
    "with_positions",
    "zero_if_missing",
]
