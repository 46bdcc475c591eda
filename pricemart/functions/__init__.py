"""Column expressions and reusable aggregation plans."""

from pricemart.functions.parse import (
    is_iso_date,
    is_padded,
    parse_dot_decimal,
    parse_iso_date,
    strip_ws,
)
from pricemart.functions.quantiles import (
    approx_quantiles,
    nearest_rank_quantiles,
    rank_target,
    weighted_quantiles,
)

__all__ = [
    "approx_quantiles",
    "is_iso_date",
    "is_padded",
    "nearest_rank_quantiles",
    "parse_dot_decimal",
    "parse_iso_date",
    "rank_target",
    "strip_ws",
    "weighted_quantiles",
]
