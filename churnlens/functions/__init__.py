"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from churnlens.functions.text import is_missing, null_if_missing, strip_ws
from churnlens.functions.numeric import (
    exact_avg,
    exact_parts,
    exact_sum,
    parse_number,
    parse_small_int,
    round_half_even,
    small_int_problem,
)
from churnlens.functions.bands import right_closed_band

__all__ = [
    "is_missing",
    "null_if_missing",
    "strip_ws",
    "exact_avg",
    "exact_parts",
    "exact_sum",
    "parse_number",
    "parse_small_int",
    "round_half_even",
    "small_int_problem",
    "right_closed_band",
]
