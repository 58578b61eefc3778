"""Column expressions shared by the operators."""

from clubfunnel.functions.columns import (
    norm_text,
    decode_day_key,
    try_decode_day_key,
    day_start,
    add_days,
    month_bounds,
)

__all__ = [
    "norm_text", "decode_day_key", "try_decode_day_key", "day_start", "add_days",
    "month_bounds",
]
