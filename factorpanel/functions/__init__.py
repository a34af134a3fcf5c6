"""Column expressions shared by the operators."""

from factorpanel.functions.arith import (
    clip, finite_or_null, log_floor, nan_to_null, safe_div,
)

__all__ = ["clip", "finite_or_null", "log_floor", "nan_to_null", "safe_div"]
