"""Column expressions built from Spark's built-in functions (JVM side, codegen-friendly)."""

from kasa.functions.calendar import day_of_month, day_of_week, is_weekend
from kasa.functions.numeric import cents_half_even, floor_at_zero, money
from kasa.functions.text import case_accent_insensitive

__all__ = [
    "case_accent_insensitive",
    "cents_half_even",
    "day_of_month",
    "day_of_week",
    "floor_at_zero",
    "is_weekend",
    "money",
]
