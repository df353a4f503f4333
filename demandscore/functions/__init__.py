"""Column expressions shared by the operators; all run inside the JVM."""

from demandscore.functions.dates import (
    first_of_month,
    in_months,
    month_label,
    months_between_inclusive,
    parse_month,
    window_bounds,
)
from demandscore.functions.keys import alias_bu, norm, null_safe_text, pack_key, strip
from demandscore.functions.labels import bu_label, winner_label, winner_rank
from demandscore.functions.numbers import clean_double, lenient_double, safe_ratio

__all__ = [
    "alias_bu", "bu_label", "clean_double", "first_of_month", "in_months", "lenient_double", "month_label",
    "months_between_inclusive", "norm", "null_safe_text", "pack_key", "parse_month",
    "safe_ratio", "strip", "window_bounds", "winner_label", "winner_rank",
]
