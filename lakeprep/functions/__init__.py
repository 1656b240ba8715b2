"""Column expressions built only from Spark built-ins, so they stay in whole-stage codegen."""

from lakeprep.functions.dates import epoch_seconds_to_date, month_start
from lakeprep.functions.numeric import exact_sum, percent, round_half_up
from lakeprep.functions.text import (
    at_sign_count,
    email_status,
    normalize_email,
    title_case,
    upper_case,
    upper_trim,
)

__all__ = [
    "at_sign_count",
    "email_status",
    "epoch_seconds_to_date",
    "exact_sum",
    "month_start",
    "normalize_email",
    "percent",
    "round_half_up",
    "title_case",
    "upper_case",
    "upper_trim",
]
