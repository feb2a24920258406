"""Column expressions shared by the operators: text, dates, numbers and classes.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none runs Python per row.
"""

from regwatch.functions.classes import (
    compliance_flag,
    days_class,
    row_class,
    status_class,
    status_from_days,
    target_band,
    urgency,
    urgency_weight,
    validity_text,
)
from regwatch.functions.dates import (
    days_until,
    month_key,
    month_label,
    normalize_date_text,
    parse_day_first,
)
from regwatch.functions.numbers import (
    coerce_days_left,
    number_text,
    integer_text,
    pct,
    round_half_even,
    signed_int_text,
    signed_pct_text,
)
from regwatch.functions.text import (
    blank_to_null,
    code_category,
    division_norm,
    short_division,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "code_category",
    "coerce_days_left",
    "number_text",
    "compliance_flag",
    "days_class",
    "days_until",
    "division_norm",
    "integer_text",
    "month_key",
    "month_label",
    "normalize_date_text",
    "parse_day_first",
    "pct",
    "round_half_even",
    "row_class",
    "short_division",
    "signed_int_text",
    "signed_pct_text",
    "status_class",
    "status_from_days",
    "strip_ws",
    "target_band",
    "urgency",
    "urgency_weight",
    "validity_text",
]
