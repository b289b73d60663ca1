"""Column expressions used by the operators; all are built-in Spark expressions."""

from cohortflow.functions.charges import most_serious
from cohortflow.functions.dates import cap, is_bad_date_text, month_index, month_label, parse_date, stay_days, stay_months
from cohortflow.functions.text import blank, offense_key

__all__ = [
    "blank",
    "cap",
    "is_bad_date_text",
    "month_index",
    "month_label",
    "most_serious",
    "offense_key",
    "parse_date",
    "stay_days",
    "stay_months",
]
