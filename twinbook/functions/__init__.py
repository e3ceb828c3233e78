"""Column-level helpers shared by all operators."""

from twinbook.functions.text import (
    blank,
    norm_key,
    strip,
    to_exact,
    exact,
    EXACT,
    line_split,
)
from twinbook.functions.verdict import (
    presence,
    abs_diff,
    tolerance_passed,
    diff_rate,
    exception_flag,
)
from twinbook.functions.period import (
    month_label,
    month_period_label,
    month_key_from_cell,
    period_from_report_file,
    report_period_label,
)

__all__ = [
    "blank", "norm_key", "strip", "to_exact", "exact", "EXACT", "line_split",
    "presence", "abs_diff", "tolerance_passed", "diff_rate", "exception_flag",
    "month_label", "month_period_label", "month_key_from_cell",
    "period_from_report_file", "report_period_label",
]
