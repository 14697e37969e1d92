"""Column expressions of the rental domain (all built-in Spark functions, codegen friendly)."""

from rentflow.functions.rental import (
    as_of_literal,
    call_time,
    due_time,
    end_time,
    int_avg,
    is_out,
    is_overdue,
    late_days,
    late_penalty,
    long_label,
    money_sum,
    short_article,
    short_label,
)

__all__ = [
    "as_of_literal",
    "call_time",
    "due_time",
    "end_time",
    "int_avg",
    "is_out",
    "is_overdue",
    "late_days",
    "late_penalty",
    "long_label",
    "money_sum",
    "short_article",
    "short_label",
]
