"""Column expressions whose semantics the reports pin down exactly."""

from loanflow.functions.timefn import (
    date_lit,
    elapsed_days,
    epoch_seconds,
    month_label,
    on_day,
    parts_to_date,
    ts_lit,
)

__all__ = ["date_lit", "elapsed_days", "epoch_seconds", "month_label", "on_day", "parts_to_date", "ts_lit"]
