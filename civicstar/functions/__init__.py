"""Column expressions built from Spark's own functions (all JVM-side, codegen-friendly)."""

from civicstar.functions.keys import surrogate_key
from civicstar.functions.calendar import (
    utc_date, utc_year, utc_month, utc_month_start, yyyymmdd, epoch_ms_to_timestamp,
    mark_time, mark_text, epoch_seconds_to_yyyymmdd,
)
from civicstar.functions.durations import duration_minutes, rounded_ratio

__all__ = [
    "surrogate_key", "utc_date", "utc_year", "utc_month", "utc_month_start", "yyyymmdd",
    "epoch_ms_to_timestamp", "mark_time", "mark_text", "epoch_seconds_to_yyyymmdd",
    "duration_minutes", "rounded_ratio",
]
