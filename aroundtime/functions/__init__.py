"""Column expressions shared by the operators and jobs."""

from aroundtime.functions.timecols import (
    epoch_ntz,
    epoch_micros,
    floor_time,
    micros_between,
    minutes_between,
    seconds_between,
)
from aroundtime.functions.labels import (
    NO_ERROR_LABEL,
    UNKNOWN_STATUS,
    code_text,
    fill_label,
)

__all__ = [
    "epoch_ntz",
    "epoch_micros",
    "floor_time",
    "micros_between",
    "minutes_between",
    "seconds_between",
    "NO_ERROR_LABEL",
    "UNKNOWN_STATUS",
    "code_text",
    "fill_label",
]
