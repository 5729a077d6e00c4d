"""Column expressions shared by the operators: time arithmetic, text parsing, bands."""

from tidemark.functions.bands import age_band
from tidemark.functions.timefns import (
    duration_micros,
    epoch_millis,
    from_epoch_millis,
    tumble_start,
    utc_date,
    window_row_time,
)

__all__ = [
    "age_band",
    "duration_micros",
    "epoch_millis",
    "from_epoch_millis",
    "tumble_start",
    "utc_date",
    "window_row_time",
]
