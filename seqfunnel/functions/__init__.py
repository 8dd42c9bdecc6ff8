"""Column expressions shared by the analyses: time, parameter bag and item names."""

from seqfunnel.functions.names import STEPS, clean_item_name, step_index, step_rank
from seqfunnel.functions.params import event_param, session_id, session_number
from seqfunnel.functions.time import (
    local_day,
    local_wall_clock,
    micros_to_ts,
    parse_event_time,
    seconds_between,
    time_bucket,
    utc_day,
)

__all__ = [
    "STEPS",
    "clean_item_name",
    "step_index",
    "step_rank",
    "event_param",
    "session_id",
    "session_number",
    "local_day",
    "local_wall_clock",
    "micros_to_ts",
    "seconds_between",
    "time_bucket",
    "utc_day",
]
