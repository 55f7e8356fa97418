"""Column-level building blocks shared by the operators."""

from aeflow.functions.timefn import (
    date_key,
    day_band,
    hour_ceil,
    hour_floor,
    micros_since_epoch,
    minute_boundaries,
    month_start,
    round_to_second,
    time_key,
)
from aeflow.functions.text import lenient_int, norm_code, ward_from_location, is_reason, whole_number
from aeflow.functions.occupancy import occupancy_pct
from aeflow.functions.periods import parse_period, period_shape_ok

__all__ = [
    "date_key",
    "day_band",
    "hour_ceil",
    "hour_floor",
    "micros_since_epoch",
    "minute_boundaries",
    "month_start",
    "round_to_second",
    "time_key",
    "lenient_int",
    "norm_code",
    "ward_from_location",
    "is_reason",
    "whole_number",
    "occupancy_pct",
    "parse_period",
    "period_shape_ok",
]
