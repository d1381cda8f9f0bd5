"""Column expressions used across paddock's operators.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from paddock.functions.feed import (
    car_number,
    elapsed_text,
    feed_label,
    flag_label,
    gap_text,
    last_pit,
    laps_led_from_spans,
    laps_led_legacy,
    stage_target,
    stage_to_go,
)
from paddock.functions.names import clean_name, name_or_unknown
