"""Expressions over timing-feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the feed's flag codes.
FLAG_LABELS = {1: "Green", 2: "Yellow", 3: "Red", 4: "Checkered", 8: "Warm Up", 9: "Not Active"}

# Labels of the feed kinds: the live poll, the three official stage results and
# the live qualifying data.
FEED_LABELS = {0: "live-feed", 1: "stage1-feed", 2: "stage2-feed", 3: "stage3-feed",
               10: "live-qualifying-data"}

# Codes of the result columns a stage can be read from.
STAGE_COLUMNS = {-1: "qual", 1: "stage1", 2: "stage2", 3: "stage3", 0: "finish"}

FLAG_CHECKERED = 4
FLAG_GREEN = 1
FLAG_NOT_ACTIVE = 9
FEED_LIVE = 0


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def flag_label(flag: Column) -> Column:
    """'Green', 'Yellow', ...; an unknown code n gives 'Flag n not defined'."""
    known = F.try_element_at(_literal_map(FLAG_LABELS), flag)
    unknown = F.concat(F.lit("Flag "), flag.cast("string"), F.lit(" not defined"))
    return F.when(flag.isNotNull(), F.coalesce(known, unknown))


def feed_label(feed_type: Column) -> Column:
    return F.try_element_at(_literal_map(FEED_LABELS), feed_type)


def _complete(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["start_lap"].isNotNull() & s["end_lap"].isNotNull())


def laps_led_from_spans(spans: Column) -> Column:
    """Sum of inclusive lead spans, lap 0 not counted; 0 or no spans give NULL."""
    total = F.aggregate(
        _complete(spans), F.lit(0),
        lambda acc, s: acc + s["end_lap"] - F.greatest(s["start_lap"], F.lit(1)) + F.lit(1))
    return F.nullif(total, F.lit(0))


def laps_led_legacy(spans: Column) -> Column:
    """Older rule: spans ending at lap 0 are skipped, the others counted inclusively."""
    kept = F.filter(_complete(spans), lambda s: s["end_lap"] != 0)
    total = F.aggregate(kept, F.lit(0),
                        lambda acc, s: acc + s["end_lap"] - s["start_lap"] + F.lit(1))
    return F.nullif(total, F.lit(0))


def last_pit(pit_stops: Column) -> Column:
    """Lap of the last listed pit stop (list order, not the largest); 0 means none."""
    return F.nullif(F.try_element_at(pit_stops, F.lit(-1))["pit_in_lap_count"], F.lit(0))


def gap_text(delta: Column, running_position: Column, last_lap_time: Column) -> Column:
    """Laps down as a whole number, else the leader's lap time or the gap, to 3 decimals."""
    return (F.when(delta < 0, delta.cast("bigint").cast("string"))
            .when(running_position == 1, _three_decimals(last_lap_time))
            .otherwise(_three_decimals(delta)))


def _three_decimals(x: Column) -> Column:
    return F.when(x.isNotNull(), F.format_string("%.3f", x))


def stage_target(finish_at_lap: Column, laps_in_race: Column) -> Column:
    """Last lap of the running stage, or of the race when no stage is announced."""
    return F.when(finish_at_lap.isNotNull() & (finish_at_lap != 0), finish_at_lap).otherwise(laps_in_race)


def stage_to_go(finish_at_lap: Column, lap_number: Column, laps_to_go: Column) -> Column:
    return (F.when(finish_at_lap.isNotNull() & (finish_at_lap != 0), finish_at_lap - lap_number)
            .otherwise(laps_to_go))


def elapsed_text(seconds: Column) -> Column:
    """H:MM:SS, with a 'D day(s), ' prefix from one day on (days by floor division)."""
    days = F.floor(seconds / F.lit(86400)).cast("bigint")
    rest = seconds - days * F.lit(86400)
    clock = F.format_string("%d:%02d:%02d", F.floor(rest / 3600).cast("bigint"),
                            F.floor((rest % 3600) / 60).cast("bigint"), (rest % 60).cast("bigint"))
    prefix = F.when(days == 0, F.lit("")).otherwise(
        F.concat(days.cast("string"), F.when(F.abs(days) == 1, F.lit(" day, ")).otherwise(F.lit(" days, "))))
    return F.when(seconds.isNotNull(), F.concat(prefix, clock))


def car_number(vehicle_number: Column) -> Column:
    """The car's number as an integer ('08' is 8); NULL when it is not a number."""
    return vehicle_number.try_cast("int")
