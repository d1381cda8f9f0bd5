"""Driver-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decorations that timing feeds add to driver names, removed in this order:
# a car-number marker, the ineligible-for-points marker, a leading star and a
# trailing provisional marker.
NAME_DECORATIONS = (" #", "(i)", "* ", " (P)")

# Feed marker of a driver who is ineligible for points.
INELIGIBLE_MARKER = "(i)"


def clean_name(raw: Column) -> Column:
    """Remove each decoration in turn, one pass each, with no trimming.

    'Cy Moss (i)' becomes 'Cy Moss ' with its trailing space: names are joined on
    ids, never on the cleaned text, so the space is kept as the feed implies.
    """
    out = raw
    for token in NAME_DECORATIONS:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def name_or_unknown(stored_name: Column, driver_id: Column) -> Column:
    """Stored driver name, or a message telling the operator to load the driver."""
    message = F.concat(
        F.lit("ID "), driver_id.cast("string"),
        F.lit(' not in database. Run "Database.update_drivers"'))
    return F.coalesce(stored_name, message)
