"""Parsing of item transit messages.

A transit message reads ``<Dy Mon DD YYYY HH:MIAM>: IN TRANSIT from <login>
to <location>``.  Splitting is case-sensitive and follows the message text
exactly, so a login ending in 'to' yields an empty destination.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSIT_MARKER = "IN TRANSIT"

# Message time after the weekday word is dropped, read as a UTC instant.
MESSAGE_TIME_FORMAT = "MMM d yyyy h:mma Z"


def time_text(message: Column) -> Column:
    """The text before the first ': IN', or the whole message."""
    return F.split_part(message, F.lit(": IN"), F.lit(1))


def message_time(text: Column) -> Column:
    """Read 'Wed Jan 14 2026 11:57AM' as a UTC timestamp; null when it does not read.

    Leading, trailing and repeated spaces are ignored and the weekday word
    is not checked.
    """
    squeezed = F.trim(F.regexp_replace(text, " +", " "))
    without_weekday = F.regexp_replace(squeezed, "^[^ ]+ ", "")
    has_weekday = squeezed.contains(" ")
    parsed = F.try_to_timestamp(F.concat(without_weekday, F.lit(" +0000")), F.lit(MESSAGE_TIME_FORMAT))
    return F.when(has_weekday, parsed)


def origin_login(message: Column) -> Column:
    """Text after the first 'from ' (up to a second one), cut before ' to'; '' if absent."""
    return F.split_part(F.split_part(message, F.lit("from "), F.lit(2)), F.lit(" to"), F.lit(1))


def destination(message: Column) -> Column:
    """Text between the first and second 'to ' of the whole message; '' if absent."""
    return F.split_part(message, F.lit("to "), F.lit(2))
