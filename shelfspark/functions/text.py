"""Text and list expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_label(type_code: Column, record_num: Column) -> Column:
    """Display label such as ``b1000123a``: type, number, then 'a'; null in, null out."""
    return F.concat(type_code, record_num.cast("string"), F.lit("a"))


def joined_distinct(values: Column, separator: str, empty_as_null: bool = True) -> Column:
    """Aggregate: distinct non-null strings, ascending by code point, joined.

    ``empty_as_null`` gives null when no value exists; otherwise ''.
    Spark compares strings by UTF-8 bytes, which is code point order.
    """
    distinct = F.array_sort(F.collect_set(values))
    joined = F.array_join(distinct, separator)
    if empty_as_null:
        return F.when(F.size(distinct) > 0, joined)
    return joined


def tokens_until_empty(text: Column, separator: str = "|") -> Column:
    """Split ``text`` and keep the tokens before the first empty one.

    '' gives an empty list; 'a||b' gives ['a'].
    """
    parts = F.split(text, "\\" + separator if separator in "|.^$*+?()[]{}\\" else separator)
    first_empty = F.array_position(F.concat(parts, F.array(F.lit(""))), F.lit(""))
    return F.slice(parts, F.lit(1), (first_empty - 1).cast("int"))


def html_escape(text: Column) -> Column:
    """Escape &, <, >, double and single quotes as HTML entities; null stays null."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return escaped


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes other than A-Z a-z 0-9 - _ . ~ (space is %20).

    Spark's ``url_encode`` follows the form encoding (space as '+', '*' and
    '~' differ); three replacements turn it into the URI form.  A literal
    '+' is already %2B there, so every remaining '+' was a space.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def csv_field(value: Column) -> Column:
    """One CSV field: null as empty, quoted when it holds a comma, quote, CR or LF.

    Inner quotes are doubled and an embedded line break is written as CRLF.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(
        F.lit('"'),
        F.regexp_replace(F.replace(text, F.lit('"'), F.lit('""')), "\r?\n", "\r\n"),
        F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_record(*values: Column) -> Column:
    """A CSV line (without its line end) of the given fields."""
    return F.concat_ws(",", *[csv_field(v) for v in values])
