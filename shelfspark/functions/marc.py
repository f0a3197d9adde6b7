"""MARC 21 records in ISO 2709 form, built with native column expressions.

A record is a 24-byte leader, a 12-byte directory entry per field (tag,
4-digit length, 5-digit offset from the first field), a field terminator,
the fields each ended by the terminator, and a record terminator.  Lengths
count UTF-8 bytes.  ``lpad`` would truncate silently, so oversized fields
and records are flagged rather than encoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_TERMINATOR = "\x1e"
RECORD_TERMINATOR = "\x1d"
SUBFIELD_DELIMITER = "\x1f"
MAX_FIELD_BYTES = 9_999
MAX_RECORD_BYTES = 99_999
LEADER_MIDDLE = "    a22"
LEADER_END = "   4500"


def holdings_fields(control_number: Column, isbn_list: Column) -> Column:
    """Fields of a holdings record: one 001, then one 020 $a per ISBN, in order.

    Returns ``array<struct<tag, data>>`` where ``data`` is the field body
    without its terminator.
    """
    control = F.array(F.struct(F.lit("001").alias("tag"), control_number.alias("data")))
    isbns = F.transform(isbn_list, lambda isbn: F.struct(
        F.lit("020").alias("tag"),
        F.concat(F.lit("  " + SUBFIELD_DELIMITER + "a"), isbn).alias("data")))
    return F.concat(control, isbns)


def encode_record(fields: Column) -> Column:
    """ISO 2709 bytes (as a string) of ``array<struct<tag, data>>`` fields."""
    bodies = F.transform(fields, lambda f: F.concat(f["data"], F.lit(FIELD_TERMINATOR)))
    lengths = F.transform(bodies, lambda b: F.octet_length(b))
    offsets = F.transform(lengths, lambda _, i: F.aggregate(
        F.slice(lengths, F.lit(1), i), F.lit(0), lambda acc, x: acc + x))
    directory = F.array_join(F.transform(
        F.arrays_zip(fields.alias("f"), lengths.alias("n"), offsets.alias("o")),
        lambda e: F.concat(e["f"]["tag"], F.lpad(e["n"].cast("string"), 4, "0"),
                           F.lpad(e["o"].cast("string"), 5, "0"))), "")
    base = F.lit(25) + F.lit(12) * F.size(fields)
    total = base + F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x) + F.lit(1)
    leader = F.concat(F.lpad(total.cast("string"), 5, "0"), F.lit(LEADER_MIDDLE),
                      F.lpad(base.cast("string"), 5, "0"), F.lit(LEADER_END))
    return F.concat(leader, directory, F.lit(FIELD_TERMINATOR), F.array_join(bodies, ""),
                    F.lit(RECORD_TERMINATOR))


def oversized(fields: Column) -> Column:
    """True when a field body exceeds 9,999 bytes or the record 99,999 bytes."""
    lengths = F.transform(fields, lambda f: F.octet_length(f["data"]) + F.lit(1))
    longest = F.array_max(lengths)
    total = (F.lit(25) + F.lit(12) * F.size(fields)
             + F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x) + F.lit(1))
    return (longest > MAX_FIELD_BYTES) | (total > MAX_RECORD_BYTES)


def _number(record: Column, start: Column | int, digits: int) -> Column:
    """``digits`` digits of a binary record from byte ``start`` (from 1) on; null if others stand there."""
    text = F.substring(record, start, digits).cast("string")
    return F.when(text.rlike(f"^[0-9]{{{digits}}}$"), text.try_cast("int"))


def decode_record(record: Column) -> Column:
    """Fields of a binary ISO 2709 record that lacks its record terminator.

    Returns ``array<struct<tag, data>>`` in directory order, or null where the leader
    or the directory does not fit the record's bytes.
    """
    size, base, end = F.octet_length(record), _number(record, 13, 5), F.lit(FIELD_TERMINATOR)
    framed = ((_number(record, 1, 5) == size + 1) & (base >= 25) & (base <= size) & ((base - 25) % 12 == 0)
              & (F.substring(record, base, 1).cast("string") == end))

    def field(at: Column) -> Column:
        start, length = _number(record, 32 + 12 * at, 5), _number(record, 28 + 12 * at, 4)
        body = F.substring(record, base + start + 1, length).cast("string")
        data = F.substring_index(body, FIELD_TERMINATOR, 1)
        whole = (length > 0) & (base + start + length <= size) & body.endswith(end) & (F.octet_length(data) == length - 1)
        return F.struct(F.substring(record, 25 + 12 * at, 3).cast("string").alias("tag"), F.when(whole, data).alias("data"))

    count = ((base - 25) / 12).cast("int")
    fields = F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), field)).otherwise(
        F.array().cast("array<struct<tag:string,data:string>>"))
    return F.when(framed & ~F.exists(F.when(framed, fields), lambda f: f["data"].isNull()), fields)


def subfields(data: Column) -> Column:
    """``array<struct<indicators, code, value>>`` of a field; one without subfields has its data as the only value."""
    text, parts = "string", F.split(data, SUBFIELD_DELIMITER, -1)
    coded = F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda part: F.struct(
        F.right(parts[0], F.lit(2)).alias("indicators"), F.substring(part, 1, 1).alias("code"),
        F.substring(part, 2, 1 << 30).alias("value")))
    return F.when(F.size(parts) > 1, coded).otherwise(F.array(F.struct(
        F.lit(None).cast(text).alias("indicators"), F.lit(None).cast(text).alias("code"), data.alias("value"))))
