"""Declared schemas of the twelve catalogue and circulation tables.

Bib, item, order, patron and volume records share one id space, so every
record id is a bigint; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NAME = StructType([
    StructField("display_order", IntegerType(), True),
    StructField("first_name", StringType(), True),
    StructField("middle_name", StringType(), True),
    StructField("last_name", StringType(), True),
])

TABLE_SCHEMAS: dict[str, StructType] = {
    "record_metadata": _schema(
        ("id", LongType()), ("record_type_code", StringType()), ("record_num", IntegerType()),
        ("creation_date_gmt", TimestampType()), ("record_last_updated_gmt", TimestampType()),
        ("deletion_date_gmt", TimestampType())),
    "bib_record_property": _schema(
        ("bib_record_id", LongType()), ("best_title", StringType()), ("best_author", StringType()),
        ("material_code", StringType()), ("publish_year", IntegerType())),
    "item_record": _schema(
        ("id", LongType()), ("barcode", StringType()), ("location_code", StringType()),
        ("item_status_code", StringType()), ("itype_code_num", IntegerType()),
        ("checkout_statistic_group_code_num", IntegerType()),
        ("record_creation_date_gmt", TimestampType())),
    "bib_record_item_record_link": _schema(
        ("bib_record_id", LongType()), ("item_record_id", LongType()),
        ("items_display_order", IntegerType())),
    "order_record": _schema(
        ("id", LongType()), ("bib_record_id", LongType()), ("order_status_code", StringType()),
        ("accounting_unit_code_num", IntegerType()), ("order_date_gmt", TimestampType()),
        ("copies", IntegerType()), ("location_code", StringType())),
    "holds": _schema(
        ("id", LongType()), ("patron_record_id", LongType()), ("record_id", LongType()),
        ("placed_gmt", TimestampType()), ("status", StringType()),
        ("pickup_location_code", StringType()), ("is_frozen", BooleanType()),
        ("expires_gmt", TimestampType())),
    "checkouts": _schema(
        ("item_record_id", LongType()), ("patron_record_id", LongType()),
        ("checkout_gmt", TimestampType()), ("due_gmt", TimestampType()),
        ("loanrule_code_num", IntegerType()), ("renewal_count", IntegerType())),
    "phrase_entry": _schema(
        ("id", LongType()), ("record_id", LongType()), ("index_tag", StringType()),
        ("varfield_type_code", StringType()), ("occurrence", IntegerType()),
        ("index_entry", StringType())),
    "varfield": _schema(
        ("varfield_id", LongType()), ("record_id", LongType()), ("varfield_type_code", StringType()),
        ("marc_tag", StringType()), ("occ_num", IntegerType()), ("tag", StringType()),
        ("content", StringType())),
    "patron_record": _schema(
        ("id", LongType()), ("ptype_code", IntegerType()), ("home_library_code", StringType()),
        ("expiration_date_gmt", TimestampType()), ("names", ArrayType(NAME, True))),
    "iii_user": _schema(
        ("name", StringType()), ("full_name", StringType()), ("location_code", StringType()),
        ("statistic_group_code_num", IntegerType())),
    "statistic_group": _schema(
        ("code", IntegerType()), ("name", StringType()), ("location_code", StringType())),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def shape(dtype) -> str:
    """Names and types of a data type, nested ones included, without nullability."""
    if isinstance(dtype, StructType):
        return "struct<" + ",".join(f"{f.name}:{shape(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, ArrayType):
        return f"array<{shape(dtype.elementType)}>"
    return dtype.simpleString()


def matches(actual: StructType, declared: StructType) -> bool:
    """True when ``actual`` has exactly the declared columns and types (any order).

    Nested types are compared whole, field order included.
    """
    def columns(schema: StructType) -> dict[str, str]:
        return {f.name: shape(f.dataType) for f in schema.fields}
    return len(actual.fields) == len(declared.fields) and columns(actual) == columns(declared)
