"""Vendor holdings extracts: single-volume titles a library owns or has on order.

A title is in scope when it has copies, none of its copies in any library
carries a volume field, and the library's profile qualifies it by a copy
(shelf location prefix, status rule) or an order (accounting unit, status
rule).  The extract sends the control number and the ISBNs of each title
whose material code is a book-like one, as MARC 21 records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import resolve_as_of
from shelfspark.functions.isbn import ISBN_PATTERN, control_number, leading_isbn
from shelfspark.functions.marc import encode_record, holdings_fields, oversized
from shelfspark.functions.text import tokens_until_empty
from shelfspark.operators.relational import union_all
from shelfspark.sources.tables import LibraryTables, library_tables

# Material codes of the titles a vendor extract covers.
EXTRACT_MATERIALS = ["2", "f", "9", "a", "e", "o", "p", "t"]


@dataclass(frozen=True)
class HoldingsProfile:
    """How one library's copies and orders qualify a title."""

    library: str
    location_prefix: str
    excluded_item_statuses: tuple[str, ...] | None  # None: any status, null included
    accounting_unit: int
    order_statuses: tuple[str, ...] | None  # None: any status, null included

    def item_rule(self) -> Column:
        rule = F.col("location_code").startswith(self.location_prefix)
        if self.excluded_item_statuses is not None:
            rule = rule & F.col("item_status_code").isNotNull() & \
                ~F.col("item_status_code").isin(list(self.excluded_item_statuses))
        return rule

    def order_rule(self) -> Column:
        rule = F.col("accounting_unit_code_num") == self.accounting_unit
        if self.order_statuses is not None:
            rule = rule & F.col("order_status_code").isin(list(self.order_statuses))
        return rule


PROFILES = {
    "blm": HoldingsProfile("blm", "blm", ("w", "$", "z"), 5, ("o", "q")),
    "con": HoldingsProfile("con", "co", None, 8, None),
}


def profile_of(library) -> HoldingsProfile:
    return library if isinstance(library, HoldingsProfile) else PROFILES[library]


def linked_pairs(tables: LibraryTables) -> DataFrame:
    """Distinct (bib, item) links."""
    return tables.bib_record_item_record_link.select("bib_record_id", "item_record_id").distinct()


def single_volume(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, linked_items)``: bibs with copies, none with a volume field."""
    volume_items = (tables.varfield
                    .filter((F.col("varfield_type_code") == "v") & F.col("content").isNotNull())
                    .select(F.col("record_id").alias("item_record_id")).distinct())
    links = linked_pairs(tables)
    multi = links.join(volume_items, "item_record_id", "left_semi").select("bib_record_id").distinct()
    return (links.groupBy("bib_record_id").agg(F.count(F.lit(1)).alias("linked_items"))
            .join(multi, "bib_record_id", "left_anti"))


def single_volume_bibs(spark: SparkSession, source) -> DataFrame:
    """Titles with copies and no multi-volume copies anywhere."""
    return single_volume(library_tables(spark, source)).select(
        "bib_record_id", F.col("linked_items").cast("bigint"))


def scope(tables: LibraryTables, profile: HoldingsProfile) -> DataFrame:
    """``(bib_record_id, via_items, via_orders)`` of single-volume bibs the profile qualifies."""
    items = tables.item_record.filter(profile.item_rule()).select(F.col("id").alias("item_record_id"))
    by_items = (linked_pairs(tables).join(items, "item_record_id", "left_semi")
                .select("bib_record_id", F.lit(True).alias("via_items"), F.lit(False).alias("via_orders")))
    by_orders = (tables.order_record.filter(profile.order_rule() & F.col("bib_record_id").isNotNull())
                 .select("bib_record_id", F.lit(False).alias("via_items"), F.lit(True).alias("via_orders")))
    flags = (by_items.unionByName(by_orders).groupBy("bib_record_id")
             .agg(F.max("via_items").alias("via_items"), F.max("via_orders").alias("via_orders")))
    # An inner join with the (distinct) single-volume bibs, rather than a semi
    # join, keeps Catalyst from copying the single-volume plan into both union
    # branches.
    return single_volume(tables).select("bib_record_id").join(flags, "bib_record_id")


def vendor_scope_bibs(spark: SparkSession, source, libraries=("blm", "con")) -> DataFrame:
    """Per library profile, the qualifying single-volume titles and what qualifies them."""
    tables = library_tables(spark, source)
    return union_all([scope(tables, profile_of(lib)).select(
        F.lit(profile_of(lib).library).alias("library"), "bib_record_id", "via_items", "via_orders")
        for lib in libraries])


def isbn_subfields(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, isbn)`` of every 020 $a subfield; the ISBN is null if none can be extracted."""
    return (tables.varfield.filter((F.col("marc_tag") == "020") & (F.col("tag") == "a"))
            .select(F.col("record_id").alias("bib_record_id"), leading_isbn(F.col("content")).alias("isbn")))


def joined_isbns(subfields: DataFrame, *by: str) -> DataFrame:
    """``(by..., isbns, isbn_list, subfields)``: the ISBNs of each group, as text and as a list."""
    grouped = subfields.groupBy(*by).agg(F.array_join(F.array_sort(F.collect_set("isbn")), "|").alias("isbns"),
                                         F.count(F.lit(1)).alias("subfields"))
    return grouped.select(*by, "isbns", tokens_until_empty(F.col("isbns")).alias("isbn_list"), "subfields")


def isbns_per_bib(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, isbns, isbn_list, subfields)`` of records with 020 $a subfields."""
    return joined_isbns(isbn_subfields(tables), "bib_record_id")


def bib_isbns(spark: SparkSession, source) -> DataFrame:
    """Each title's ISBNs, as the joined text of the extract and as the MARC list."""
    return isbns_per_bib(library_tables(spark, source))


def control_number_rows(tables: LibraryTables) -> DataFrame:
    """Every 001 field with its numeric control number."""
    return (tables.varfield.filter(F.col("marc_tag") == "001")
            .select("varfield_id", F.col("record_id").alias("bib_record_id"), "content",
                    control_number(F.col("content")).alias("control_number")))


def control_numbers(spark: SparkSession, source) -> DataFrame:
    """The numeric control number of every control-number field."""
    return control_number_rows(library_tables(spark, source))


def invalid_isbns(spark: SparkSession, source) -> DataFrame:
    """ISBN subfields from which no ISBN can be extracted."""
    tables = library_tables(spark, source)
    return (tables.varfield
            .filter((F.col("marc_tag") == "020") & (F.col("tag") == "a") & F.col("content").isNotNull()
                    & ~F.col("content").rlike(ISBN_PATTERN))
            .select("varfield_id", F.col("record_id").alias("bib_record_id"), "content"))


def extract_rows(tables: LibraryTables, *libraries) -> DataFrame:
    """``(library, record_id, control_number, isbns, isbn_list)`` of the libraries' extracts.

    Only titles in scope have their ISBNs grouped, and all libraries share
    one pass over the fields.
    """
    scopes = union_all([scope(tables, profile_of(library)).select(
        F.lit(profile_of(library).library).alias("library"), "bib_record_id") for library in libraries])
    materials = (tables.bib_record_property.filter(F.col("material_code").isin(EXTRACT_MATERIALS))
                 .select("bib_record_id"))
    subfields = scopes.join(materials, "bib_record_id", "left_semi").join(isbn_subfields(tables), "bib_record_id")
    numbers = control_number_rows(tables).select("bib_record_id", "control_number")
    return (joined_isbns(subfields, "library", "bib_record_id").join(numbers, "bib_record_id", "left")
            .select("library", F.col("bib_record_id").alias("record_id"),
                    F.coalesce("control_number", F.lit("")).alias("control_number"),
                    "isbns", "isbn_list"))


def vendor_holdings(spark: SparkSession, source, library: str = "blm") -> DataFrame:
    """One library's holdings extract: record id, control number, ISBNs."""
    tables = library_tables(spark, source)
    return extract_rows(tables, profile_of(library)).select("record_id", "control_number", "isbns")


def vendor_holdings_blm(spark: SparkSession, source) -> DataFrame:
    """Holdings extract of the library whose locations start with 'blm'."""
    return vendor_holdings(spark, source, "blm")


def vendor_holdings_con(spark: SparkSession, source) -> DataFrame:
    """Holdings extract of the library whose locations start with 'co'."""
    return vendor_holdings(spark, source, "con")


def vendor_holdings_rows(spark: SparkSession, source, as_of=None, libraries=("blm", "con")) -> DataFrame:
    """All libraries' extracts with library and run date (not written)."""
    return extract_rows(library_tables(spark, source), *libraries).select(
        "library", F.lit(resolve_as_of(as_of).date()).alias("run_date"), "record_id", "control_number", "isbns")


def field_rows(extract: DataFrame) -> DataFrame:
    """Long form of the extract's MARC fields: one row per field, 001 first."""
    fields = holdings_fields(F.col("control_number"), F.col("isbn_list"))
    return (extract.select("record_id", "control_number", F.posexplode(fields).alias("field_index", "field"))
            .select("record_id", "control_number", F.col("field_index").cast("int"),
                    F.col("field")["tag"].alias("tag"),
                    F.when(F.col("field")["tag"] == "001", F.col("field")["data"])
                    .otherwise(F.substring(F.col("field")["data"], 5, 1 << 30)).alias("data")))


def marc_fields(spark: SparkSession, source, library: str = "blm") -> DataFrame:
    """The MARC fields of each holdings record of ``library``, in long form."""
    tables = library_tables(spark, source)
    return field_rows(extract_rows(tables, profile_of(library)))


def marc_records(extract: DataFrame, library: str) -> DataFrame:
    """``(library, record_id, record, record_length, oversized)`` ISO 2709 records."""
    fields = holdings_fields(F.col("control_number"), F.col("isbn_list"))
    return extract.select(
        F.lit(library).alias("library"), "record_id",
        encode_record(fields).alias("record"), oversized(fields).alias("oversized")
    ).withColumn("record_length", F.octet_length("record").cast("int"))
