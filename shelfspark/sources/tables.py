"""Loading the library tables from Parquet files or a database over JDBC.

``LibraryTables`` is a lazy catalogue: each table is read on first use with
its declared schema, so a report only scans the tables (and, through
Catalyst's column pruning, the columns) it needs.  Every report function of
this package accepts either a folder path or a ``LibraryTables``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfspark.session import use_utc
from shelfspark.sources.schema import TABLE_NAMES, TABLE_SCHEMAS, matches


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from the declared schema."""


class LibraryTables:
    """The catalogue and circulation tables of one source.

    ``reader`` maps a table name to an unchecked DataFrame; ``table(name)``
    checks it against the declared schema (no coercion) and caches it for
    the life of this object.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame], label: str):
        use_utc(spark)
        self.spark = spark
        self.label = label
        self._reader = reader
        self._frames: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as the source holds it, without the schema check."""
        return self._reader(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._reader(name)
            declared = TABLE_SCHEMAS.get(name)
            if declared is not None and not matches(df.schema, declared):
                raise SchemaMismatch(f"{name}: expected {declared.simpleString()}, "
                                     f"found {df.schema.simpleString()}")
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def restricted(self, name: str, column: str, keys: DataFrame) -> "LibraryTables":
        """A view of these tables where ``name`` keeps only rows whose ``column`` is in ``keys``.

        ``keys`` has one column of key values.  Plans written against whole
        tables can so be run on the rows a report needs.
        """
        key = keys.columns[0]
        reduced = self.table(name).join(keys.withColumnRenamed(key, column), column, "left_semi")
        view = LibraryTables(self.spark, self._reader, self.label)
        view._frames = dict(self._frames)
        view._frames[name] = reduced
        return view

    def register(self, names=TABLE_NAMES) -> list[str]:
        """Register the tables as temporary views for SQL reports."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return list(names)


def parquet_tables(spark: SparkSession, folder: str) -> LibraryTables:
    """Tables stored as ``<folder>/<table>.parquet`` (a file or a folder of parts)."""
    base = folder.rstrip("/")
    return LibraryTables(spark, lambda name: spark.read.parquet(f"{base}/{name}.parquet"), base)


def jdbc_tables(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
                schema_name: str | None = None) -> LibraryTables:
    """Tables read over JDBC, in parallel ranges where a partitioning is given.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)``;
    Spark then issues one range query per partition.  Timestamps arrive as
    instants and are kept in UTC by the session.
    """
    props = dict(properties or {})
    parts = dict(partitioning or {})

    def read(name: str) -> DataFrame:
        table = f"{schema_name}.{name}" if schema_name else name
        if name in parts:
            column, lower, upper, count = parts[name]
            return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                                   numPartitions=count, properties=props)
        return spark.read.jdbc(url, table, properties=props)

    return LibraryTables(spark, read, url)


def library_tables(spark: SparkSession, source) -> LibraryTables:
    """Accept a folder path or an existing ``LibraryTables``."""
    if isinstance(source, LibraryTables):
        return source
    if isinstance(source, str):
        return parquet_tables(spark, source)
    raise TypeError(f"unsupported table source: {source!r}")


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of all columns, so that counting repeated rows need not shuffle whole rows."""
    nested = {f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, StructType))}
    values = [F.to_json(F.struct(name), {"ignoreNullFields": "false"}) if name in nested else F.col(name)
              for name in sorted(df.columns)]
    # The hash passes over nulls, so which values are null is hashed too.
    nulls = F.concat(*[F.when(F.col(name).isNull(), "0").otherwise("1") for name in df.columns])
    return F.struct(F.xxhash64(nulls, *values).alias("one"), F.xxhash64(F.lit("other"), *values, nulls).alias("other"))


def table_load_report(spark: SparkSession, source) -> DataFrame:
    """Per table: schema check and counts of rows, null keys, repeated rows and keys.

    One pass per table: rows are grouped by key and a digest of all their
    columns (nested ones included), which gives the distinct-row count; key
    statistics follow from the grouped rows.  A table whose schema differs is not coerced and
    gets null counts.
    """
    tables = library_tables(spark, source)
    reports = []
    for name in TABLE_NAMES:
        df = tables.raw(name)
        if not matches(df.schema, TABLE_SCHEMAS[name]):
            reports.append(spark.createDataFrame(
                [(name, False, None, None, None, None)],
                "table_name string, schema_ok boolean, rows bigint, null_keys bigint, "
                "repeated_rows bigint, repeated_keys bigint"))
            continue
        key = df.columns[0]
        grouped = df.groupBy(key, row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        report = grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n"))), F.lit(0)).alias("_keyed_rows"),
            F.count_distinct(F.col(key)).alias("_distinct_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(True).alias("schema_ok"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("null_keys").cast("bigint").alias("null_keys"),
            (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
            (F.col("_keyed_rows") - F.col("_distinct_keys")).cast("bigint").alias("repeated_keys"),
        )
        reports.append(report)
    result = reports[0]
    for other in reports[1:]:
        result = result.unionByName(other)
    return result


def library_table_load(spark: SparkSession, source) -> DataFrame:
    """Load and check the twelve tables, register them as views, report per table."""
    tables = library_tables(spark, source)
    report = table_load_report(spark, tables)
    for name in TABLE_NAMES:
        if matches(tables.raw(name).schema, TABLE_SCHEMAS[name]):
            tables.table(name).createOrReplaceTempView(name)
    return report
