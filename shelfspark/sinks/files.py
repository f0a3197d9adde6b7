"""Delivery files: CSV reports and MARC record files.

Files are written by Spark from the executors, one folder per report part
(``<path>/<part column>=<value>/``), each holding a single file whose rows
are in report order.  A listed part with no rows still gets an (empty or
header-only) file, which Spark's partitioned writer would otherwise skip.
Reruns overwrite only the parts they write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import csv_field, csv_record
from shelfspark.session import file_system

CRLF = "\r\n"


def numbered_csv_records(rows: DataFrame, part: str, columns: Sequence[str], order: Sequence[Column],
                         header: Sequence[str] | None = None, parts: Sequence[str] | None = None) -> DataFrame:
    """``(part, row_number, record)``: CSV lines per part, numbered in ``order``.

    Data rows are numbered 1, 2, ... within their part; ``header`` adds a
    row 0 to every part, including listed ``parts`` that have no rows.
    Numbering is a window over each part, which is also the unit written as
    one file.
    """
    number = F.row_number().over(Window.partitionBy(part).orderBy(*order)).cast("bigint")
    records = rows.select(F.col(part), number.alias("row_number"),
                          csv_record(*[F.col(c) for c in columns]).alias("record"))
    if header is not None:
        header_line = F.concat_ws(",", *[csv_field(F.lit(h)) for h in header])
        names = rows.select(part).distinct()
        if parts is not None:
            listed = rows.sparkSession.createDataFrame([(p,) for p in parts], f"{part} string")
            names = names.unionByName(listed).distinct()
        records = records.unionByName(names.select(part, F.lit(0).cast("bigint").alias("row_number"),
                                                   header_line.alias("record")))
    return records


def write_line_files(records: DataFrame, path: str, part: str, line_sep: str = CRLF,
                     parts: Sequence[str] = (), order: str = "row_number") -> None:
    """Write each part's ``record`` lines in ``order`` to ``<path>/<part>=<value>/``.

    Rows are shuffled by part and sorted within each task, so every part is
    one file in order.  Listed ``parts`` without rows get an empty file, in
    place of what an earlier run has left there.
    """
    (records.repartition(F.col(part)).sortWithinPartitions(part, order)
     .select(part, "record").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).option("lineSep", line_sep).text(path))
    for value in parts:
        if records.filter(F.col(part) == value).isEmpty():
            (records.sparkSession.createDataFrame([], "record string").coalesce(1).write.mode("overwrite")
             .option("lineSep", line_sep).text(f"{path}/{part}={value}"))


def write_marc_files(records: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Write MARC records back to back, as ``<path>/library=<name>/<name>.mrc`` for each part.

    Each record ends with the record terminator 0x1D, which serves as the
    text writer's line separator, so the record is written without it.
    """
    spark = records.sparkSession
    body = records.select("library", F.expr("substring(record, 1, length(record) - 1)").alias("record"),
                          "record_id")
    write_line_files(body, path, "library", line_sep="\x1d", parts=parts, order="record_id")
    for name in parts:
        system, folder = file_system(spark, f"{path}/library={name}")
        for file in system.listStatus(folder):
            if file.getPath().getName().startswith("part-"):
                system.rename(file.getPath(), file_system(spark, f"{path}/library={name}/{name}.mrc")[1])
