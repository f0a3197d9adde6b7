"""Reading MARC 21 files in ISO 2709 form.

Records lie back to back, so files are cut at record terminators and large ones are
read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.marc import RECORD_TERMINATOR, decode_record, subfields
from shelfspark.sinks.tables import overwrite_partitions


def marc_records(spark: SparkSession, path: str) -> DataFrame:
    """``(library, record, fields)`` of every record in ``<path>/library=<name>/``; damaged records have null fields."""
    lines = spark.read.schema("value string, library string").option("lineSep", RECORD_TERMINATOR).text(path)
    return (lines.select("library", F.col("value").cast("binary").alias("record"))
            .withColumn("fields", decode_record(F.col("record"))))


def load_marc_files(spark: SparkSession, path: str, rejects: str) -> DataFrame:
    """One row per subfield of each sound record; damaged records go to the table ``rejects`` as they are.

    ``field_index`` is the field's place in the directory, ``control_number`` the data of
    the record's first 001 field.  Control fields have neither indicators nor a code.
    """
    records = marc_records(spark, path)
    damaged = records.filter("fields is null").select(
        "library", F.concat("record", F.lit(RECORD_TERMINATOR).cast("binary")).alias("record"))
    libraries = [r[0] for r in records.select("library").distinct().collect()]  # one folder each
    overwrite_partitions(damaged, rejects, ["library"], covers=[{"library": name} for name in libraries])
    control = F.filter("fields", lambda f: f["tag"] == "001")
    fields = (records.filter("fields is not null")
              .select("library", F.get(control, F.lit(0))["data"].alias("control_number"), F.posexplode("fields").alias("field_index", "f")))
    return (fields.withColumn("s", F.explode(subfields(F.col("f.data"))))
            .select("library", "control_number", "field_index", "f.tag", "s.indicators", "s.code", "s.value"))
