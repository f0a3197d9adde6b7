"""Structured Streaming versions of the incremental jobs.

Each job reads one table as a file stream (new Parquet files are new
batches), keeps its progress in a checkpoint under the job's folder, and
maintains a result table that is rewritten or extended idempotently per
micro-batch.  With the default trigger (``availableNow``) a call processes
everything that has arrived and returns the result table; a restart resumes
from the checkpoint, so no row is lost or counted twice.

Counts that must see every row however late it arrives use streaming
aggregations in complete mode (their state is one row per day and
location).  De-duplication by hold id needs state for every id seen, so it
uses the RocksDB state store, which keeps that state on disk.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from shelfspark.functions.dates import resolve_as_of, utc_date
from shelfspark.functions.transit import message_time, time_text
from shelfspark.operators.relational import top_k
from shelfspark.plans import checkin
from shelfspark.plans.holds import bib_counts, titled_bibs, trending_window
from shelfspark.session import is_file, work_dir
from shelfspark.sinks.tables import overwrite_partitions, read_table
from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.sources.tables import LibraryTables, library_tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (only when no provider is configured)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<table>.parquet`` (a file or a folder of files) as a file stream."""
    reader: DataStreamReader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, trigger: dict | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
    return query


def _replace_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def new_items_stream(spark: SparkSession, source: str, output: str | None = None,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly catalogued items per UTC day and shelf location, kept current from a stream."""
    base = output or work_dir(spark, source, "new_items_stream")
    items = read_stream(spark, source, "item_record", max_files_per_trigger)
    counts = (items.groupBy(utc_date(F.col("record_creation_date_gmt")).alias("created_date"), "location_code")
              .agg(F.count(F.lit(1)).alias("new_items")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_result(f"{base}/result")),
         f"{base}/checkpoint", trigger)
    return _result(spark, f"{base}/result", "created_date date, location_code string, new_items bigint")


def checkout_activity_stream(spark: SparkSession, source: str, output: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Checkouts per UTC day and shelf location of the borrowed item, from a stream."""
    base = output or work_dir(spark, source, "checkout_activity_stream")
    items = library_tables(spark, source).item_record.select(F.col("id").alias("item_record_id"), "location_code")
    checkouts = read_stream(spark, source, "checkouts", max_files_per_trigger)
    counts = (checkouts.join(items, "item_record_id", "left")
              .groupBy(utc_date(F.col("checkout_gmt")).alias("checkout_date"), "location_code")
              .agg(F.count(F.lit(1)).alias("checkouts")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_result(f"{base}/result")),
         f"{base}/checkpoint", trigger)
    return _result(spark, f"{base}/result", "checkout_date date, location_code string, checkouts bigint")


def holds_dedup_ingest(spark: SparkSession, source: str, output: str | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the raw hold feed into a clean table holding each hold id once.

    The target is partitioned by the UTC placed date.  Each batch is
    de-duplicated, then anti-joined with the target partitions of the
    batch's dates only (copies of a hold share its placed date) and
    appended.  A replayed batch finds its rows present and adds nothing.
    """
    base = output or work_dir(spark, source, "holds_dedup_ingest")
    target = f"{base}/holds"
    columns = [f.name for f in TABLE_SCHEMAS["holds"].fields]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["id"]).withColumn("placed_date", utc_date(F.col("placed_gmt")))
        existing = read_table(spark, target, fresh.schema)
        if existing is not None:
            dates = [r[0] for r in fresh.select("placed_date").distinct().collect()]
            present = existing.filter(F.col("placed_date").isin(dates)).select("id")
            fresh = fresh.join(present, "id", "left_anti")
        fresh.select(*columns, "placed_date").write.mode("append").partitionBy("placed_date").parquet(target)

    holds = read_stream(spark, source, "holds", max_files_per_trigger)
    _run(holds.writeStream.foreachBatch(upsert_batch), f"{base}/checkpoint", trigger)
    return _result(spark, target, TABLE_SCHEMAS["holds"]).select(*columns)


def daily_hold_counts_stream(spark: SparkSession, source: str, output: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct holds per UTC placed day and pickup location, from a stream."""
    use_rocksdb_state(spark)
    base = output or work_dir(spark, source, "daily_hold_counts_stream")
    holds = read_stream(spark, source, "holds", max_files_per_trigger)
    counts = (holds.dropDuplicates(["id"])
              .groupBy(utc_date(F.col("placed_gmt")).alias("placed_date"), "pickup_location_code")
              .agg(F.count(F.lit(1)).alias("holds")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_result(f"{base}/result")),
         f"{base}/checkpoint", trigger)
    return _result(spark, f"{base}/result", "placed_date date, pickup_location_code string, holds bigint")


def trending_titles_stream(spark: SparkSession, source: str, as_of=None, days: int = 7, k: int = 50,
                           min_holds: int = 2, output: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The trending list kept current while holds stream in, late ones included.

    The stream keeps distinct recent holds counted per held record (state:
    hold ids and one count per record).  After each batch the counts are
    rolled up to titles with the static catalogue tables and the result
    table is replaced by the new top ``k``.
    """
    use_rocksdb_state(spark)
    as_of = resolve_as_of(as_of)
    tables = library_tables(spark, source)
    base = output or work_dir(spark, source, f"trending_titles_stream/{as_of:%Y%m%dT%H%M%S}")
    result = f"{base}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = bib_counts(batch, tables).filter(F.col("hold_count") >= min_holds)
        ranked = top_k(counts.join(titled_bibs(tables), "bib_record_id"),
                       [F.desc("hold_count"), F.asc("record_num")], k)
        (ranked.select("rank", "bib_number", F.col("best_title").alias("title"),
                       F.col("best_author").alias("author"), F.col("hold_count").alias("holds_on_title"))
         .write.mode("overwrite").parquet(result))

    holds = read_stream(spark, source, "holds", max_files_per_trigger)
    per_record = (holds.filter(trending_window(as_of, days)).dropDuplicates(["id"])
                  .groupBy("record_id").agg(F.count(F.lit(1)).alias("n")))
    _run(per_record.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint", trigger)
    return _result(spark, result, "rank bigint, bib_number string, title string, author string, "
                                  "holds_on_title bigint").orderBy("rank")


# Session gap: a hold at most 30 minutes after the previous one joins its
# session, since windows that touch are merged.
SESSION_GAP = "30 minutes"


def hold_sessions(holds: DataFrame) -> DataFrame:
    """The sessions of each patron in ``holds``, with the last batch that brought one of their holds.

    Repeated ids are one hold.
    """
    latest = F.max(F.struct("batch_id", "patron_record_id", "record_id", "placed_gmt")).alias("hold")
    return (holds.groupBy("id").agg(latest).select("id", "hold.*")
            .groupBy("patron_record_id", F.session_window("placed_gmt", SESSION_GAP).alias("session"))
            .agg(F.min("placed_gmt").alias("session_start"), F.max("placed_gmt").alias("session_end"),
                 F.count(F.lit(1)).alias("holds"), F.size(F.collect_set("record_id")).cast("bigint").alias("records"),
                 F.max("batch_id").alias("batch_id"))
            .drop("session"))


def _newest_sessions(sessions: DataFrame) -> DataFrame:
    """Of each patron's stored sessions that overlap, the newest, which has grown around the others."""
    in_order = Window.partitionBy("patron_record_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > before, F.lit(True)).cast("int")
    newest = F.max(F.struct("batch_id", "session_start", "session_end", "holds", "records")).alias("newest")
    return (sessions.withColumn("apart", apart).withColumn("place", F.sum("apart").over(in_order))
            .groupBy("patron_record_id", "place").agg(newest).select("patron_record_id", "newest.*").drop("batch_id"))


def patron_hold_sessions(spark: SparkSession, source: str, output: str | None = None,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each patron's hold sessions (gaps over 30 minutes split them), from a stream.

    A batch adds its holds to a table and writes anew the sessions that they
    fall into, so a late hold extends or merges the sessions around it.  Only
    stored holds of the batch's days and the days beside them are read, and
    more only for a session that goes on for longer.  Both tables are
    partitioned by batch, so a replayed batch replaces what it wrote.
    """
    base = output or work_dir(spark, source, "patron_hold_sessions")
    stored = ("id bigint, patron_record_id bigint, record_id bigint, placed_gmt timestamp, batch_id bigint, "
              "placed_date date")
    gap = F.expr(f"interval {SESSION_GAP}")

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("id", "patron_record_id", "record_id", "placed_gmt", F.lit(batch_id).alias("batch_id"),
                               utc_date(F.col("placed_gmt")).alias("placed_date"))
        overwrite_partitions(arrived, f"{base}/holds", ["batch_id", "placed_date"])
        holds = _result(spark, f"{base}/holds", stored)
        fresh = holds.filter(F.col("batch_id") == batch_id)
        patrons = fresh.select("patron_record_id").distinct()
        days: set[dt.date] = set()
        more = {r[0] + dt.timedelta(n) for r in fresh.select("placed_date").distinct().collect() if r[0] for n in (-1, 0, 1)}
        sessions = None
        while more or sessions is None:
            days |= more
            if sessions is not None:
                sessions.unpersist()
            nearby = holds.filter(F.col("placed_date").isin(days)).join(patrons, "patron_record_id", "left_semi")
            sessions = hold_sessions(nearby).filter(F.col("batch_id") == batch_id).persist()
            reached = sessions.select(F.explode(F.array(utc_date(F.col("session_start") - gap),
                                                        utc_date(F.col("session_end") + gap)))).distinct()
            more = {r[0] for r in reached.collect()} - days
        overwrite_partitions(sessions, f"{base}/sessions", ["batch_id"])
        sessions.unpersist()

    holds = read_stream(spark, source, "holds", max_files_per_trigger)
    _run(holds.writeStream.foreachBatch(update), f"{base}/checkpoint", trigger)
    return _newest_sessions(_result(spark, f"{base}/sessions", "patron_record_id bigint, session_start timestamp, "
                                    "session_end timestamp, holds bigint, records bigint, batch_id bigint"))


def _record_errors(tables: LibraryTables, as_of: dt.datetime, base: str):
    """Writes a batch's detections and unreadable messages to its own partition of the two tables under ``base``."""
    def detect(batch: DataFrame, batch_id: int) -> None:
        parsed = checkin.parse_messages(batch).cache()
        rows = checkin.detections(tables, as_of, parsed)
        found = rows.select(F.lit(batch_id).alias("batch_id"), "message_time", "varfield_id", "hold_id",
                            *checkin.error_columns(rows))
        overwrite_partitions(found, f"{base}/detections", ["batch_id"])
        rejects = (checkin.stuck_messages(tables, parsed).filter(F.col("message_time").isNull())
                   .select(F.lit(batch_id).alias("batch_id"), "item_record_id", "varfield_id",
                           F.col("content").alias("message")))
        overwrite_partitions(rejects, f"{base}/rejects", ["batch_id"])
        parsed.unpersist()
    return detect


def _recorded_errors(tables: LibraryTables, as_of: dt.datetime, base: str) -> DataFrame:
    """All detections under ``base``."""
    rows = checkin.detections(tables, as_of)
    schema = rows.select(F.lit(0).cast("bigint").alias("batch_id"), "message_time", "varfield_id", "hold_id",
                         *checkin.error_columns(rows)).schema
    return _result(tables.spark, f"{base}/detections", schema)


def _in_report_order(found: DataFrame) -> DataFrame:
    return found.orderBy("message_time", "varfield_id", "hold_id").select(*checkin.ERROR_COLUMNS)


def _is_transit_message():
    return (F.col("varfield_type_code") == "m") & F.col("content").contains(checkin.TRANSIT_MARKER)


def checkin_errors_stream(spark: SparkSession, source: str, as_of=None, output: str | None = None,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failed check-ins detected as item messages stream in.

    Each batch of in-transit messages is parsed and joined with the current
    items, checkouts, staff logins, statistic groups and holds; detections
    and unreadable messages are written to the batch's own partition of the
    detections and rejects tables, so a replayed batch replaces its output.
    """
    as_of = resolve_as_of(as_of)
    tables = library_tables(spark, source)
    base = output or work_dir(spark, source, f"checkin_errors_stream/{as_of:%Y%m%dT%H%M%S}")
    messages = (read_stream(spark, source, "varfield", max_files_per_trigger).filter(_is_transit_message())
                .select("varfield_id", "record_id", "content"))
    _run(messages.writeStream.foreachBatch(_record_errors(tables, as_of, base)), f"{base}/checkpoint", trigger)
    return _in_report_order(_recorded_errors(tables, as_of, base))


class GracePeriod(StatefulProcessor):
    """Holds each young message back until a check-in has had time to follow it.

    Keys are messages; one that arrives again while it waits is passed on once.
    """

    def __init__(self, seconds: int):
        self.seconds = seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "record_id bigint, content string")

    def handleInputRows(self, key, rows, timerValues):
        for batch in rows:
            if len(batch) and not self.waiting.exists():
                first = batch.iloc[0]
                self.waiting.update((int(first["record_id"]), first["content"]))
                # One more millisecond: the grace period must be over, not just reached.
                self.handle.registerTimer(int(first["message_time"].timestamp() * 1000) + self.seconds * 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        record_id, content = self.waiting.get()
        self.waiting.clear()
        yield pd.DataFrame({"varfield_id": [key[0]], "record_id": [record_id], "content": [content]})

    def close(self) -> None:
        pass


# Timers follow a watermark this far behind the arrival of messages, so that
# messages which arrive in the same second are never taken for late ones.
ARRIVAL_LAG = "1 second"


def checkin_errors_after_grace(spark: SparkSession, source: str, as_of=None, output: str | None = None,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failed check-ins, each judged once its message is old enough, however soon the message arrived.

    A message younger than the grace period waits in stream state until a
    timer ends the period; only then is its item looked up, so an item checked
    in meanwhile is not reported.  Older messages are judged at once, without
    state.  The clock is the time at which message files were written, or
    ``as_of`` if given: then younger messages keep waiting.  A message that
    arrives repeatedly is reported once, as it was first judged.
    """
    use_rocksdb_state(spark)
    tables = library_tables(spark, source)
    clock = F.lit(resolve_as_of(as_of)) if as_of else F.col("_metadata.file_modification_time")
    latest = resolve_as_of(as_of or "9999-01-01")  # the stream itself applies the grace period
    base = output or work_dir(spark, source, f"checkin_errors_after_grace/{latest:%Y%m%dT%H%M%S}")
    messages = (read_stream(spark, source, "varfield", max_files_per_trigger).withColumn("arrived", clock)
                .filter(_is_transit_message()).select("varfield_id", "record_id", "content", "arrived")
                .withColumn("message_time", message_time(time_text(F.col("content"))))
                .withWatermark("arrived", ARRIVAL_LAG))
    due = F.col("message_time") + F.make_dt_interval(secs=F.lit(checkin.GRACE_SECONDS))
    young = F.coalesce(due >= F.col("arrived"), F.lit(False))
    columns = ["varfield_id", "record_id", "content"]
    waited = messages.filter(young).groupBy("varfield_id").transformWithStateInPandas(
        GracePeriod(checkin.GRACE_SECONDS), "varfield_id bigint, record_id bigint, content string", "Append", "EventTime")
    judged = messages.filter(~young).select(*columns).unionByName(waited)
    _run(judged.writeStream.foreachBatch(_record_errors(tables, latest, base)), f"{base}/checkpoint", trigger)
    found = _recorded_errors(tables, latest, base)
    first = found.groupBy("varfield_id").agg(F.min("batch_id").alias("batch_id"))
    return _in_report_order(found.join(first, ["varfield_id", "batch_id"], "left_semi")
                            .dropDuplicates(["varfield_id", "hold_id"]))


def _result(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    stored = read_table(spark, path, schema)
    return stored if stored is not None else spark.createDataFrame([], schema)
