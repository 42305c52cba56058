"""Continuous jobs over arriving shard files of the raw export.

Each job reads the export as a file stream with the declared schema and
keeps its progress in a checkpoint folder, so it can stop and restart at
any point without losing or repeating rows:

* clean events are appended to a Parquet sink (the file sink's commit log
  makes a replayed micro-batch a no-op);
* visitors, session activities and hourly channel counts are streaming
  aggregations in update mode whose changed rows are upserted into a
  bucketed Parquet table (a replayed micro-batch writes the same rows);
* last-touch credit keeps each customer's clean session and form events
  in a table bucketed by customer, and recomputes the credit of the
  customers a micro-batch names with the batch attribution operators, so a
  late session revises credit already emitted.

No watermark drops late rows: every row counts in its own window or key, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypoint.functions.features import SESSION_FEATURES, feature_json
from waypoint.functions.keys import activity_key
from waypoint.plans.activity import TIE_BREAK, activity_stream, form_feeder, session_feeder
from waypoint.plans.attribution import Journeys, last_touch
from waypoint.plans.identity import visitors as build_visitors
from waypoint.plans.staging import clean_events
from waypoint.schemas import RAW_EVENTS
from waypoint.session import materialize
from waypoint.sources.snapshots import TableSet
from waypoint.sources.tables import ROWS, has_files, read_bucketed, upsert_buckets


#: Types of sink columns that are not strings.
SINK_TYPES = {"event_timestamp": "timestamp", "first_seen_at": "timestamp", "last_seen_at": "timestamp",
              "ts": "timestamp", "window_start": "timestamp", "window_end": "timestamp", "sessions": "long",
              "activity_at": "timestamp", "conversion_at": "timestamp", "credit_weight": "double"}


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw export at ``path`` as a stream of arriving files; the path may also be a single file."""
    reader = spark.readStream.schema(RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern that matches the path alone: file streams take a plain path for a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_events(raw: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append clean events to a Parquet sink, exactly once per row."""
    writer = (clean_events(raw).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


def stream_visitors(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    buckets: int = 64) -> StreamingQuery:
    """Keep first and last seen per visitor current in a bucketed sink."""
    agg = (clean_events(raw).groupBy("user_pseudo_id")
           .agg(F.min("event_timestamp").alias("first_seen_at"),
                F.max("event_timestamp").alias("last_seen_at"))
           .select(F.col("user_pseudo_id").alias("anon_id"), "user_pseudo_id", "first_seen_at",
                   "last_seen_at"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        upsert_buckets(batch, sink, ["user_pseudo_id"], buckets)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    return _run(writer, available_now)


def stream_session_activities(raw: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """One session_started activity per session key, replaced when an earlier start arrives."""
    carried = ["event_timestamp", *TIE_BREAK, "user_pseudo_id"]
    agg = (clean_events(raw).filter(F.col("event_name") == "session_start")
           .groupBy("session_uid").agg(F.min(F.struct(*carried)).alias("_s"))
           .select("session_uid", *[F.col(f"_s.{c}").alias(c) for c in carried]))

    def upsert(batch: DataFrame, epoch: int) -> None:
        shaped = batch.select(
            "session_uid",
            activity_key("session_uid", "event_timestamp").alias("activity_id"),
            F.col("event_timestamp").alias("ts"),
            # The visitor identity of a cookie is the cookie itself (anon_id = user_pseudo_id).
            F.col("user_pseudo_id").alias("customer"),
            F.col("page_location").alias("link"),
            feature_json(SESSION_FEATURES).alias("feature_json"))
        upsert_buckets(shaped, sink, ["session_uid"], buckets)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    return _run(writer, available_now)


def stream_hourly_channel_sessions(raw: DataFrame, sink: str, checkpoint: str,
                                   available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Session starts per channel in hourly event-time windows; late rows update their window."""
    agg = (clean_events(raw).filter(F.col("event_name") == "session_start")
           .groupBy(F.window("event_timestamp", "1 hour").alias("w"), "source", "medium")
           .agg(F.count(F.lit(1)).cast("long").alias("sessions"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "source", "medium", "sessions"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        upsert_buckets(batch, sink, ["window_start", "source", "medium"], buckets)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    return _run(writer, available_now)


def stream_last_touch(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      buckets: int = 64) -> StreamingQuery:
    """Last-touch credit upserted per customer as sessions and conversions arrive.

    The sink keeps each customer's events next to the credit, both in buckets
    by customer, and a micro-batch reads and rewrites the buckets of the
    customers it names.  Both change in one step, and events carry the number
    of their micro-batch, so that a replay takes the place of the first try.
    """
    events = raw.filter(F.col("event_name").isin("session_start", "form_submit") & F.col("user_pseudo_id").isNotNull())

    def upsert(batch: DataFrame, epoch: int) -> None:
        tables = TableSet(batch.sparkSession, sink, buckets)
        arrived = clean_events(batch).withColumn("epoch", F.lit(epoch)).transform(materialize)
        touched = arrived.select("user_pseudo_id").distinct()
        if "events" in tables.tables:
            known = tables.rows_with("events", touched).filter(F.col("epoch") != epoch)
            arrived = known.unionByName(arrived).transform(materialize)
        clean = arrived.drop("epoch")
        stream = activity_stream(session_feeder(clean), form_feeder(clean), visitors=build_visitors(clean))
        tables.put("events", arrived, ["user_pseudo_id"])
        tables.put(ROWS, last_touch(Journeys(stream)), ["customer"], touched.withColumnRenamed("user_pseudo_id", "customer"))
        tables.commit()

    writer = (events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return _run(writer, available_now)


def read_sink(spark: SparkSession, sink: str, columns) -> DataFrame:
    """Current content of a sink (empty if nothing was written yet)."""
    upserted = read_bucketed(spark, sink)
    if upserted is None and not has_files(spark, sink):
        return spark.createDataFrame([], ", ".join(f"{c} {SINK_TYPES.get(c, 'string')}" for c in columns))
    return (spark.read.parquet(sink) if upserted is None else upserted).select(*columns)
