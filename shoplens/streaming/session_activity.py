"""Daily session, conversion and cart counts per device from a stream of web sessions.

A watermark on ``session_start`` bounds the state, and
``dropDuplicatesWithinWatermark`` counts each session once however often it is
re-logged. Each trigger counts its new sessions per (day, device) and adds them
to the totals before it. The totals are small (days x devices), so they are
files of their own and not a second stream state spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.schemas import WEB_SESSIONS

LATENESS = "60 days"
COUNTS = ["sessions", "conversions", "cart_sessions", "bounces"]


def session_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(WEB_SESSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def distinct_sessions(sessions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each session once, with the columns that are counted, from a stream or a table."""
    counted = sessions.select("session_id", "session_start", "device", "converted", "cart_additions", "bounced")
    if not sessions.isStreaming:
        return counted.dropDuplicates(["session_id"])
    # Watermarks need a TIMESTAMP column; the day itself is taken from the
    # zone-less session_start, so the session time zone never moves a session.
    return (
        counted.withColumn("_event_time", F.col("session_start").cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .dropDuplicatesWithinWatermark(["session_id"])
    )


def count_activity(sessions: DataFrame) -> DataFrame:
    """Per-day, per-device counts of sessions that are distinct already."""
    return sessions.groupBy(
        F.to_date("session_start").alias("session_date"), F.lower(F.trim("device")).alias("device")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted") == 1).cast("bigint").alias("conversions"),
        F.count_if(F.col("cart_additions") > 0).cast("bigint").alias("cart_sessions"),
        F.count_if(F.col("bounced") == 1).cast("bigint").alias("bounces"),
    )


def session_activity(sessions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (or batch) per-day, per-device counts of distinct sessions."""
    return count_activity(distinct_sessions(sessions, lateness))


class ActivitySink:
    """Add each trigger's sessions to the totals of the trigger before it.

    Two copies of the totals take turns: a trigger reads one and overwrites the
    other, so one that is run again after a failure counts nothing twice.
    """

    def __init__(self, path: str):
        self.path = path

    def _copy(self, batch_id: int) -> str:
        return f"{self.path}/turn={batch_id % 2}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        totals = count_activity(batch)
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(self._copy(batch_id - 1))
            totals = totals.unionByName(before).groupBy("session_date", "device").agg(
                *[F.sum(c).alias(c) for c in COUNTS])
        totals.coalesce(1).write.mode("overwrite").parquet(self._copy(batch_id))
        if batch_id == 0:  # a new stream: the other copy may hold totals of an earlier one
            batch.sparkSession.read.parquet(self._copy(0)).limit(0).write.mode("overwrite").parquet(self._copy(1))


def start_session_activity(
    sessions: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        distinct_sessions(sessions)
        .writeStream.outputMode("append")
        .foreachBatch(ActivitySink(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_session_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest totals: counts never fall, so of the two copies the larger count is the newer one."""
    return spark.read.parquet(output_dir).groupBy("session_date", "device").agg(*[F.max(c).alias(c) for c in COUNTS])
