"""Streaming jobs: final results equal the batch results, also across a restart."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from shoplens.operators.cleaning import curate_sessions, done_lines, curate_lines
from shoplens.sources.raw import read_table
from shoplens.sources.schemas import WEB_SESSIONS
from shoplens.sources.sinks import output_path
from shoplens.streaming import session_activity as activity_stream


def arrivals(df, landing, keys=None):
    """Write ``df`` into ``landing`` as one file per quarter of ingested_at, oldest first."""
    k = F.date_trunc("quarter", F.col("ingested_at").cast("timestamp")).cast("string")
    keyed = df.withColumn("_k", k)
    all_keys = sorted(r["_k"] for r in keyed.select("_k").distinct().collect())
    for key in all_keys if keys is None else [all_keys[i] for i in keys]:
        keyed.filter(F.col("_k") == key).drop("_k").coalesce(1).write.mode("append").parquet(landing)
    return all_keys


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_session_activity_stream_survives_restart(spark, odd):
    root = output_path(spark, "tests", "stream_sessions", uuid.uuid4().hex)
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    raw = read_table(spark, odd, "web_sessions")
    keys = arrivals(raw, landing, keys=[0, 1])
    q = activity_stream.start_session_activity(activity_stream.session_stream(spark, landing), out, ckpt)
    q.awaitTermination()
    arrivals(raw, landing, keys=list(range(2, len(keys))))
    q = activity_stream.start_session_activity(activity_stream.session_stream(spark, landing), out, ckpt)
    q.awaitTermination()
    got = activity_stream.read_session_activity(spark, out)
    want = activity_stream.session_activity(raw).select(
        "session_date", "device", "sessions", "conversions", "cart_sessions", "bounces")
    assert _rows(got) == _rows(want)
    assert curate_sessions(raw).count() == got.agg(F.sum("sessions")).first()[0]


def test_session_totals_need_no_state_and_a_repeated_trigger_counts_once(spark, tmp_path):
    given = {"session_id": F.col("id"), "session_start": F.lit("2024-01-05 10:00:00"), "device": F.lit("mobile"), "converted": F.lit(1)}
    rows = spark.range(40).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in WEB_SESSIONS])
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))
    rows.coalesce(1).write.parquet(landing)
    sink = activity_stream.ActivitySink(out)
    for batch_id in (0, 1):  # totals of an earlier stream, which the new one replaces
        sink(rows, batch_id)
    query = activity_stream.start_session_activity(activity_stream.session_stream(spark, landing), out, ckpt)
    query.awaitTermination()
    assert all(len(p.stateOperators) == 1 for p in query.recentProgress)
    assert [tuple(r)[1:] for r in activity_stream.read_session_activity(spark, out).collect()] == [("mobile", 40, 40, 0, 0)]
    for batch_id in (1, 1, 2, 2):
        sink(rows, batch_id)
    assert [tuple(r)[1:] for r in activity_stream.read_session_activity(spark, out).collect()] == [("mobile", 120, 120, 0, 0)]
