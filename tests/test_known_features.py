"""Features known at a time do not change with rows that arrive later."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from shoplens.plans.common import Inputs
from shoplens.plans.repurchase import known_features
from shoplens.sources.sinks import output_path
from tests.conftest import scale_dir

CUTOFF = dt.datetime(2024, 6, 1)


def test_later_rows_change_no_feature(spark):
    full = Inputs(spark, scale_dir("sf0.001"))
    folder = output_path(spark, "tests", "known", uuid.uuid4().hex)
    at = F.lit(CUTOFF).cast("timestamp_ntz")
    for table, arrived in (("order_lines", "ingested_at"), ("web_sessions", "ingested_at"), ("shoppers", "updated_at")):
        full.raw.get(table).filter(F.col(arrived) <= at).write.parquet(f"{folder}/{table}.parquet")
    full.raw.products.write.parquet(f"{folder}/products.parquet")
    with_later = known_features(full, CUTOFF)
    without = known_features(Inputs(spark, folder), CUTOFF)
    assert with_later.count() > 20
    assert sorted(map(repr, with_later.collect())) == sorted(map(repr, without.collect()))
