"""The corpus pipeline on stored documents."""

from __future__ import annotations

import os

import corpus_pipeline
from shoplens.llm import jobs
from shoplens.llm.storage import store


def test_every_stage_keeps_columns_and_drops_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = jobs.read(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_handles_an_empty_table(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "benchmark"):
        jobs.read(spark, folder, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
