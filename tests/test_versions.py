"""Versions of a table: what readers see, what stays on disk, and copies judged by whole rows."""

from __future__ import annotations

import os

import pytest

from shoplens.operators.quality import exact_copies
from shoplens.sources.versions import VersionedTable


def test_old_versions_leave_the_disk(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), keep=2)
    assert table.versions() == []
    for n in range(1, 6):
        assert table.publish(spark.range(n), f"run {n}")
        assert not table.publish(spark.range(99), f"run {n}") and not table.publish(spark.range(99), "run 1")
        assert table.read().count() == n and len(os.listdir(tmp_path / "t" / "data")) == min(n, 2)
    assert [v[:2] for v in table.versions()] == [(4, "run 4"), (5, "run 5")] and table.read(4).count() == 4


def test_a_stopped_publication_changes_nothing_and_is_cleaned_up(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), keep=1)
    table.publish(spark.range(3), "first")
    with pytest.raises(Exception, match="stop here"):
        table.publish(spark.range(3).selectExpr("raise_error('stop here') AS id"), "second")
    assert table.read().count() == 3
    table.publish(spark.range(4), "second")
    assert table.read().count() == 4 and len(os.listdir(tmp_path / "t" / "data")) == 1
    other = VersionedTable(spark, str(tmp_path / "t"), keep=1)
    other.publish(spark.range(5), "third")
    assert other.read().count() == 5 and len(os.listdir(tmp_path / "t" / "data")) == 2


def test_versions_share_the_partitions_that_do_not_change(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "id long, month string")

    table = VersionedTable(spark, str(tmp_path / "t"), keep=2)
    assert table.publish_changes(rows((1, "a"), (2, "b"), (3, None), (None, "b")), rows(), "first", "month")
    assert table.publish_changes(rows((2, "c"), (None, None)), rows((2, "b"), (None, "b")), "second", "month")
    assert not table.publish_changes(rows((9, "c")), rows(), "second", "month")
    first, second = (folders for _, _, folders in table.versions())
    assert first["a"] == second["a"] and "b" not in second
    assert sorted(table.read(1).collect(), key=str) == sorted([(1, "a"), (2, "b"), (3, None), (None, "b")], key=str)
    assert sorted(table.read().collect(), key=str) == sorted([(1, "a"), (2, "c"), (3, None), (None, None)], key=str)
    table.publish_changes(rows((4, "c")), rows(), "third", "month")
    assert os.path.exists(first["a"]) and not os.path.exists(first["b"])
    assert sorted(table.read().collect(), key=str) == sorted([(1, "a"), (2, "c"), (4, "c"), (3, None), (None, None)], key=str)


def test_rows_a_microsecond_apart_are_no_copies(spark):
    rows = spark.sql("SELECT * FROM VALUES ('2024-01-01 00:00:00.000001'), ('2024-01-01 00:00:00.000002'), "
                     "('2024-01-01 00:00:00.000002') AS t(at)")
    for kind in ("timestamp", "timestamp_ntz"):
        assert exact_copies(rows.selectExpr(f"CAST(at AS {kind}) AS at")).first()[0] == 1


def test_rows_are_copies_if_all_values_are_equal(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (None, 1, 0.0), (1, None, -0.0), (1, 1, 0.0)], "a int, b int, c double")
    assert exact_copies(rows).first()[0] == rows.count() - rows.distinct().count() == 1
