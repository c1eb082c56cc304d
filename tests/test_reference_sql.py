"""Every job with reference SQL returns what DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import scale_dir
from tests.reference import compare, reference_queries

QUERIES = reference_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference(spark, name, sf):
    job, sql = QUERIES[name]
    data_dir = scale_dir(sf)
    compare(job(spark, data_dir), sql, data_dir)
