"""Every job with a reference SQL statement returns the same rows as DuckDB
over the same tables, on the small data folder and on the odd-rows folder
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from shelfline.operators import  current
from shelfline.streaming import landed

from .compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


def test_stream_revenue_matches_batch_totals(spark, folder):
    from shelfline.plans import stream_jobs
    path, con = folder
    assert_same(stream_jobs.stream_store_daily_revenue(spark, path), con,
                landed.STREAM_STORE_DAILY_REVENUE_SQL)
