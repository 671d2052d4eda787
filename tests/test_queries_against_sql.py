"""Every job with reference SQL returns exactly what the SQL states, on regular and on odd data
(nulls, repeated rows, repeated keys)."""

import pytest

from callpulse import jobs
from callpulse.oracle import oracle_queries
from compare import assert_same, duck

TABLE_JOBS = {"calls_detail_build", "messages_detail_build", "rate_card_load", "revenue_mart_build",
              "revenue_mart_refresh", "stream_revenue_mart", "stream_hourly_metrics"}
NAMES = sorted(oracle_queries())


def _run(spark, name, data_dir, out_dir):
    job = getattr(jobs, name)
    return job(spark, data_dir, out_dir=out_dir) if name in TABLE_JOBS else job(spark, data_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, out_dir, name):
    assert_same(_run(spark, name, sf001, out_dir), duck(sf001), oracle_queries()[name])


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd, out_dir, name):
    assert_same(_run(spark, name, odd, out_dir), duck(odd), oracle_queries()[name])
