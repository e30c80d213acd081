"""Each job with a DuckDB statement of its result, compared on the small
table folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from orderlake.plans import  reports, streams
from tests.conftest import bag, duck_views


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_jobs_read_times_as_utc_whatever_the_session_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = bag(reports.delivery_timeline_hourly(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = bag(duck_views(folder).sql(reports.DELIVERY_TIMELINE_HOURLY_SQL).fetchall())
    assert got == expected
