"""Jobs work in zone-less wall-clock time: a session in a zone with a
daylight-saving change inside the run's range gives the same results."""

from datetime import datetime

import pytest

from oracle_check import assert_same_rows, duck_rows
from tarmac.functions.columns import hour_start, seconds_between
from tarmac.plans import datasets


@pytest.fixture
def dst_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("module,name", [(datasets, "surface_counts"),
                                         (datasets, "airport_hourly_movements")])
def test_same_results_in_a_dst_zone(dst_session, sf_mid, module, name):
    assert_same_rows(getattr(module, name)(dst_session, sf_mid), duck_rows(sf_mid, name))


def test_times_inside_the_gap(dst_session):
    # Made-up times around 2 o'clock on a day when New York's clocks skip that hour.
    df = dst_session.sql("select timestamp_ntz'2026-03-08 01:50:00' a, timestamp_ntz'2026-03-08 02:10:00.25' b")
    row = df.select(seconds_between("a", "b").alias("s"), seconds_between("b", "a").alias("back"), hour_start("b").alias("h")).first()
    assert (row.s, row.back, row.h) == (1200.25, -1200.25, datetime(2026, 3, 8, 2))
