import os
from datetime import datetime

import pytest

from oracle_check import assert_same_rows
from tarmac.config import RunScope
from tarmac.operators import clean as cl
from tarmac.plans import datasets

CHAIN = [
    "runway_override", "undelayed_times_join", "dedup_flights", "stand_time_fallback", "leg_flag_repair",
    "split_random", "split_by_time", "clean_flights", "unimpeded_ramp_dataset", "unimpeded_ama_dataset",
    "unimpeded_label", "split_counts", "retention_funnel", "attach_estimates", "surface_counts", "gate_occupied",
    "surface_occupancy_by_quarter_hour", "impeded_dataset", "total_taxi_dataset", "airport_hourly_movements",
]


def test_one_row_per_flight(spark, sf_mid):
    clean = datasets.clean_flights(spark, sf_mid)
    assert clean.count() == clean.select("gufi").distinct().count()
    extract = datasets.extract_rows(spark, sf_mid, RunScope())
    assert clean.count() == extract.select("gufi").distinct().count()


def test_split_is_partitioning_independent(spark, sf_mid):
    a = datasets.split_random(spark, sf_mid)
    b = datasets.split_random(spark, sf_mid).repartition(7, "group")
    assert_same_rows(b, a.toPandas())
    share = a.where("`group` = 'test'").count() / a.count()
    assert 0.1 < share < 0.3


def test_time_split_edges(spark):
    # Made-up landings: exactly at the cutoff, unknown, just before.
    rows = spark.createDataFrame(
        [("a", datetime(2026, 3, 22)), ("b", None), ("c", datetime(2026, 3, 21, 23, 59, 59))],
        "gufi string, arrival_runway_actual_time timestamp_ntz")
    got = {r.gufi: r.group for r in cl.split_by_time(rows, datetime(2026, 3, 22)).collect()}
    assert got == {"a": "test", "b": "train", "c": "train"}
    fallback = cl.add_split(rows, RunScope(cutoff="None"))
    assert set(r.group for r in fallback.collect()) <= {"train", "test"}


def test_ama_time_filter_edges(spark):
    # Made-up movement-area times around both bounds.
    rows = spark.createDataFrame([(0.0,), (1.0,), (3599.0,), (3600.0,), (None,)],
                                 "actual_arrival_ama_taxi_time double")
    kept = sorted(r[0] for r in rows.where(cl.valid_ama_time()).collect())
    assert kept == [1.0, 3599.0]


def test_null_keys_match_in_undelayed_join(spark):
    # Made-up flight and surface-system rows with a null call sign on both sides.
    ts = datetime(2026, 3, 2, 8)
    left = spark.createDataFrame([("g1", None, True, False, ts, "KQAA", "KQMH")],
                                 "gufi string, acid string, isarrival boolean, isdeparture boolean, "
                                 "departure_stand_initial_time timestamp_ntz, departure_aerodrome_icao_name string, "
                                 "arrival_aerodrome_icao_name string")
    right = spark.createDataFrame([("S1", None, True, False, ts, "KQAA", "KQMH", 70.0, 125.0, 195.0)],
                                  "gufi string, acid string, isarrival boolean, isdeparture boolean, "
                                  "departure_stand_initial_time timestamp_ntz, departure_aerodrome_icao_name string, "
                                  "arrival_aerodrome_icao_name string, undelayed_arrival_ramp_transit_time double, "
                                  "undelayed_arrival_ama_transit_time double, undelayed_arrival_total_transit_time double")
    got = cl.undelayed_times_join(left, right).collect()
    assert len(got) == 1 and got[0].gufi_ffs == "S1"


def test_fallback_keeps_ramp_time_null(spark):
    # Made-up arrival with no actual stand time but an airline one.
    rows = spark.createDataFrame(
        [("g", datetime(2026, 3, 2, 8), None, datetime(2026, 3, 2, 8, 20), None, None, None)],
        "gufi string, arrival_runway_actual_time timestamp_ntz, arrival_stand_actual_time timestamp_ntz, "
        "arrival_stand_airline_time timestamp_ntz, departure_stand_actual_time timestamp_ntz, "
        "departure_stand_airline_time timestamp_ntz, actual_arrival_ramp_taxi_time double")
    got = cl.total_taxi_time(cl.stand_time_fallback(rows)).collect()[0]
    assert got.actual_arrival_total_taxi_time == 1200.0 and got.actual_arrival_ramp_taxi_time is None


def _t(h, m):
    return datetime(2026, 3, 2, h, m)


def test_surface_counts_across_bucket_edges(spark):
    # Made-up flights whose segments straddle hour boundaries.
    base = spark.createDataFrame([
        ("A", True, False, _t(9, 50), _t(10, 5), _t(10, 20), None, None, None),
        ("B", True, False, _t(10, 0), _t(10, 10), _t(10, 30), None, None, None),
        ("C", False, True, None, None, None, _t(8, 0), _t(9, 55), _t(10, 0)),
    ], "gufi string, isarrival boolean, isdeparture boolean, arrival_runway_actual_time timestamp_ntz, "
       "arrival_movement_area_actual_time timestamp_ntz, arrival_stand_actual_time timestamp_ntz, "
       "departure_stand_actual_time timestamp_ntz, departure_movement_area_actual_time timestamp_ntz, "
       "departure_runway_actual_time timestamp_ntz")
    from tarmac.operators.traffic import surface_counts
    got = {r.gufi: r for r in surface_counts(base).collect()}
    # At 10:00 (B lands): A is in its runway segment; C's take-off ends at 10:00, so it no longer counts.
    assert got["B"].arr_runway_AMA_count == 1 and got["B"].dep_AMA_runway_count == 0
    # At 09:50 (A lands): C is still between push-back and the movement area (until 09:55).
    assert got["A"].dep_stand_AMA_count == 1 and got["A"].total_flights_on_surface == 1
