import math
import os
from datetime import datetime, timedelta

import pytest

from oracle_check import duck
from tarmac.plans import modeling, reports
from tarmac.plans import sql_text

REPORTS = ["airline_estimate_accuracy", "taxi_time_profile", "surveillance_coverage", "excess_taxi_vs_undelayed",
           "gate_proxy_agreement", "unimpeded_share_by_runway", "taxi_in_by_hour_of_day", "runway_exit_profile"]
MODELING = ["group_baseline", "unimpeded_ramp_slice", "error_metrics_by_group", "tolerance_curve",
            "guarded_baseline", "performance_report", "second_truth_report", "default_response",
            "unimpeded_ama_report", "second_truth_ama_report",
            "select_best_run", "one_hot_vocabulary", "stand_terminal", "aircraft_class_encode", "runway_mean_encode",
            "runway_stand_mean_encode", "ramp_mean_encode", "normalize_missing"]


def _job(name):
    return getattr(reports, name, None) or getattr(modeling, name)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = {r.arrival_runway_actual: r for r in reports.approx_taxi_time_quantiles(spark, sf_mid).collect()}
    con = duck(sf_mid)
    values = con.execute(
        "SELECT arrival_runway_actual, list(actual_arrival_ama_taxi_time ORDER BY actual_arrival_ama_taxi_time) "
        f"FROM ({sql_text.load('profile_rows')}) p WHERE actual_arrival_ama_taxi_time IS NOT NULL "
        "GROUP BY 1").fetchall()
    assert len(values) == len(got)
    for runway, vals in values:
        r = got[runway]
        n = len(vals)
        assert r.n == n and r.q20 <= r.q50 <= r.q80
        for q, v in ((0.2, r.q20), (0.5, r.q50), (0.8, r.q80)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_baseline_edge_cases(spark):
    from tarmac.operators.baseline import GroupBaseline
    # Made-up training targets per runway.
    train = spark.createDataFrame([("A", 10.0), ("B", 20.0), ("C", 90.0), (None, 5.0)], "rw string, y double")
    model = GroupBaseline(("rw",), "y", "quantile", 0.2).fit(train)
    assert model.default == 20.0
    probe = spark.createDataFrame([("Z",), (None,), ("A",)], "rw string")
    got = {r.rw: r.predicted_baseline for r in model.transform(probe).collect()}
    assert got == {"Z": 20.0, None: 20.0, "A": 10.0}
    q = GroupBaseline((), "y", "quantile", 0.2).fit(
        spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "y double"))
    assert abs(q.default - 1.6) < 1e-12


def test_guard_rounding_and_default(spark):
    from tarmac.operators.guard import Guard
    g = Guard(("rw",), {"rw": ("05",)}, {"rw": ("17C",)}, 7.5)
    # Made-up raw predictions around rounding and sign edges.
    rows = spark.createDataFrame([("17C", 2.5), ("17C", 3.5), ("17C", -0.4), ("17C", -0.6), ("05", 3.0),
                                  ("", 3.0), ("99", 3.0)], "rw string, raw double")
    got = [r.out for r in g.apply(rows, "raw", "out").collect()]
    assert got == [2.0, 4.0, 0.0, 7.5, 7.5, 7.5, 7.5]


def test_terminal_rule(spark):
    from tarmac.operators.encoders import terminal_of
    # Made-up stand names: letters, letters with digits, numbered remote stands, a leading space.
    rows = spark.createDataFrame([("B7",), ("CARGO3",), ("413",), (" 5A",), ("-",), (None,)], "s string")
    got = [r.t for r in rows.select(terminal_of("s").alias("t")).collect()]
    assert got == ["B", "CARGO", "4", "5", None, None]


def test_runway_exit_is_the_first_slow_sample(spark):
    at = lambda second: datetime(2026, 3, 2, 10, 0, 0) + timedelta(seconds=second)
    landings = spark.createDataFrame([("a", at(0), at(90)), ("b", at(0), at(90)), ("c", at(5), at(60))],
                                     "gufi string, arrival_runway_actual_time timestamp_ntz, arrival_movement_area_actual_time timestamp_ntz")
    samples = [("a", 0, 10.0), ("a", 20, 30.0), ("a", 41, 29.9), ("a", 41, 29.9), ("a", 50, 5.0), ("b", 30, None), ("b", 31, float("nan")),
               ("b", 91, 3.0), ("c", 60, 0.0)]
    positions = spark.createDataFrame([(g, at(s), "ASDEX", v) for g, s, v in samples] + [("b", at(20), "MLAT", 1.0)],
                                      "gufi string, timestamp timestamp_ntz, system_id string, position_speed double")
    found = {row.gufi: row.exit_time for row in reports.runway_exits(landings, positions).collect()}
    assert found == {"a": at(41), "b": None, "c": at(60)}
