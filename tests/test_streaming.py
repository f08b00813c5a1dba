"""Streaming jobs against their batch equivalents, with a stop and a restart.

The tests deliver a table as several Parquet files (split by a hash of each
row) into a watched folder: half before the first run, the rest before the
restart from the same checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows
from tarmac.config import DEFAULT_SCOPE
from tarmac.operators import traffic
from tarmac.plans import datasets
from tarmac.sources.readers import read_source
from tarmac.streaming import landings
from tarmac.sources.store import PartStore

PARTS = 4


def _deliver(spark, sf, table, root):
    df = read_source(spark, sf, table, keep_nan=True)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    src = os.path.join(root, "incoming")
    for k in range(PARTS):
        df.where(bucket == k).coalesce(1).write.parquet(os.path.join(root, f"stage-{k}"))
    return src


def _arrive(root, src, upto):
    os.makedirs(src, exist_ok=True)
    for k in range(upto):
        stage = os.path.join(root, f"stage-{k}")
        for f in os.listdir(stage):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{k}-{f}")):
                os.symlink(os.path.join(stage, f), os.path.join(src, f"{k}-{f}"))


class MadeUpModel:
    """Stands in for a trained model: a prediction that shows every feature."""

    def __init__(self, name):
        self.prediction_col = f"predicted_{name}"

    def score(self, rows):
        seen = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in (
            "carrier", "aircraft_type", "arrival_stand_actual", "arrival_runway_actual", "arr_runway_AMA_count", "AMA_gate_count",
            "dep_AMA_runway_count", "dep_stand_AMA_count", "gate_occupied_at_landing_proxy", "total_flights_on_surface")]
        return rows.withColumn(self.prediction_col, F.pmod(F.xxhash64(F.lit(self.prediction_col), *seen), F.lit(4000)).cast("double"))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_landing_forecasts_equal_batch_scoring(spark, sf_mid, order):
    root = tempfile.mkdtemp(prefix="landings-stream-")
    src = os.path.join(root, "incoming")
    flights = read_source(spark, sf_mid, "flight_summary", keep_nan=True)
    part = F.pmod(F.xxhash64(*flights.columns), F.lit(4))
    detections = read_source(spark, sf_mid, "runway_actuals")
    ama, ramp = MadeUpModel("ama"), MadeUpModel("ramp")
    for number in (*order, order[0]):
        flights.where(part == number).coalesce(1).write.mode("append").parquet(src)
        got = landings.score_landings_stream(spark, src, detections, ama, ramp, f"{root}/ckpt", f"{root}/store")
    base = datasets.impeded_base_rows(spark, sf_mid, DEFAULT_SCOPE)
    rows = base.where("isarrival and arrival_runway_actual_time is not null").join(traffic.surface_counts(base), "gufi")
    rows = rows.join(traffic.gate_occupied(base), "gufi").drop("total_flights_on_surface")
    expected = landings.forecast_landings(rows, ama, ramp).select(got.columns)
    assert expected.count() > 50
    assert_same_rows(got, expected.toPandas())


def test_a_stop_before_the_manifest_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "gufi string, seq long, part string")
    tables = PartStore(spark, root)
    tables.update({"a": (rows(("x", 1, "1"), ("y", 1, "2")), {"1", "2"}), "b": (rows(("z", 1, "1")), {"1"})})

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(PartStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            tables.update({"a": (rows(("x", 2, "1")), {"1"}), "b": (rows(), {"1"})})
    os.makedirs(f"{root}/manifests/000000000002")  # a manifest begun, but not finished
    held = lambda table: sorted(map(tuple, PartStore(spark, root).read(table).collect()))
    assert held("a") == [("x", 1), ("y", 1)] and held("b") == [("z", 1)]
    tables.update({"a": (rows(("x", 2, "1")), {"1"}), "b": (rows(), {"1"})})
    assert held("a") == [("x", 2), ("y", 1)] and tables.read("b") is None
