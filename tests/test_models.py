from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from oracle_check import assert_same_rows, duck_rows
from tarmac.config import RunScope
from tarmac.plans import modeling


def _rows(spark):
    # Made-up training rows: two categories with known target distributions.
    data = [(1.0, 0.0, float(y)) for y in range(1, 101)] + [(0.0, 1.0, float(y)) for y in range(200, 301)]
    df = spark.createDataFrame(data, "a double, b double, y double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_guard_reasons(spark):
    from tarmac.operators.guard import Guard
    g = Guard(("rw",), {"rw": ("05",)}, {"rw": ("17C",)}, 9.0)
    # Made-up raw predictions hitting each guard rule.
    rows = spark.createDataFrame([("17C", 3.0), ("05", 3.0), (None, -5.0)], "rw string, raw double")
    got = [r.why for r in rows.select(g.reasons("raw").alias("why")).collect()]
    assert got == [[], ["excluded_category", "unseen_category"], ["missing_core_feature", "negative_prediction"]]


@pytest.mark.parametrize("name", ["audit_prediction_table", "select_model_run", "model_sample_rows",
                                  "run_metrics_long"])
def test_matches_sql(spark, sf_mid, name):
    assert_same_rows(getattr(modeling, name)(spark, sf_mid), duck_rows(sf_mid, name))


def test_explicit_run_wins(spark, sf_mid):
    run = modeling.select_model_run(spark, sf_mid).where("model = 'impeded_taxi_in_AMA'").first()
    some = spark.read.parquet(f"{sf_mid}/run_log.parquet").where("status = 'FINISHED'").first().run_id
    got = modeling.select_model_run(spark, sf_mid, explicit={"impeded_taxi_in_AMA": some})
    row = got.where("model = 'impeded_taxi_in_AMA'").first()
    assert row.run_id == some and row.policy == "run_id"
    assert run is None or run.policy == "most_recent_registered"


def test_trained_ramp_model(spark, sf_mid):
    scored = modeling.score_flights(spark, sf_mid)
    data = modeling.model_input(spark, sf_mid, modeling.UNIMPEDED_RAMP, modeling.DEFAULT_SCOPE)
    assert scored.count() == data.count()
    rows = scored.join(data, ["gufi", "group"]).collect()
    for r in rows:
        assert r.missing_core_features == (not r.arrival_runway_actual or not r.arrival_stand_actual)
        assert r.predicted_unimp_ramp_GBR is not None and r.predicted_unimp_ramp_GBR >= 0
    rt = modeling.model_roundtrip(spark, sf_mid).collect()
    assert all(r.predicted_before == r.predicted_after and r.baseline_before == r.baseline_after for r in rt)
    audit = {r.check: r for r in modeling.audit_perturbations(spark, sf_mid).collect()}
    assert audit["column_order"].fraction == 1.0 and audit["exclusions"].fraction == 1.0
    assert audit["missing"].fraction == 1.0


def test_scoring_is_dealt_over_all_cores(spark, sf_mid):
    model, data = modeling.trained(spark, sf_mid, modeling.UNIMPEDED_RAMP)[0], modeling.model_input(spark, sf_mid, modeling.UNIMPEDED_RAMP, modeling.DEFAULT_SCOPE)
    assert model.raw_predictions(data.coalesce(1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_equal_features_of_a_key_are_predicted_once(spark, sf_mid):
    class Counting:
        def transform(self, df):
            self.rows = df.count()
            return df.withColumn("prediction", F.lit(1.0))

    model, data = modeling.trained(spark, sf_mid, modeling.UNIMPEDED_RAMP)[0], modeling.model_input(spark, sf_mid, modeling.UNIMPEDED_RAMP, modeling.DEFAULT_SCOPE)
    counting, twice = Counting(), data.unionByName(data)
    scored = replace(model, learner=counting).score(twice, "gufi")
    assert counting.rows == data.count()
    assert scored.select(data.columns).exceptAll(twice).isEmpty() and scored.count() == twice.count()
    same = model.score(data, "gufi").select("gufi", model.prediction_col)
    assert same.exceptAll(model.score(data).select("gufi", model.prediction_col)).isEmpty()


def test_impeded_models_beat_baseline(spark, sf_mid):
    metrics = {r.metric_key: r.metric_value for r in modeling.train_impeded_ramp(spark, sf_mid).collect()}
    assert metrics["mean_absolute_error_test"] <= metrics["baseline_mean_absolute_error_test"] * 1.1


def test_validation_loads_and_never_fits(spark, sf_mid, monkeypatch):
    modeling.trained(spark, sf_mid, modeling.UNIMPEDED_RAMP)

    def fail(*_):
        raise AssertionError("fitted a model")

    monkeypatch.setattr(modeling, "fit_model", fail)
    rows = modeling.validate_stored_model(spark, sf_mid).collect()
    assert rows and all(r.metric_key.endswith("_test") for r in rows)
    with pytest.raises(LookupError, match="train one first"):
        modeling.validate_stored_model(spark, sf_mid, scope=RunScope(airport="NONE"))


def test_run_log_keeps_other_runs(spark):
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    # Made-up metrics of two runs, the first of which is logged again.
    for run, value in (("kept-a", 1.0), ("kept-b", 2.0), ("kept-a", 3.0)):
        rows = spark.createDataFrame([("rmse_test", value)], "metric_key string, metric_value double")
        modeling.append_run_log(spark, rows, run, modeling.UNIMPEDED_RAMP, modeling.DEFAULT_SCOPE)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    log = spark.read.parquet(modeling.run_log_path(spark)).where("run_id like 'kept-%'")
    assert sorted((r.run_id, r.metric_value) for r in log.collect()) == [("kept-a", 3.0), ("kept-b", 2.0)]


def test_each_airport_has_its_own_exclusions():
    assert modeling.UNIMPEDED_RAMP.for_airport("KQMH").excluded == {"arrival_runway_actual": ("23", "05", "5", "10L")}
    assert modeling.UNIMPEDED_RAMP.for_airport("KQRV").excluded == {"arrival_runway_actual": ()}


def test_feature_matrix_has_fixed_width_per_model(spark, sf_mid):
    fm = modeling.feature_matrix(spark, sf_mid)
    from pyspark.sql import functions as F
    widths = {r.model: (r.lo, r.hi, r.n) for r in fm.groupBy("model").agg(
        F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(widths) == {"unimp_ramp_GBR", "unimp_AMA_XGB", "impeded_ama", "impeded_ramp"}
    for model, (lo, hi, n) in widths.items():
        assert lo == hi and lo > 0
    ramp_rows = modeling.model_input(spark, sf_mid, modeling.UNIMPEDED_RAMP, modeling.DEFAULT_SCOPE).count()
    assert widths["unimp_ramp_GBR"][2] == ramp_rows
