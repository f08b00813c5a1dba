"""Baselines, guarded predictions, encoders, model training and scoring jobs.

Training jobs fit a model once per session and data folder, store it with
its baseline and default as one unit under the shared folder's model store,
write the scored rows, append the metrics to the run log table, run the
audits and keep a small sample of input rows beside the model.
"""

from __future__ import annotations

import logging
import os
import threading
import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import (
    DEFAULT_SCOPE,
    IMPEDED_AMA,
    IMPEDED_RAMP,
    MISSING_CATEGORY,
    PRESETS_BY_REGISTRY,
    UNIMPEDED_AMA,
    UNIMPEDED_RAMP,
    ModelPreset,
    RunScope,
)
from tarmac.functions.aggregates import last_per_key
from tarmac.functions.columns import blank, seeded_unit_hash
from tarmac.operators import audit as au
from tarmac.operators import encoders as en
from tarmac.operators import evaluate as ev
from tarmac.operators.baseline import GroupBaseline
from tarmac.operators.guard import Guard
from tarmac.operators.models import TrainedModel, default_value, encode, fit_model
from tarmac.plans import datasets as ds
from tarmac.session import materialize, work_dir
from tarmac.sources.readers import path_exists, read_source

log = logging.getLogger("tarmac.modeling")


# ------------------------------------------------------------- datasets
def model_input(spark: SparkSession, data_dir: str, preset: ModelPreset, scope: RunScope) -> DataFrame:
    if preset is UNIMPEDED_RAMP:
        return ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    if preset is UNIMPEDED_AMA:
        return ds.unimpeded_ama_dataset(spark, data_dir, scope)
    if preset is IMPEDED_AMA:
        return ds.impeded_dataset(spark, data_dir, scope)
    return ds.impeded_ramp_dataset(spark, data_dir, scope)


def aircraft_lookup(spark: SparkSession, data_dir: str, preset: ModelPreset) -> DataFrame | None:
    if not preset.aircraft_class:
        return None
    from tarmac.operators.extract import aircraft_class_lookup
    return aircraft_class_lookup(read_source(spark, data_dir, "aircraft_classes")).cache()


# ------------------------------------------------------------- baselines
def baseline_of(preset: ModelPreset) -> GroupBaseline:
    return GroupBaseline(tuple(preset.baseline_keys), preset.target, preset.baseline_agg, preset.baseline_quantile)


def with_group_baseline(data: DataFrame, preset: ModelPreset) -> DataFrame:
    model = baseline_of(preset).fit(data.where(F.col("group") == "train"))
    return model.transform(data)


def group_baseline(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """0.2 quantile of training ramp time per runway; median of the runway
    values for unseen or null runways."""
    data = ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    return with_group_baseline(data, UNIMPEDED_RAMP).select("gufi", "group", "arrival_runway_actual",
                                                            "predicted_baseline")


def unimpeded_ramp_slice(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Unimpeded ramp time per runway (0.2 quantile of training flights) and
    how well it holds per group: pinball loss and fraction below actual."""
    rows = with_group_baseline(ds.unimpeded_ramp_dataset(spark, data_dir, scope), UNIMPEDED_RAMP)
    y, b = F.col("actual_arrival_ramp_taxi_time"), F.col("predicted_baseline")
    e = y - b
    return rows.groupBy("group", "arrival_runway_actual").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.first(b).alias("baseline"),
        F.avg(F.greatest(F.lit(0.2) * e, F.lit(-0.8) * e)).alias("pinball_loss"),
        F.avg(F.when(b < y, F.lit(1.0)).otherwise(F.lit(0.0))).alias("fraction_below_actual"))


def default_response(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Fallback prediction of each of the four presets, from training rows."""
    presets = (UNIMPEDED_RAMP, UNIMPEDED_AMA, IMPEDED_AMA, IMPEDED_RAMP)
    train = {p.name: model_input(spark, data_dir, p, scope).where(F.col("group") == "train") for p in presets}
    return spark.createDataFrame([(p.name, default_value(train[p.name], p)) for p in presets], "model string, default_value double")


def _guard_from_baseline(data: DataFrame, preset: ModelPreset) -> Guard:
    train = data.where(F.col("group") == "train")
    runways = tuple(sorted(r[0] for r in train.where(F.col("arrival_runway_actual").isNotNull())
                           .select("arrival_runway_actual").distinct().collect()))
    return Guard(tuple(preset.core_features), dict(preset.excluded),
                 {"arrival_runway_actual": runways}, default_value(train, preset))


def guarded_baseline_rows(data: DataFrame, preset: ModelPreset, baseline_preset: ModelPreset | None = None
                          ) -> DataFrame:
    """Baseline predictions passed through the model guard and rounding, as
    the scored table of a model that predicts its baseline."""
    rows = with_group_baseline(data, baseline_preset or preset)
    return _guard_from_baseline(data, preset).apply(rows, "predicted_baseline", f"predicted_{preset.name}")


def guarded_baseline(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Guard and rounding applied to the runway baseline of the ramp model."""
    data = ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    return guarded_baseline_rows(data, UNIMPEDED_RAMP.for_airport(scope.airport)).select(
        "gufi", "group", "predicted_baseline", "predicted_unimp_ramp_GBR", "missing_core_features", "guarded")


# ------------------------------------------------------------- metrics on the baseline
def error_metrics_by_group(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Every registered error metric of the runway baseline, per group."""
    rows = with_group_baseline(ds.unimpeded_ramp_dataset(spark, data_dir, scope), UNIMPEDED_RAMP)
    return ev.error_metrics_by_group(rows, "actual_arrival_ramp_taxi_time", "predicted_baseline")


def tolerance_curve(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Percent of baseline predictions within 30, 60, ..., 300 s, per group."""
    rows = with_group_baseline(ds.unimpeded_ramp_dataset(spark, data_dir, scope), UNIMPEDED_RAMP)
    return ev.tolerance_curve(rows, "actual_arrival_ramp_taxi_time", "predicted_baseline")


def _ramp_scored(spark, data_dir, scope):
    return guarded_baseline_rows(ds.unimpeded_ramp_dataset(spark, data_dir, scope), UNIMPEDED_RAMP.for_airport(scope.airport))


def performance_report(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Model (guarded baseline) metrics on train and test, baseline on test."""
    return ev.performance_report(_ramp_scored(spark, data_dir, scope), "actual_arrival_ramp_taxi_time",
                                 "predicted_unimp_ramp_GBR", "predicted_baseline", UNIMPEDED_RAMP.metrics)


def second_truth_report(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Test metrics against the surface system's undelayed ramp time."""
    return ev.second_truth_report(_ramp_scored(spark, data_dir, scope), "undelayed_arrival_ramp_transit_time",
                                  "predicted_unimp_ramp_GBR", "predicted_baseline", UNIMPEDED_RAMP.metrics)


def _ama_scored(spark, data_dir, scope):
    data = ds.unimpeded_ama_dataset(spark, data_dir, scope)
    return guarded_baseline_rows(data, UNIMPEDED_AMA.for_airport(scope.airport))


def unimpeded_ama_report(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Movement-area metrics on unimpeded flights, fraction below actual over
    all flights, for the guarded baseline and the baseline."""
    return ev.unimpeded_report(_ama_scored(spark, data_dir, scope), "actual_arrival_ama_taxi_time",
                               "predicted_unimp_AMA_XGB", "predicted_baseline", UNIMPEDED_AMA.metrics)


def second_truth_ama_report(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Test metrics against the surface system's undelayed movement-area time."""
    return ev.second_truth_unimpeded_report(_ama_scored(spark, data_dir, scope),
                                            "undelayed_arrival_ama_transit_time", "predicted_unimp_AMA_XGB",
                                            "predicted_baseline", UNIMPEDED_AMA.metrics)


# ------------------------------------------------------------- encoders
def stand_terminal(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Terminal of each distinct arrival stand."""
    stands = ds.clean_rows(spark, data_dir, scope).where(F.col("isarrival") & F.col("arrival_stand_actual")
                                                         .isNotNull()).select("arrival_stand_actual").distinct()
    return stands.withColumn("terminal", en.terminal_of("arrival_stand_actual"))


def aircraft_class_encode(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Aircraft class of each clean arrival through the type lookup."""
    from tarmac.operators.extract import aircraft_class_lookup
    arrivals = ds.clean_rows(spark, data_dir, scope).where(F.col("isarrival")).select("gufi", "aircraft_type")
    lookup = aircraft_class_lookup(read_source(spark, data_dir, "aircraft_classes"))
    return en.with_aircraft_class(arrivals, lookup).select("gufi", "aircraft_type", "aircraft_class")


def _mean_encode(data: DataFrame, keys, target, out) -> DataFrame:
    model = en.fit_mean_encoder(data.where(F.col("group") == "train"), keys, target, out)
    return model.transform(data).select("gufi", *keys, out)


def runway_mean_encode(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean training movement-area time of each runway (0 when unseen)."""
    return _mean_encode(ds.impeded_dataset(spark, data_dir, scope), ("arrival_runway_actual",),
                        "actual_arrival_ama_taxi_time", "runway_ama_mean")


def runway_stand_mean_encode(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean training movement-area time of each runway and stand pair."""
    return _mean_encode(ds.impeded_dataset(spark, data_dir, scope), ("arrival_runway_actual", "arrival_stand_actual"),
                        "actual_arrival_ama_taxi_time", "runway_stand_ama_mean")


def ramp_mean_encode(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean training ramp time of each runway and stand pair."""
    return _mean_encode(ds.impeded_ramp_dataset(spark, data_dir, scope),
                        ("arrival_runway_actual", "arrival_stand_actual"), "actual_arrival_ramp_taxi_time",
                        "runway_stand_ramp_mean")


def one_hot_vocabulary(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """One-hot categories of the unimpeded ramp model and their positions,
    from training rows only."""
    train = ds.unimpeded_ramp_dataset(spark, data_dir, scope).where(F.col("group") == "train")
    feats = train.select(
        "arrival_runway_actual",
        F.when(blank("carrier"), F.lit(MISSING_CATEGORY)).otherwise(F.col("carrier")).alias("carrier"),
        en.terminal_of("arrival_stand_actual").alias("terminal"))
    return en.vocabulary(feats, ("arrival_runway_actual", "carrier", "terminal"))


def normalize_missing(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Missing markers of the impeded model features normalised."""
    data = ds.impeded_dataset(spark, data_dir, scope)
    out = en.normalize_missing(data, ("arrival_runway_actual", "arrival_stand_actual"), ("carrier", "aircraft_type"),
                               ("airline_taxi_in_prediction_seconds",))
    return out.select("gufi", "arrival_runway_actual", "arrival_stand_actual", "carrier", "aircraft_type",
                      "airline_taxi_in_prediction_seconds")


# ------------------------------------------------------------- training
_TRAINED: dict[tuple, tuple[TrainedModel, str, str]] = {}
_WRITING = threading.Lock()
"""Held while a table is written that concurrent trainings share."""


def model_store(spark: SparkSession) -> str:
    return os.path.join(work_dir(spark), "model_store")


def run_log_path(spark: SparkSession) -> str:
    return os.path.join(work_dir(spark), "run_log")


def registry_path(spark: SparkSession) -> str:
    """Table of the runs whose models are in the store."""
    return os.path.join(work_dir(spark), "model_registry")


def register_run(spark: SparkSession, run_id: str, registered_model: str) -> None:
    """Record a stored model under the next version number of its name."""
    path, version = registry_path(spark), 1
    with _WRITING:
        if path_exists(spark, path):
            own = spark.read.parquet(path).where(F.col("registered_model") == registered_model)
            version += own.agg(F.max("model_version")).first()[0] or 0
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(run_id, registered_model, version, now)],
                              "run_id string, registered_model string, model_version long, start_time timestamp_ntz"
                              ).write.mode("append").parquet(path)


def store_model(spark: SparkSession, model: TrainedModel, airport: str) -> tuple[str, str]:
    """Save a model in the store and register it; returns its folder and run id."""
    run_id = uuid.uuid4().hex
    path = os.path.join(model_store(spark), run_id)
    model.save(path)
    register_run(spark, run_id, f"{model.preset.registry_name}_{airport}")
    return path, run_id


def trained(spark: SparkSession, data_dir: str, preset: ModelPreset, scope: RunScope = DEFAULT_SCOPE,
            data: DataFrame | None = None) -> tuple[TrainedModel, str, str]:
    """Fit (once per session and inputs) and store a model; returns the
    model, its stored folder and its run id.  ``data`` is the model input,
    if the caller has it."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), preset.name, scope)
    if key not in _TRAINED:
        if data is None:
            data = model_input(spark, data_dir, preset, scope)
        model = fit_model(data, preset.for_airport(scope.airport), aircraft_lookup(spark, data_dir, preset))
        _TRAINED[key] = (model, *store_model(spark, model, scope.airport))
    return _TRAINED[key]


def report_for(preset: ModelPreset, scored: DataFrame) -> DataFrame:
    """The preset's metric rows: performance or unimpeded report, plus the
    second-truth report where the preset has one."""
    m, b, y = f"predicted_{preset.name}", "predicted_baseline", preset.target
    if preset is UNIMPEDED_AMA:
        main = ev.unimpeded_report(scored, y, m, b, preset.metrics)
        second = ev.second_truth_unimpeded_report(scored, "undelayed_arrival_ama_transit_time", m, b,
                                                  preset.metrics)
        return main.unionByName(second)
    main = ev.performance_report(scored, y, m, b, preset.metrics)
    if preset is UNIMPEDED_RAMP:
        return main.unionByName(ev.second_truth_report(scored, "undelayed_arrival_ramp_transit_time", m, b,
                                                       preset.metrics))
    return main


def append_run_log(spark: SparkSession, metrics: DataFrame, run_id: str, preset: ModelPreset,
                   scope: RunScope, extra: dict | None = None) -> DataFrame:
    """Append metric rows with run id, model, airport and parameters to the
    run log table; a rerun with the same run id replaces its rows, and those
    of other runs stay.  Returns the run's rows as stored."""
    settings = {k: str(v) for k, v in preset.learner_params.items() if k != "seed"}
    params = {"learner": preset.learner, **settings, "test_size": str(scope.test_size), "seed": str(scope.seed),
              **(extra or {})}
    rows = metrics.select(
        F.lit(run_id).alias("run_id"), F.lit(preset.name).alias("model"), F.lit(scope.airport).alias("airport"),
        "metric_key", "metric_value",
        F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(v))]).alias("params"),
        F.lit(f"{preset.registry_name}_{scope.airport}").alias("registered_model"),
        F.current_timestamp().cast("timestamp_ntz").alias("logged_at"))
    with _WRITING:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
            run_log_path(spark))
    return spark.read.parquet(os.path.join(run_log_path(spark), f"run_id={run_id}"))


def sample_rows(data: DataFrame, preset: ModelPreset, size: int = 10, groups=("train", "test"),
                seed: int = 1234) -> DataFrame:
    """The ``size`` rows with the smallest seeded hash of their key — a
    top-k, not a sort of the table."""
    eligible = data.where(F.col("group").isin(list(groups)))
    h = seeded_unit_hash(f"{seed}:sample:", "gufi")
    keyed = eligible.select(F.struct(h.alias("h"), F.col("gufi").alias("g")).alias("_k"), *data.columns)
    # Each task keeps its own `size` smallest keys before the final pick.
    return keyed.orderBy("_k").limit(size).drop("_k")


def write_sample(data: DataFrame, preset: ModelPreset, model_path: str) -> DataFrame:
    sample = sample_rows(data, preset).cache()
    features = [f for f in preset.features if f in data.columns]
    sample.select("gufi", *features).write.mode("overwrite").parquet(os.path.join(model_path, "sample_features"))
    sample.select("gufi", preset.target).write.mode("overwrite").parquet(os.path.join(model_path, "sample_targets"))
    return sample


def train_and_report(spark: SparkSession, data_dir: str, preset: ModelPreset,
                     scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Fit, store, score, report, log, audit and sample one preset."""
    return report_training(spark, data_dir, preset, scope, model_input(spark, data_dir, preset, scope))


def report_training(spark: SparkSession, data_dir: str, preset: ModelPreset, scope: RunScope, data: DataFrame) -> DataFrame:
    """As ``train_and_report``, over a model input that is already built."""
    model, path, run_id = trained(spark, data_dir, preset, scope, data)
    scored = materialize(model.score(data), f"scored_{preset.name}")
    metrics = report_for(preset, scored)
    logged = append_run_log(spark, metrics, run_id, preset, scope)
    audits = au.audit_prediction_table(scored, model.prediction_col, preset.audits).withColumn(
        "audit", F.lit("prediction_table"))
    probes = au.audit_perturbations(model, data).withColumn("ok", F.col("passed") == F.col("total")).withColumn(
        "audit", F.lit("perturbations"))
    audits.unionByName(probes).write.mode("overwrite").parquet(os.path.join(path, "audits"))
    write_sample(data, preset, path)
    return logged.select("metric_key", "metric_value")


def train_unimpeded_ramp(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Quantile (0.2) boosted trees for the unimpeded ramp time."""
    return train_and_report(spark, data_dir, UNIMPEDED_RAMP, scope)


def train_unimpeded_ama(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Squared-loss boosted trees for the unimpeded movement-area time."""
    return train_and_report(spark, data_dir, UNIMPEDED_AMA, scope)


def train_impeded_ama(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Random forest for the movement-area time with surface traffic."""
    return train_and_report(spark, data_dir, IMPEDED_AMA, scope)


def train_impeded_ramp(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Median-loss boosted trees for the ramp time with gate occupancy."""
    return train_and_report(spark, data_dir, IMPEDED_RAMP, scope)


# ------------------------------------------------------------- scoring and storage
def score_flights(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Every row of the ramp model input scored by the stored ramp model;
    the scored rows are written with their key."""
    model, path, _ = trained(spark, data_dir, UNIMPEDED_RAMP, scope)
    data = ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    scored = model.score(data).select("gufi", "group", "predicted_unimp_ramp_GBR", "missing_core_features",
                                      "predicted_baseline")
    scored.write.mode("overwrite").parquet(os.path.join(path, "scored"))
    return spark.read.parquet(os.path.join(path, "scored")).drop("predicted_baseline")


def model_sample_rows(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Ten reproducible input rows stored beside the model, features and
    targets apart."""
    _, path, _ = trained(spark, data_dir, UNIMPEDED_RAMP, scope)
    data = ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    sample = write_sample(data, UNIMPEDED_RAMP, path)
    return sample.select("gufi", "arrival_stand_actual", "arrival_runway_actual", "carrier",
                         "actual_arrival_ramp_taxi_time")


def model_roundtrip(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Score with the trained model, save it with baseline and default,
    load it in a new session and score again."""
    model, path, _ = trained(spark, data_dir, UNIMPEDED_RAMP, scope)
    data = ds.unimpeded_ramp_dataset(spark, data_dir, scope)
    before = model.score(data).select("gufi", F.col("predicted_unimp_ramp_GBR").alias("predicted_before"),
                                      F.col("predicted_baseline").alias("baseline_before"))
    other = spark.newSession()
    loaded = TrainedModel.load(other, path)
    if loaded.default != model.default:
        raise AssertionError("stored default differs from the fitted one")
    after_rows = other.read.parquet(*data.inputFiles()) if data.inputFiles() else data
    after = loaded.score(after_rows).select("gufi", F.col("predicted_unimp_ramp_GBR").alias("predicted_after"),
                                            F.col("predicted_baseline").alias("baseline_after"))
    out_path = os.path.join(path, "roundtrip")
    before.join(after, "gufi", "full").select("gufi", "predicted_before", "predicted_after", "baseline_before",
                                              "baseline_after").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def audit_prediction_table(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Range, type, validity and scale checks of the guarded baseline."""
    scored = guarded_baseline(spark, data_dir, scope)
    return au.audit_prediction_table(scored, "predicted_unimp_ramp_GBR", UNIMPEDED_RAMP.audits)


def audit_perturbations(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Perturbation probes of the trained ramp model over every input row."""
    model, _, _ = trained(spark, data_dir, UNIMPEDED_RAMP, scope)
    return au.audit_perturbations(model, ds.unimpeded_ramp_dataset(spark, data_dir, scope))


def feature_matrix(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Encoded feature vector of every input row of each of the four models,
    in each model's fixed column order."""
    parts = []
    for preset in (UNIMPEDED_RAMP, UNIMPEDED_AMA, IMPEDED_AMA, IMPEDED_RAMP):
        data = model_input(spark, data_dir, preset, scope)
        enc = encode(data, preset, aircraft_lookup(spark, data_dir, preset))
        parts.append(enc.select(F.lit(preset.name).alias("model"), "gufi", "group",
                                vector_to_array(F.col("features")).alias("features")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- runs
REGISTERED_MODELS = ("unimpeded_taxi_in_ramp", "unimpeded_taxi_in_AMA", "impeded_taxi_in_AMA",
                     "impeded_taxi_in_ramp")


def select_runs(run_log: DataFrame, airport: str = "KQMH", models=REGISTERED_MODELS,
                explicit: dict | None = None) -> DataFrame:
    """Per model: the explicit run id when present in the log, else the run
    of the highest registered version (ties: latest start, greatest id)."""
    spark = run_log.sparkSession
    explicit = explicit or {}
    wanted = spark.createDataFrame([(m, f"{m}_{airport}", explicit.get(m)) for m in models],
                                   "model string, registered_name string, explicit_run string")
    runs = run_log.select("run_id", "registered_model", "model_version", "start_time").distinct()
    by_id = (wanted.where(F.col("explicit_run").isNotNull())
             .join(runs, F.col("explicit_run") == F.col("run_id"))
             .select("model", "registered_model", "run_id", "model_version", F.lit("run_id").alias("policy")))
    by_id = last_per_key(by_id, ["model"], ["model_version", "run_id"])
    chosen_ids = by_id.select("model")
    registered = (wanted.join(chosen_ids, "model", "left_anti")
                  .join(runs, F.col("registered_name") == F.col("registered_model"))
                  .select("model", "registered_model", "run_id", "model_version", "start_time"))
    best = last_per_key(registered, ["model"], ["model_version", "start_time", "run_id"],
                        payload=["registered_model", "run_id", "model_version"])
    best = best.withColumn("policy", F.lit("most_recent_registered"))
    return by_id.unionByName(best.select("model", "registered_model", "run_id", "model_version", "policy"))


BEST_BY = {"unimpeded_taxi_in_ramp": "tilted_loss_test", "unimpeded_taxi_in_AMA": "mean_absolute_error_test",
           "impeded_taxi_in_AMA": "mean_absolute_percentage_error_test", "impeded_taxi_in_ramp": "mean_absolute_error_test"}


def select_best_runs(run_log: DataFrame, airport: str = "KQMH", best_by: dict[str, str] | None = None) -> DataFrame:
    """Per model: the registered run with the lowest value of its test metric
    (ties: highest version, latest start, greatest run id).  Models without a
    measured run are absent."""
    wanted = run_log.sparkSession.createDataFrame(
        [(model, f"{model}_{airport}", metric) for model, metric in (best_by or BEST_BY).items()],
        "model string, registered_model string, metric_key string")
    measured = run_log.where(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
    scored = measured.join(F.broadcast(wanted), ["registered_model", "metric_key"]).withColumn("_score", -F.col("metric_value"))
    return last_per_key(scored, ["model"], ["_score", "model_version", "start_time", "run_id"],
                        payload=["run_id", "model_version", "metric_key", "metric_value"])


def select_best_run(spark: SparkSession, data_dir: str, airport: str = "KQMH") -> DataFrame:
    """The stored run with the best test metric for each model."""
    return select_best_runs(read_source(spark, data_dir, "run_log", keep_nan=True), airport)


def select_model_run(spark: SparkSession, data_dir: str, airport: str = "KQMH",
                     explicit: dict | None = None) -> DataFrame:
    """The stored run to validate for each model."""
    return select_runs(read_source(spark, data_dir, "run_log", keep_nan=True), airport, explicit=explicit)


def run_metrics_long(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                     run_id: str = "run-0001") -> DataFrame:
    """Metric report rows as run-log rows, appended (replacing the same run)."""
    metrics = performance_report(spark, data_dir, scope).unionByName(second_truth_report(spark, data_dir, scope))
    return append_run_log(spark, metrics, run_id, UNIMPEDED_RAMP, scope).select(
        F.lit(run_id).alias("run_id"), "model", "airport", "metric_key", "metric_value")


VALIDATION_START = datetime(2026, 3, 15)
VALIDATION_END = datetime(2026, 3, 29)


def stored_model(spark: SparkSession, model_name: str, scope: RunScope = DEFAULT_SCOPE,
                 explicit_run: str | None = None) -> tuple[TrainedModel, str]:
    """A model from the model store, chosen by the run selection, and its run
    id.  Nothing is fitted; without a stored model this fails."""
    registry = registry_path(spark)
    chosen = None
    if path_exists(spark, registry):
        chosen = select_runs(spark.read.parquet(registry), scope.airport, (model_name,), {model_name: explicit_run}).first()
    if chosen is None:
        raise LookupError(f"no stored model of {model_name} for {scope.airport} in {model_store(spark)}: train one first")
    return TrainedModel.load(spark, os.path.join(model_store(spark), chosen["run_id"])), chosen["run_id"]


def validate_stored_model(spark: SparkSession, data_dir: str, model_name: str = "unimpeded_taxi_in_ramp",
                          scope: RunScope = DEFAULT_SCOPE, explicit_run: str | None = None) -> DataFrame:
    """Load a stored model, chosen by the run selection among the runs in the
    model store, score the validation period with it, every landed flight as
    test, and report its metrics.  Nothing is fitted; without a stored model
    the job fails."""
    preset = PRESETS_BY_REGISTRY[model_name]
    stored, run = stored_model(spark, model_name, scope, explicit_run)
    vscope = replace(scope.with_range(VALIDATION_START, VALIDATION_END), cutoff=VALIDATION_START)
    scored = stored.score(model_input(spark, data_dir, preset, vscope))
    metrics = report_for(preset, scored).where(F.col("metric_key").endswith("_test"))
    return append_run_log(spark, metrics, f"validate-{run}", preset, vscope,
                          {"validated_run_id": run}).select("metric_key", "metric_value")


def train_then_validate(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Train and store the unimpeded ramp model, unless this session has, and
    validate the stored model on the later period."""
    _, _, run_id = trained(spark, data_dir, UNIMPEDED_RAMP, scope)
    return validate_stored_model(spark, data_dir, UNIMPEDED_RAMP.registry_name, scope, run_id)
