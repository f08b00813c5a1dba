"""Jobs that train several models at once: every learner for one dataset,
and one model for every airport."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import AIRPORTS, DEFAULT_SCOPE, IMPEDED_AMA, IMPEDED_LEARNERS, IMPEDED_RAMP, UNIMPEDED_RAMP, ModelPreset, RunScope
from tarmac.functions import metrics as M
from tarmac.operators import evaluate as ev
from tarmac.operators.models import TrainedModel, training_set
from tarmac.plans import modeling
from tarmac.session import materialize


def _test_errors(scored: DataFrame, model: TrainedModel, learner: str) -> DataFrame:
    """One row: errors of a model and its baseline over the test rows of the
    performance report."""
    truth, found, baseline = F.col(model.preset.target), F.col(model.prediction_col), F.col("predicted_baseline")
    used = (F.col("group") == "test") & ~F.col("missing_core_features") & found.isNotNull()
    return scored.agg(
        F.lit(model.preset.name).alias("model"), F.lit(learner).alias("learner"), F.count_if(used).cast("long").alias("test_rows"),
        M.mean_absolute_percentage_error(truth, found, used).alias("mean_absolute_percentage_error"),
        M.rmse(truth, found, used).alias("rmse"), M.rmse(truth, baseline, used).alias("baseline_rmse"))


def side_by_side(spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]], at_once: int) -> list[DataFrame]:
    """Results of all jobs, ``at_once`` of them running together.  If one
    fails the others still end; then an error names those to repeat."""
    with ThreadPoolExecutor(at_once) as pool:
        runs = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
    failed = {name: run.exception() for name, run in runs.items() if run.exception()}
    if failed:
        raise RuntimeError(f"training failed for {', '.join(failed)}") from next(iter(failed.values()))
    return [run.result() for run in runs.values()]


def compare_learners(data: DataFrame, presets: Mapping[str, ModelPreset], scope: RunScope, lookup: DataFrame | None = None,
                     at_once: int = 3) -> DataFrame:
    """Fit presets that differ only in their learner, given by learner name,
    over the same encoded rows.  Each model is stored and logged."""
    spark = data.sparkSession
    shared = training_set(data, next(iter(presets.values())), lookup)

    def errors(learner: str, preset: ModelPreset) -> DataFrame:
        model = shared.fit(preset)
        _, run_id = modeling.store_model(spark, model, f"{scope.airport}_{learner}")
        scored = materialize(model.score(data), f"scored_{preset.name}_{learner}")
        report = ev.performance_report(scored, preset.target, model.prediction_col, "predicted_baseline", ("mean_absolute_percentage_error", "rmse"))
        modeling.append_run_log(spark, report, run_id, preset, scope, {"learner_name": learner})
        return _test_errors(scored, model, learner)

    return reduce(DataFrame.unionByName, side_by_side(spark, {name: partial(errors, name, preset) for name, preset in presets.items()}, at_once))


def compare_impeded_learners(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                             learners: Mapping[str, tuple[str, ...]] = IMPEDED_LEARNERS) -> DataFrame:
    """Test errors of both models with surface traffic under every learner
    that the configuration names for them.  ``chosen`` marks the learner with
    the lowest percentage error of each model, the first by name among equals.
    An unknown learner name fails before anything is read or fitted."""
    choices = [(preset, {name: preset.for_airport(scope.airport).with_learner(name) for name in learners[preset.name]})
               for preset in (IMPEDED_AMA, IMPEDED_RAMP)]
    errors = [compare_learners(modeling.model_input(spark, data_dir, preset, scope), presets, scope, modeling.aircraft_lookup(spark, data_dir, preset))
              for preset, presets in choices]
    error = F.col("mean_absolute_percentage_error")
    place = F.row_number().over(Window.partitionBy("model").orderBy(error.asc_nulls_last(), "learner"))
    return reduce(DataFrame.unionByName, errors).withColumn("chosen", (place == 1) & error.isNotNull())


def _airport_report(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    """Train and report one airport's unimpeded ramp model: one row."""
    preset = UNIMPEDED_RAMP
    data = modeling.model_input(spark, data_dir, preset, scope)
    counts = [F.lit(scope.airport).alias("airport"), F.count_if(F.col("group") == "train").cast("long").alias("train_rows"),
              F.count_if(F.col("group") == "test").cast("long").alias("test_rows")]
    losses = ("tilted_loss_test", "baseline_tilted_loss_test")
    if data.where(F.col("group") == "train").isEmpty():  # no model, and every runway is unknown
        return data.agg(*counts, F.count(F.lit(1)).cast("long").alias("guarded_rows"), *(F.lit(None).cast("double").alias(name) for name in losses))
    metrics = modeling.report_training(spark, data_dir, preset, scope, data)
    guard = modeling.trained(spark, data_dir, preset, scope)[0].guard
    guarded = F.count_if(guard.missing_core() | guard.excluded_value() | guard.unseen()).cast("long")
    values = metrics.agg(*(F.max(F.when(F.col("metric_key") == name, F.col("metric_value"))).alias(name) for name in losses))
    return data.agg(*counts, guarded.alias("guarded_rows")).join(F.broadcast(values))  # one row each


def train_all_airports(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                       airports: tuple[str, ...] = AIRPORTS, at_once: int = 3) -> DataFrame:
    """Train, store and report the unimpeded ramp model of every airport, each
    with its own excluded runways, ``at_once`` of them side by side.

    An airport without training rows has null losses.  If a training fails,
    the others still end and keep their models; then the job fails and names
    the airports to repeat.
    """
    jobs = {airport: partial(_airport_report, spark, data_dir, replace(scope, airport=airport)) for airport in airports}
    return reduce(DataFrame.unionByName, side_by_side(spark, jobs, at_once))
