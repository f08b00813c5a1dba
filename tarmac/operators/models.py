"""Trained taxi-time models: encoders, learner, guard, baseline and default
kept and stored together.

``fit_model`` fits everything on training rows only: vocabularies and mean
encoders on all training rows, the learner on training rows that pass the
guard's input rules (and, for the unimpeded movement-area preset, only
unimpeded rows).  ``TrainedModel.score`` adds ``predicted_<name>``,
``predicted_baseline``, ``missing_core_features`` and ``guarded`` to every
input row without dropping any.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import MISSING_CATEGORY, PRESETS, ModelPreset
from tarmac.functions.quantiles import quantile_of
from tarmac.functions.columns import blank
from tarmac.operators import encoders as en
from tarmac.operators.baseline import GroupBaseline, GroupBaselineModel
from tarmac.operators.boosting import BoostedForests, BoostedForestsModel
from tarmac.operators.forests import Forest, ForestModel
from tarmac.operators.guard import Guard
from tarmac.session import materialize, work_dir

TEXT_FEATURES = ("carrier", "aircraft_type")


def categorical_features(preset: ModelPreset) -> tuple[str, ...]:
    cats = []
    if preset.aircraft_class:
        cats.append("aircraft_class")
    if preset.terminal_from_stand:
        cats.append("terminal")
    cats.extend(preset.one_hot)
    return tuple(dict.fromkeys(cats))


def numeric_features(preset: ModelPreset) -> tuple[str, ...]:
    return tuple(preset.numeric_features) + tuple(name for name, _ in preset.mean_encoders)


def feature_col(name: str) -> str:
    """Name of the encoded copy of a feature; inputs are never overwritten."""
    return f"f__{name}"


def prepare(df: DataFrame, preset: ModelPreset, lookup: DataFrame | None,
            means: list[en.MeanEncoderModel]) -> DataFrame:
    """Add encoded copies of the features: core text with '' as missing,
    non-core text with missing as its own category, terminal, aircraft
    class, mean encodings, and numbers and flags as doubles (missing -> 0)."""
    out = df
    cols = {}
    for c in preset.core_features:
        cols[feature_col(c)] = F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))
    for c in TEXT_FEATURES:
        if c in preset.features and c not in preset.core_features and c in df.columns:
            cols[feature_col(c)] = F.when(blank(c), F.lit(MISSING_CATEGORY)).otherwise(F.col(c))
    if preset.terminal_from_stand:
        cols[feature_col("terminal")] = en.terminal_of("arrival_stand_actual")
    out = out.withColumns(cols)
    if preset.aircraft_class:
        out = en.with_aircraft_class(out, lookup, out=feature_col("aircraft_class"))
    for enc in means:
        out = enc.transform(out)
    nums = {feature_col(c): F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
            for c in preset.numeric_features}
    return out.withColumns(nums)


def default_value(train: DataFrame, preset: ModelPreset) -> float | None:
    """Fallback prediction: the alpha quantile for the quantile preset of
    the ramp model, the median otherwise (of unimpeded rows when the preset
    is fitted on them)."""
    rows = train.where(F.col("unimpeded_AMA")) if preset.unimpeded_only else train
    q = preset.learner_params.get("alpha", 0.5) if preset.name == "unimp_ramp_GBR" else 0.5
    return quantile_of(rows, preset.target, q)


@dataclass
class TrainedModel:
    preset: ModelPreset
    encoder: PipelineModel
    learner: object
    learner_kind: str
    baseline: GroupBaselineModel
    default: float
    guard: Guard
    lookup: DataFrame | None = None
    means: list = field(default_factory=list)

    @property
    def prediction_col(self) -> str:
        return f"predicted_{self.preset.name}"

    def raw_predictions(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """The columns of ``df`` with the learner's ``prediction``.

        A row passes through up to a thousand trees, so rows are dealt over
        all cores however few files they come from.  With ``key``, by which
        ``df`` is dealt already, rows of one key whose features are equal are
        predicted once.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        encoded = self.encoder.transform(prepare(df, self.preset, self.lookup, self.means)).select(*df.columns, "features")
        if key is None:
            rows = encoded.repartition(cores)
        else:
            same = F.collect_list(F.struct(*df.columns)).alias("_same")
            rows = encoded.groupBy(key, "features").agg(same)
        # Trees look features up by position, which is faster in dense vectors.
        found = self.learner.transform(rows.withColumn("features", array_to_vector(vector_to_array("features"))))
        if key is not None:
            found = found.select(F.explode("_same").alias("_row"), "prediction").select("_row.*", "prediction")
        return found.select(*df.columns, "prediction")

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Every input row with the guarded prediction, the baseline and the
        missing-core flag.  Feature columns are looked up by name, so input
        column order does not matter.  ``key`` as in ``raw_predictions``."""
        original = df.columns
        guarded = self.guard.apply(self.raw_predictions(df, key).withColumnRenamed("prediction", "_raw"), "_raw", self.prediction_col)
        guarded = guarded.select(*[F.col(c) for c in original], self.prediction_col, "missing_core_features",
                                 "guarded")
        return self.baseline.transform(guarded)

    # -- storage ---------------------------------------------------------
    def save(self, path: str) -> None:
        spark = SparkSession.builder.getOrCreate()
        meta = {
            "preset": self.preset.name, "default": self.default, "learner_kind": self.learner_kind,
            "vocab": {k: list(v) for k, v in self.guard.vocab.items()},
            "means": [{"keys": list(m.keys), "output_col": m.output_col} for m in self.means],
            "has_lookup": self.lookup is not None,
            "excluded": {k: list(v) for k, v in self.guard.excluded.items()},
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))
        self.encoder.write().overwrite().save(os.path.join(path, "encoder"))
        if self.learner_kind in ("boosted_forests", "forest_in_parts"):
            self.learner.save(os.path.join(path, "learner"))
        else:
            self.learner.write().overwrite().save(os.path.join(path, "learner"))
        self.baseline.save(os.path.join(path, "baseline"))
        if self.lookup is not None:
            self.lookup.write.mode("overwrite").parquet(os.path.join(path, "lookup"))
        for i, m in enumerate(self.means):
            m.save(os.path.join(path, f"mean_{i}"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        preset = replace(PRESETS[meta["preset"]], excluded={k: tuple(v) for k, v in meta["excluded"].items()})
        kind = meta["learner_kind"]
        lpath = os.path.join(path, "learner")
        if kind == "boosted_forests":
            learner = BoostedForestsModel.load(spark, lpath)
        elif kind == "forest_in_parts":
            learner = ForestModel.load(spark, lpath)
        elif kind == "gbt":
            learner = GBTRegressionModel.load(lpath)
        else:
            learner = RandomForestRegressionModel.load(lpath)
        means = [en.MeanEncoderModel.load(spark, os.path.join(path, f"mean_{i}"), m["keys"], m["output_col"])
                 for i, m in enumerate(meta["means"])]
        lookup = spark.read.parquet(os.path.join(path, "lookup")) if meta["has_lookup"] else None
        guard = Guard(tuple(preset.core_features), dict(preset.excluded),
                      {k: tuple(v) for k, v in meta["vocab"].items()}, meta["default"])
        return cls(preset, PipelineModel.load(os.path.join(path, "encoder")), learner, kind,
                   GroupBaselineModel.load(spark, os.path.join(path, "baseline")), meta["default"], guard,
                   lookup, means)


def _learner(preset: ModelPreset):
    p = preset.learner_params
    if preset.learner in ("quantile_boost", "squared_boost"):
        return "boosted_forests", BoostedForests(
            loss=preset.learner.split("_")[0], alpha=p.get("alpha", 0.5), rounds=p["rounds"],
            trees_per_round=p["n_trees"] // p["rounds"], max_depth=p["max_depth"], step_size=p["step_size"],
            min_leaf_weight=p["min_leaf_weight"], feature_subset=p["feature_subset"], seed=p["seed"],
            label_col=preset.target)
    if preset.learner == "spark_gbt":
        return "gbt", GBTRegressor(labelCol=preset.target, maxIter=p["n_trees"], maxDepth=p["max_depth"],
                                   stepSize=p["step_size"], featureSubsetStrategy=p["feature_subset"],
                                   seed=p["seed"], lossType="squared")
    return "forest_in_parts", Forest(RandomForestRegressor(
        labelCol=preset.target, numTrees=p["n_trees"], maxDepth=p["max_depth"],
        minInstancesPerNode=p["min_leaf_weight"], featureSubsetStrategy=p["feature_subset"],
        bootstrap=p["bootstrap"], seed=p["seed"], cacheNodeIds=True, checkpointInterval=10))


def fit_encoders(train: DataFrame, preset: ModelPreset, lookup: DataFrame | None = None):
    """Mean encoders and the one-hot/assembler pipeline, fitted on training
    rows; returns (mean encoders, prepared training rows, pipeline model)."""
    means = []
    for out_col, keys in preset.mean_encoders:
        means.append(en.fit_mean_encoder(train, keys, preset.target, feature_col(out_col)))
    prepared = prepare(train, preset, lookup, means).cache()
    cats = tuple(feature_col(c) for c in categorical_features(preset))
    nums = tuple(feature_col(c) for c in numeric_features(preset))
    return means, prepared, en.one_hot_pipeline(cats, nums).fit(prepared)


def encode(data: DataFrame, preset: ModelPreset, lookup: DataFrame | None = None) -> DataFrame:
    """Every row of ``data`` with its feature vector, encoders fitted on the
    training rows."""
    means, prepared, encoder = fit_encoders(data.where(F.col("group") == F.lit("train")), preset, lookup)
    prepared.unpersist()
    return encoder.transform(prepare(data, preset, lookup, means))


@dataclass
class TrainingSet:
    """What all learners of one dataset share: encoded training rows that
    pass the guard, stored once, and everything fitted besides the learner."""

    encoded: DataFrame
    encoder: PipelineModel
    baseline: GroupBaselineModel
    default: float
    guard: Guard
    lookup: DataFrame | None
    means: list

    def fit(self, preset: ModelPreset) -> TrainedModel:
        """Fit the preset's learner."""
        kind, learner = _learner(preset)
        return TrainedModel(preset, self.encoder, learner.fit(self.encoded), kind, self.baseline, self.default,
                            self.guard, self.lookup, self.means)


def training_set(data: DataFrame, preset: ModelPreset, lookup: DataFrame | None = None) -> TrainingSet:
    """Fit encoders, guard, baseline and default on the training rows of
    ``data``, and store the encoded rows for the learners."""
    # Learners checkpoint into the shared folder (forest node ids, boosting
    # state); make sure the session has it registered before fitting.
    work_dir(data.sparkSession)
    train = data.where(F.col("group") == F.lit("train"))
    means, prepared, encoder = fit_encoders(train, preset, lookup)

    # Training categories of the core one-hot features: one row per category,
    # bounded by the airport's runways and stands.
    vocab_features = tuple(c for c in preset.core_features if c in preset.one_hot)
    vocab = {}
    if vocab_features:
        for r in en.vocabulary(prepared, tuple(feature_col(c) for c in vocab_features)).groupBy("feature").agg(
                F.collect_list("category").alias("cats")).collect():
            vocab[r["feature"][len("f__"):]] = tuple(sorted(r["cats"]))
    default = default_value(train, preset)
    guard = Guard(tuple(preset.core_features), dict(preset.excluded), vocab, default)

    fit_rows = prepared.where(guard.input_ok() & F.col(preset.target).isNotNull())
    if preset.unimpeded_only:
        fit_rows = fit_rows.where(F.col("unimpeded_AMA"))
    # Tree learners parallelise over input partitions: spread the (small)
    # model input over the cluster's cores.
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    encoded = encoder.transform(fit_rows).select("features", preset.target).repartition(parallelism)
    encoded = materialize(encoded, f"training_rows_{preset.name}")
    baseline = GroupBaseline(tuple(preset.baseline_keys), preset.target, preset.baseline_agg,
                             preset.baseline_quantile).fit(train)
    prepared.unpersist()
    return TrainingSet(encoded, encoder, baseline, default, guard, lookup, means)


def fit_model(data: DataFrame, preset: ModelPreset, lookup: DataFrame | None = None) -> TrainedModel:
    """Fit encoders, learner, guard, baseline and default on the training
    rows of ``data``."""
    return training_set(data, preset, lookup).fit(preset)
