"""Run scope and model presets.

A run covers one airport and one closed time range; every job takes a
``RunScope`` so that the same code serves training, validation and
backfills.  ``ModelPreset`` carries what a model needs besides data: target,
features, encoders, learner settings, baseline rule and audit thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


@dataclass(frozen=True)
class RunScope:
    """One airport and one inclusive time range, plus the run's knobs."""

    airport: str = "KQMH"
    start: datetime = _ts("2026-03-01 00:00:00")
    end: datetime = _ts("2026-03-29 00:00:00")
    speed_threshold_knots: float = 4.0
    surface_surveillance: bool = True
    unimpeded_fraction: float = 1.0
    test_size: float = 0.2
    seed: int = 1234
    # A datetime turns on the time split; anything else (None, the text
    # 'None') keeps the seeded random split.
    cutoff: object = None
    message_lookback: timedelta = timedelta(days=1)
    position_margin: timedelta = timedelta(hours=1)

    @property
    def airport_code(self) -> str:
        """Three-letter code used by the runway detection feed."""
        return self.airport[1:4]

    def with_range(self, start: datetime, end: datetime) -> "RunScope":
        return replace(self, start=start, end=end)


DEFAULT_SCOPE = RunScope()

# Text written for a missing non-core category, as the one-hot imputer
# of the original models writes it.
MISSING_CATEGORY = "missing_value"
UNKNOWN_CATEGORY = "unknown_category"

# Runways that an airport excludes from model predictions; the guard returns
# the default for them.  Compared as exact text.
EXCLUDED_RUNWAYS = {"KQMH": ("23", "05", "5", "10L")}

AIRPORTS = ("KQMH", "KQRV", "KQTL")

CORE_FEATURES = ("arrival_runway_actual", "arrival_stand_actual")

SURFACE_COUNT_COLUMNS = (
    "arr_runway_AMA_count",
    "AMA_gate_count",
    "dep_AMA_runway_count",
    "dep_stand_AMA_count",
    "total_flights_on_surface",
)


@dataclass(frozen=True)
class AuditThresholds:
    target_min: float = 0.0
    target_max: float | None = None
    target_type: str = "float"
    target_scale: int = 0
    min_valid_ratio: float = 0.99


@dataclass(frozen=True)
class ModelPreset:
    """Everything a model needs besides data."""

    name: str
    registry_name: str
    label: str
    target: str
    features: tuple[str, ...]
    one_hot: tuple[str, ...]
    learner: str  # "quantile_boost", "squared_boost", "spark_gbt" or "forest"
    learner_params: dict = field(default_factory=dict)
    metrics: tuple[str, ...] = ()
    baseline_keys: tuple[str, ...] = ("arrival_runway_actual",)
    baseline_agg: str = "quantile"  # or "mean"
    baseline_quantile: float = 0.2
    core_features: tuple[str, ...] = CORE_FEATURES
    excluded: dict = field(default_factory=dict)  # see for_airport
    # Which encoders feed the feature vector besides one-hot columns.
    terminal_from_stand: bool = True
    aircraft_class: bool = False
    mean_encoders: tuple[tuple[str, tuple[str, ...]], ...] = ()
    numeric_features: tuple[str, ...] = ()
    unimpeded_only: bool = False
    audits: AuditThresholds = AuditThresholds()

    def for_airport(self, airport: str) -> "ModelPreset":
        """The preset with the airport's own excluded runways."""
        return replace(self, excluded={"arrival_runway_actual": EXCLUDED_RUNWAYS.get(airport, ())})

    def with_learner(self, name: str) -> "ModelPreset":
        """The preset with another learner of ``LEARNERS``, by name."""
        if name not in LEARNERS:
            raise ValueError(f"unknown learner {name!r}: choose one of {', '.join(sorted(LEARNERS))}")
        kind, params = LEARNERS[name]
        return replace(self, learner=kind, learner_params=params)


UNIMPEDED_RAMP = ModelPreset(
    name="unimp_ramp_GBR",
    registry_name="unimpeded_taxi_in_ramp",
    label="ramp",
    target="actual_arrival_ramp_taxi_time",
    features=("arrival_stand_actual", "arrival_runway_actual", "carrier"),
    one_hot=("arrival_runway_actual", "carrier"),
    learner="quantile_boost",
    learner_params={"n_trees": 1000, "rounds": 25, "alpha": 0.2, "max_depth": 3, "step_size": 0.1,
                    "min_leaf_weight": 20, "feature_subset": "sqrt", "seed": 0},
    metrics=("tilted_loss", "fraction_less_than_actual"),
    baseline_agg="quantile",
    baseline_quantile=0.2,
)

UNIMPEDED_AMA = ModelPreset(
    name="unimp_AMA_XGB",
    registry_name="unimpeded_taxi_in_AMA",
    label="ama",
    target="actual_arrival_ama_taxi_time",
    features=("arrival_stand_actual", "arrival_runway_actual", "carrier"),
    one_hot=("arrival_runway_actual", "carrier"),
    learner="squared_boost",
    learner_params={"n_trees": 500, "rounds": 25, "max_depth": 5, "step_size": 0.1, "min_leaf_weight": 2,
                    "feature_subset": "0.3", "seed": 0},
    metrics=("mean_absolute_error", "mean_absolute_percentage_error", "rmse", "fraction_less_than_actual"),
    baseline_agg="quantile",
    baseline_quantile=0.2,
    unimpeded_only=True,
)

IMPEDED_AMA = ModelPreset(
    name="impeded_ama",
    registry_name="impeded_taxi_in_AMA",
    label="ama",
    target="actual_arrival_ama_taxi_time",
    features=("carrier", "aircraft_type", "arrival_stand_actual", "arrival_runway_actual",
              "arr_runway_AMA_count", "AMA_gate_count", "dep_AMA_runway_count", "dep_stand_AMA_count",
              "gate_occupied_at_landing_proxy", "total_flights_on_surface"),
    one_hot=("arrival_stand_actual", "arrival_runway_actual", "carrier"),
    learner="forest",
    learner_params={"n_trees": 1000, "max_depth": 20, "min_leaf_weight": 7, "feature_subset": "sqrt",
                    "bootstrap": False, "seed": 0},
    metrics=("mean_absolute_percentage_error", "rmse"),
    baseline_agg="mean",
    aircraft_class=True,
    mean_encoders=(("runway_ama_mean", ("arrival_runway_actual",)),
                   ("runway_stand_ama_mean", ("arrival_runway_actual", "arrival_stand_actual"))),
    numeric_features=("arr_runway_AMA_count", "AMA_gate_count", "dep_AMA_runway_count", "dep_stand_AMA_count",
                      "gate_occupied_at_landing_proxy", "total_flights_on_surface"),
)

IMPEDED_RAMP = ModelPreset(
    name="impeded_ramp",
    registry_name="impeded_taxi_in_ramp",
    label="ramp",
    target="actual_arrival_ramp_taxi_time",
    features=("aircraft_type", "arrival_stand_actual", "arrival_runway_actual", "carrier",
              "AMA_gate_count", "gate_occupied_at_landing_proxy", "total_flights_on_surface"),
    one_hot=("arrival_runway_actual", "carrier", "arrival_stand_actual"),
    learner="quantile_boost",
    learner_params={"n_trees": 1000, "rounds": 25, "alpha": 0.5, "max_depth": 3, "step_size": 0.1,
                    "min_leaf_weight": 10, "feature_subset": "sqrt", "seed": 0},
    metrics=("mean_absolute_error", "mean_absolute_percentage_error", "rmse"),
    baseline_agg="mean",
    aircraft_class=True,
    mean_encoders=(("runway_stand_ramp_mean", ("arrival_runway_actual", "arrival_stand_actual")),),
    numeric_features=("AMA_gate_count", "gate_occupied_at_landing_proxy", "total_flights_on_surface"),
)

PRESETS = {p.name: p for p in (UNIMPEDED_RAMP, UNIMPEDED_AMA, IMPEDED_AMA, IMPEDED_RAMP)}
PRESETS_BY_REGISTRY = {p.registry_name: p for p in PRESETS.values()}

# Learners that a preset can name instead of its own, with their settings.
LEARNERS = {
    "random_forest": (IMPEDED_AMA.learner, IMPEDED_AMA.learner_params),
    "boosted_squared": (UNIMPEDED_AMA.learner, UNIMPEDED_AMA.learner_params),
    "boosted_quantile": (IMPEDED_RAMP.learner, IMPEDED_RAMP.learner_params),
}

# Learners that are tried for each model with surface traffic.
IMPEDED_LEARNERS = {
    "impeded_ama": ("random_forest", "boosted_squared"),
    "impeded_ramp": ("random_forest", "boosted_squared", "boosted_quantile"),
}
