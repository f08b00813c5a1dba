"""Several trainings in one job, with small learners to keep the tests short."""

from dataclasses import replace

import pytest

from tarmac import config
from tarmac.config import DEFAULT_SCOPE, UNIMPEDED_RAMP
from tarmac.plans import comparisons, modeling


def test_learners_share_rows_and_the_best_is_chosen(spark, sf_mid, monkeypatch):
    for name, (kind, params) in config.LEARNERS.items():
        monkeypatch.setitem(config.LEARNERS, name, (kind, {**params, "n_trees": 4, "rounds": 2, "max_depth": 2}))
    rows = comparisons.compare_impeded_learners(spark, sf_mid).collect()
    assert sorted((r.model, r.learner) for r in rows) == [
        ("impeded_ama", "boosted_squared"), ("impeded_ama", "random_forest"),
        ("impeded_ramp", "boosted_quantile"), ("impeded_ramp", "boosted_squared"), ("impeded_ramp", "random_forest")]
    for model in ("impeded_ama", "impeded_ramp"):
        own = [r for r in rows if r.model == model]
        assert len({(r.test_rows, r.baseline_rmse) for r in own}) == 1 and own[0].test_rows > 0
        best = min(own, key=lambda r: (r.mean_absolute_percentage_error, r.learner))
        assert [r.learner for r in own if r.chosen] == [best.learner]


def test_unknown_learner_fails_before_training(spark, monkeypatch):
    monkeypatch.setattr(modeling, "model_input", lambda *_: pytest.fail("read data"))
    with pytest.raises(ValueError, match="unknown learner 'forrest'"):
        comparisons.compare_impeded_learners(spark, "nowhere", learners={"impeded_ama": ("random_forest",), "impeded_ramp": ("forrest",)})


def test_every_airport_gets_its_own_model(spark, sf_mid, monkeypatch):
    for name, value in (("n_trees", 4), ("rounds", 2)):
        monkeypatch.setitem(UNIMPEDED_RAMP.learner_params, name, value)
    scope = replace(DEFAULT_SCOPE, seed=99)
    rows = {r.airport: r for r in comparisons.train_all_airports(spark, sf_mid, scope, ("KQMH", "KQRV", "NONE")).collect()}
    assert (rows["NONE"].train_rows, rows["NONE"].guarded_rows, rows["NONE"].tilted_loss_test) == (0, 0, None)
    for airport in ("KQMH", "KQRV"):
        data = modeling.model_input(spark, sf_mid, UNIMPEDED_RAMP, replace(scope, airport=airport)).toPandas()
        train = data[data.group == "train"]
        excluded = config.EXCLUDED_RUNWAYS.get(airport, ())
        runway, stand = data.arrival_runway_actual, data.arrival_stand_actual
        guarded = runway.isna() | (runway == "") | stand.isna() | (stand == "") | runway.isin(excluded) | ~runway.isin(train.arrival_runway_actual)
        assert (rows[airport].train_rows, rows[airport].test_rows, rows[airport].guarded_rows) == (len(train), len(data) - len(train), guarded.sum())
        assert rows[airport].baseline_tilted_loss_test > 0
        assert modeling.stored_model(spark, UNIMPEDED_RAMP.registry_name, replace(scope, airport=airport))[0].default is not None


def test_one_failure_leaves_the_others(spark):
    done = []

    def fail():
        raise OSError("lost")

    with pytest.raises(RuntimeError, match="failed for b$"):
        comparisons.side_by_side(spark, {"a": lambda: done.append("a"), "b": fail, "c": lambda: done.append("c")}, 1)
    assert done == ["a", "c"]
