"""Exact quantiles against NumPy, with one group that holds nearly all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions import quantiles


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_quantiles_equal_numpy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = np.random.default_rng(1)
    rows = [("hot", None, float(v)) for v in np.round(rng.gamma(2, 200, 20_000), 1)]
    rows += [("pair", None, 4.0), ("pair", None, 8.0), (None, "x", 3.0), (None, None, -1.0), ("none", "x", None), ("hot", None, None)]
    rows += [("same", "x", 7.0)] * 500 + [("same", "x", 9.0)]
    table = spark.createDataFrame(rows, "a string, b string, v double").repartition(7)
    wanted = {"p20": ("v", 0.2), "median": (F.col("v") * 2, 0.5), "p80": ("v", 0.8), "top": ("v", 1.0)}
    found = quantiles.with_quantiles(table, ["a", "b"], [F.count("*").alias("rows")], wanted).collect()
    assert len(found) == len({row[:2] for row in rows})
    for row in found:
        own = [v for a, b, v in rows if (a, b) == (row.a, row.b)]
        values = [v for v in own if v is not None]
        assert row.rows == len(own)
        for name, (scale, q) in {"p20": (1, 0.2), "median": (2, 0.5), "p80": (1, 0.8), "top": (1, 1.0)}.items():
            assert row[name] == (pytest.approx(scale * np.quantile(values, q)) if values else None)
    whole = [v for _, _, v in rows if v is not None]
    assert quantiles.quantile_of(table, "v", 0.37) == pytest.approx(np.quantile(whole, 0.37))
    assert quantiles.quantile_of(table.where("v > 1e9"), "v", 0.5) is None
