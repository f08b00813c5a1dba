"""Model guard: when to trust a prediction.

The guard returns the model's default instead of its rounded prediction
when a core feature is missing, is on the airport's exclusion list, is a
one-hot category never seen in training, or when the rounded prediction is
negative.  Predictions are rounded to whole seconds, halves to even.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import bankers_round, blank


@dataclass
class Guard:
    core: tuple[str, ...]
    excluded: dict[str, tuple[str, ...]]
    vocab: dict[str, tuple[str, ...]]  # core one-hot feature -> training categories
    default: float
    notes: dict = field(default_factory=dict)

    def missing_core(self) -> Column:
        out = F.lit(False)
        for c in self.core:
            out = out | blank(c)
        return out

    def excluded_value(self) -> Column:
        out = F.lit(False)
        for c, values in self.excluded.items():
            out = out | F.coalesce(F.col(c).isin(list(values)), F.lit(False))
        return out

    def unseen(self) -> Column:
        out = F.lit(False)
        for c, cats in self.vocab.items():
            out = out | F.coalesce(~F.col(c).isin(list(cats)), F.lit(False))
        return out

    def input_ok(self) -> Column:
        """Rows a model is fitted on: no missing or excluded core feature."""
        return ~self.missing_core() & ~self.excluded_value()

    def apply(self, df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
        rounded = bankers_round(raw_col)
        negative = F.coalesce(rounded < F.lit(0), F.lit(False))
        guarded = self.missing_core() | self.excluded_value() | self.unseen() | negative
        return df.withColumns({
            "missing_core_features": self.missing_core(),
            "guarded": guarded,
        }).withColumn(out_col, F.when(F.col("guarded"), F.lit(self.default).cast("double")).otherwise(rounded))

    def reasons(self, raw_col: str) -> Column:
        """Why a row gets the default, as an array of labels (empty when the
        model's prediction is used)."""
        negative = F.coalesce(bankers_round(raw_col) < F.lit(0), F.lit(False))
        labels = [(self.missing_core(), "missing_core_feature"), (self.excluded_value(), "excluded_category"),
                  (self.unseen(), "unseen_category"), (negative, "negative_prediction")]
        return F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in labels]), lambda x: x.isNotNull())
