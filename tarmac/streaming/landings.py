"""Forecasts of the time at the stand, made as flights land.

The store holds one row per flight, as far as delivered, and one forecast per
landing with the traffic counts behind it.  A delivery changes some flights.  Each of
their surface intervals, before and after the change, adds to or takes from the
counts of the landings it covers; landings of changed flights are counted anew; and the
gate proxy is found again for the stands that changed flights use.  Only landings
whose features changed are scored.  Whatever the order of deliveries, the table ends up
equal to scoring all flights at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_SCOPE, RunScope
from tarmac.functions.columns import hour_start
from tarmac.operators import clean as cl
from tarmac.operators import extract as ex
from tarmac.operators import traffic as tr
from tarmac.operators.models import TrainedModel
from tarmac.session import materialize
from tarmac.sources.readers import nan_to_null
from tarmac.sources.schemas import FLIGHT_SUMMARY
from tarmac.streaming.jobs import read_deliveries, run_query
from tarmac.sources.store import PART, PartStore, flight_day

COUNTS = tuple(tr.COUNT_COLUMNS.values())
OWN = ("carrier", "aircraft_type", "arrival_stand_actual", "arrival_runway_actual", "arrival_runway_actual_time")
FEATURES = (*OWN, *COUNTS, "gate_occupied_at_landing_proxy")


def _repaired(flights: DataFrame) -> DataFrame:
    return cl.leg_flag_repair(cl.stand_time_fallback(flights))


def covering_counts(landings: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each landing (``gufi``, ``arrival_runway_actual_time``) that is covered by an
    interval of another flight, the sums of the intervals' ``weight`` by kind.

    Both sides meet in the hours that they touch, not pairwise."""
    hours = F.explode(F.sequence(hour_start("start"), hour_start("end"), F.expr("INTERVAL 1 HOUR")))
    spread = intervals.withColumn("hour", hours).withColumnRenamed("gufi", "other")
    at = F.col("arrival_runway_actual_time")
    met = landings.select("gufi", at, hour_start("arrival_runway_actual_time").alias("hour")).join(spread, "hour")
    met = met.where((F.col("start") <= at) & (at < F.col("end")) & (F.col("gufi") != F.col("other")))
    weight = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)).cast("long")
    return met.groupBy("gufi").agg(*(weight(kind).alias(column) for kind, column in tr.COUNT_COLUMNS.items()))


def _landings(base: DataFrame) -> DataFrame:
    return base.where(F.col("isarrival") & F.col("arrival_runway_actual_time").isNotNull())


def _add_counts(landings: DataFrame, more: DataFrame) -> DataFrame:
    renamed = more.select("gufi", *(F.col(c).alias(f"more_{c}") for c in COUNTS))
    joined = landings.join(renamed, "gufi", "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in COUNTS}).drop(*(f"more_{c}" for c in COUNTS))


def forecast_landings(landings: DataFrame, ama: TrainedModel, ramp: TrainedModel) -> DataFrame:
    """Add both models' predictions and the time at the stand to rows with all features."""
    total = reduce(lambda a, b: a + b, map(F.col, COUNTS))
    rows = landings.withColumn("total_flights_on_surface", total)
    scores = [model.score(rows).select("gufi", F.col(model.prediction_col).alias(name)) for model, name in ((ama, "predicted_ama"), (ramp, "predicted_ramp"))]
    rows = rows.join(scores[0], "gufi").join(scores[1], "gufi")
    taxi = F.make_dt_interval(secs=F.col("predicted_ama") + F.col("predicted_ramp"))
    return rows.withColumn("predicted_stand_time", F.col("arrival_runway_actual_time") + taxi)


def _merge(store: PartStore, detections: DataFrame, ama: TrainedModel, ramp: TrainedModel, scope: RunScope):
    """Bring the store up to date with one delivery.  A repeated one changes nothing."""

    def merge(batch: DataFrame, _: int) -> None:
        arrived = cl.runway_override(ex.flight_summary_extract(nan_to_null(batch), scope), detections)
        arrived = materialize(arrived, "delivered-flights")
        days = {row[0] for row in arrived.select(flight_day()).distinct().collect()}
        stored = store.read("flights", days)
        merged = cl.dedup_flights(arrived if stored is None else stored.unionByName(arrived))
        merged = materialize(merged, "merged-flights")
        changed = merged if stored is None else merged.exceptAll(stored)
        changed = materialize(changed, "changed-flights")
        if changed.isEmpty():
            return
        everyone = store.read("flights", store.parts("flights") - days)
        everyone = _repaired(merged if everyone is None else merged.unionByName(everyone))
        new = _repaired(changed)
        gone = None if stored is None else _repaired(stored.join(changed.select("gufi"), "gufi", "left_semi"))

        # Landings of changed flights are counted anew, the others by what changed around them.
        weighted = lambda base, sign: tr.surface_intervals(base).withColumn("weight", F.lit(sign))
        own = _landings(new).select("gufi", *OWN, *(F.lit(0).cast("long").alias(c) for c in COUNTS))
        landings = _add_counts(own, covering_counts(own, weighted(everyone, 1)))
        before = store.read("forecasts")
        if before is not None:
            delta = weighted(new, 1) if gone is None else weighted(new, 1).unionByName(weighted(gone, -1))
            others = before.join(changed.select("gufi"), "gufi", "left_anti").select("gufi", *OWN, *COUNTS)
            landings = landings.unionByName(_add_counts(others, covering_counts(others, delta)))

        # The proxy can change at every stand that a changed flight uses or used.
        moved = new if gone is None else new.unionByName(gone)
        stands = moved.select(F.explode(F.array("arrival_stand_actual", "departure_stand_actual")).alias("stand")).where("stand is not null").distinct()
        uses = lambda column: everyone.join(stands, F.col(column) == F.col("stand"), "left_semi")
        near = uses("arrival_stand_actual").unionByName(uses("departure_stand_actual")).dropDuplicates(["gufi"])
        gates = tr.gate_occupied(near).withColumnRenamed("gate_occupied_at_landing_proxy", "found")
        gates = gates.join(_landings(everyone).join(stands, F.col("arrival_stand_actual") == F.col("stand"), "left_semi").select("gufi"), "gufi", "left_semi")
        landings = landings.join(gates, "gufi", "left")
        if before is None:
            landings = landings.withColumnRenamed("found", "gate_occupied_at_landing_proxy")
        else:
            # A landing keeps its proxy unless its stand was looked at or its flight changed.
            kept = before.join(changed.select("gufi"), "gufi", "left_anti").select("gufi", F.col("gate_occupied_at_landing_proxy").alias("kept"))
            landings = landings.join(kept, "gufi", "left").withColumn("gate_occupied_at_landing_proxy", F.coalesce("found", "kept")).drop("found", "kept")
        landings = materialize(landings.select("gufi", *FEATURES), "landing-features")

        due = landings if before is None else landings.exceptAll(before.select("gufi", *FEATURES))
        due = materialize(due, "landings-to-score")
        scored = materialize(forecast_landings(due, ama, ramp).withColumn(PART, flight_day()), "scored-landings")
        touched = days | {row[0] for row in scored.select(PART).distinct().collect()}
        rows = scored
        held = store.read("forecasts", touched)
        if held is not None:
            # A changed flight may no longer be a landing here.
            same = held.join(landings.select("gufi"), "gufi", "left_semi").join(due.select("gufi"), "gufi", "left_anti")
            rows = same.withColumn(PART, flight_day()).unionByName(scored)
        store.update({"flights": (merged.withColumn(PART, flight_day()), days), "forecasts": (rows, touched)})

    return merge


def score_landings_stream(
    spark: SparkSession, flights_dir: str, detections: DataFrame, ama: TrainedModel, ramp: TrainedModel, checkpoint: str, store_path: str,
    scope: RunScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Forecast every arrival of the flight feed delivered in ``flights_dir`` with two
    stored models.  Resumes from ``checkpoint``; returns the present forecasts."""
    store = PartStore(spark, store_path)
    detections = ex.runway_actuals_extract(detections, scope)
    source = read_deliveries(spark, flights_dir, FLIGHT_SUMMARY)
    run_query(source.writeStream.foreachBatch(_merge(store, detections, ama, ramp, scope)), checkpoint)
    return store.read("forecasts").select(
        "gufi", "arrival_runway_actual_time", "total_flights_on_surface", "predicted_ama", "predicted_ramp", "predicted_stand_time"
    )
