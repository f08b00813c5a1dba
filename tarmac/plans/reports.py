"""Analytic reports over the clean flight table and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_SCOPE, RunScope
from tarmac.functions.columns import seconds_between, ts_lit
from tarmac.functions.quantiles import with_quantiles
from tarmac.functions.skew import balanced_join
from tarmac.operators import clean as cl
from tarmac.operators import encoders as en
from tarmac.operators import traffic as tr
from tarmac.plans import datasets as ds
from tarmac.session import materialize
from tarmac.sources.readers import read_source


def airline_estimate_accuracy(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Airline taxi-in estimates (at landing, first scheduled) against the
    measured total taxi time, per estimator and group."""
    # The clean table's arrivals are the repaired arrivals the estimates attach
    # to: one pass over the cleaning chain serves both.
    clean = ds.clean_rows(spark, data_dir, scope).where(F.col("isarrival")).select(
        "gufi", "group", "actual_arrival_total_taxi_time")
    at_landing, scheduled = ds.landing_estimates(spark, data_dir, scope)
    rows = ds.with_estimates(clean, at_landing, scheduled)
    long = rows.select("group", F.col("actual_arrival_total_taxi_time").alias("y"), F.explode(F.array(
        F.struct(F.lit("at_landing").alias("estimator"), F.col("airline_taxi_in_prediction_seconds").alias("p")),
        F.struct(F.lit("scheduled").alias("estimator"), F.col("scheduled_taxi_in_prediction_seconds").alias("p")),
    )).alias("e")).select("group", "y", "e.*").where(F.col("y").isNotNull() & F.col("p").isNotNull())
    e = F.col("y") - F.col("p")
    sums = [
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col("p") < F.col("y"), 1.0).otherwise(0.0)).alias("fraction_below_actual")]
    found = with_quantiles(materialize(long, "estimate_errors"), ["estimator", "group"], sums, {"median_error": (-e, 0.5)})
    return found.select("estimator", "group", "rows", "mae", "rmse", "median_error", "fraction_below_actual")


def _profile_rows(spark, data_dir, scope) -> DataFrame:
    rows = ds.clean_rows(spark, data_dir, scope)
    return rows.where(cl.is_arrival() & cl.has_arrival_times() & cl.has_stand_and_runway()).withColumn(
        "terminal", en.terminal_of("arrival_stand_actual"))


def taxi_time_profile(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Counts, medians and 80th percentiles of movement-area and ramp times
    per runway and terminal."""
    keys, ama, ramp = ["arrival_runway_actual", "terminal"], "actual_arrival_ama_taxi_time", "actual_arrival_ramp_taxi_time"
    rows = materialize(_profile_rows(spark, data_dir, scope).select(*keys, ama, ramp), "taxi_times")
    return with_quantiles(rows, keys, [F.count(F.lit(1)).cast("long").alias("flights")],
                          {"median_ama": (ama, 0.5), "p80_ama": (ama, 0.8), "median_ramp": (ramp, 0.5), "p80_ramp": (ramp, 0.8)})


def approx_taxi_time_quantiles(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate 20th, 50th and 80th percentiles of movement-area time per
    runway: a bounded-memory sketch (relative rank error 1/accuracy) that
    combines map-side, so a hot runway costs no more than any other."""
    rows = _profile_rows(spark, data_dir, scope).where(F.col("actual_arrival_ama_taxi_time").isNotNull())
    q = F.percentile_approx("actual_arrival_ama_taxi_time", [0.2, 0.5, 0.8], accuracy)
    out = rows.groupBy("arrival_runway_actual").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return out.select("arrival_runway_actual", "n", F.col("q")[0].alias("q20"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q80"))


def surveillance_coverage(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE, **join_opts
                          ) -> DataFrame:
    """Share of arrivals per landing day with ASDEX samples between landing
    and the stand (no upper bound when the stand time is unknown)."""
    arrivals = ds.clean_rows(spark, data_dir, scope).where(
        F.col("isarrival") & F.col("arrival_runway_actual_time").isNotNull()).select(
        "gufi", "arrival_runway_actual_time", "arrival_stand_actual_time")
    samples = read_source(spark, data_dir, "surface_positions").where(F.col("system_id") == "ASDEX").select(
        "gufi", "timestamp")
    seen = balanced_join(samples, arrivals.select("gufi", "arrival_runway_actual_time", "arrival_stand_actual_time"),
                         ["gufi"], **join_opts)
    seen = seen.where((F.col("timestamp") > F.col("arrival_runway_actual_time"))
                      & (F.col("arrival_stand_actual_time").isNull()
                         | (F.col("timestamp") <= F.col("arrival_stand_actual_time"))))
    tracked = seen.select("gufi").distinct().withColumn("_tracked", F.lit(1))
    per = arrivals.join(tracked, "gufi", "left")
    out = per.groupBy(F.to_date("arrival_runway_actual_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("arrivals"),
        F.count("_tracked").cast("long").alias("tracked"))
    return out.withColumn("share", F.col("tracked") / F.col("arrivals"))


def excess_taxi_vs_undelayed(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Measured minus undelayed taxi times per runway: delay due to traffic."""
    rows = ds.clean_rows(spark, data_dir, scope).where(F.col("isarrival") & F.col("gufi_ffs").isNotNull())
    ama = F.col("actual_arrival_ama_taxi_time") - F.col("undelayed_arrival_ama_transit_time")
    ramp = F.col("actual_arrival_ramp_taxi_time") - F.col("undelayed_arrival_ramp_transit_time")
    return rows.groupBy("arrival_runway_actual").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg(ama).alias("mean_excess_ama"),
        F.avg(ramp).alias("mean_excess_ramp"),
        F.avg(F.when(ama.isNotNull(), (ama > 60).cast("double"))).alias("share_ama_over_60"))


def gate_proxy_agreement(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Agreement of the gate-occupied proxy with the surface system's
    gate-conflict flag at landing."""
    proxy = tr.gate_occupied(ds.impeded_base_rows(spark, data_dir, scope))
    conflicts = read_source(spark, data_dir, "surface_summary").where(
        (F.col("airport") == F.lit(scope.airport)) & F.col("isarrival")).select("gufi", "gate_conflict_at_landing")
    return proxy.join(conflicts, "gufi").groupBy("gate_occupied_at_landing_proxy", "gate_conflict_at_landing").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def unimpeded_share_by_runway(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of unimpeded arrivals per runway and group, with their median
    movement-area time."""
    rows = ds.unimpeded_ama_dataset(spark, data_dir, scope)
    u = F.col("unimpeded_AMA")
    sums = [F.count(F.lit(1)).cast("long").alias("flights"), F.count_if(u).cast("long").alias("unimpeded")]
    out = with_quantiles(rows, ["arrival_runway_actual", "group"], sums,
                         {"median_unimpeded_ama": (F.when(u, F.col("actual_arrival_ama_taxi_time")), 0.5)})
    return out.select("arrival_runway_actual", "group", "flights", "unimpeded",
                      (F.col("unimpeded") / F.col("flights")).alias("share"), "median_unimpeded_ama")


def taxi_in_by_hour_of_day(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Per hour of day of landing: arrivals of the impeded model input, their
    median movement-area and ramp times, and the mean number of flights on
    the surface at landing — the congestion profile the impeded models learn."""
    rows = ds.impeded_dataset(spark, data_dir, scope)
    hour = F.hour(F.col("landing"))
    base = ds.impeded_base_rows(spark, data_dir, scope).select("gufi", F.col("arrival_runway_actual_time")
                                                               .alias("landing"))
    rows = rows.join(base, "gufi").withColumn("hour_of_day", hour)
    sums = [F.count(F.lit(1)).cast("long").alias("arrivals"),
            F.avg("total_flights_on_surface").alias("mean_flights_on_surface")]
    found = with_quantiles(rows, ["hour_of_day"], sums, {
        "median_ama": ("actual_arrival_ama_taxi_time", 0.5), "median_ramp": ("actual_arrival_ramp_taxi_time", 0.5)})
    return found.select("hour_of_day", "arrivals", "median_ama", "median_ramp", "mean_flights_on_surface")


TAXI_SPEED_KNOTS = 30.0


def runway_exits(landings: DataFrame, positions: DataFrame, taxi_speed: float = TAXI_SPEED_KNOTS, **join_opts
                 ) -> DataFrame:
    """Forward as-of join: add ``exit_time``, the flight's first surveillance
    sample below taxi speed after it landed and not after it left the
    movement area.

    Samples are cut to the time and speed that can match before they are
    joined, and reduced to one row per flight as they arrive."""
    first, last = landings.agg(F.min("arrival_runway_actual_time"), F.max("arrival_movement_area_actual_time")).first()
    if first is None:
        return landings.withColumn("exit_time", F.lit(None).cast("timestamp_ntz"))
    slow = positions.where((F.col("system_id") == "ASDEX") & (F.col("position_speed") < taxi_speed)
                           & F.col("timestamp").between(ts_lit(first), ts_lit(last))).select("gufi", "timestamp")
    times = landings.select("gufi", "arrival_runway_actual_time", "arrival_movement_area_actual_time")
    met = balanced_join(slow, times, ["gufi"], **join_opts).where(
        (F.col("timestamp") > F.col("arrival_runway_actual_time"))
        & (F.col("timestamp") <= F.col("arrival_movement_area_actual_time")))
    return landings.join(met.groupBy("gufi").agg(F.min("timestamp").alias("exit_time")), "gufi", "left")


def runway_exit_profile(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE, **join_opts) -> DataFrame:
    """Per runway, how long arrivals stay on it and how long they then taxi
    in the movement area: 20th, 50th and 80th percentiles in seconds."""
    landings = ds.clean_rows(spark, data_dir, scope).where(
        F.col("isarrival") & F.col("arrival_runway_actual").isNotNull() & F.col("arrival_runway_actual_time").isNotNull()
        & F.col("arrival_movement_area_actual_time").isNotNull()).select(
        "gufi", "arrival_runway_actual", "arrival_runway_actual_time", "arrival_movement_area_actual_time")
    rows = runway_exits(materialize(landings, "landings"), read_source(spark, data_dir, "surface_positions"), **join_opts)
    rows = materialize(rows.withColumns({
        "occupancy": seconds_between("arrival_runway_actual_time", "exit_time"),
        "taxi": seconds_between("exit_time", "arrival_movement_area_actual_time")}), "runway_exits")
    sums = [F.count(F.lit(1)).cast("long").alias("arrivals"), F.count("exit_time").cast("long").alias("measured")]
    parts = {f"{name}_{part}": (part, q) for part in ("occupancy", "taxi")
             for name, q in (("p20", 0.2), ("median", 0.5), ("p80", 0.8))}
    return with_quantiles(rows, ["arrival_runway_actual"], sums, parts).select(
        "arrival_runway_actual", "arrivals", "measured", *parts)
