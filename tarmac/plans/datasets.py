"""Flight-table chains and model-input jobs.

``clean_rows`` is the clean flight table: runway override, undelayed-time
join, one row per flight, stand-time fallback, leg-flag repair, total taxi
time and split.  The three model inputs filter it (unimpeded ramp,
unimpeded movement area) or extend the impeded base rows with traffic
features and airline estimates (impeded).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_SCOPE, SURFACE_COUNT_COLUMNS, RunScope
from tarmac.functions.columns import hour_start
from tarmac.operators import clean as cl
from tarmac.operators import extract as ex
from tarmac.operators import traffic as tr
from tarmac.session import materialize
from tarmac.sources.readers import read_source

log = logging.getLogger("tarmac.datasets")

VALIDATION_CUTOFF = datetime(2026, 3, 22)


# ---------------------------------------------------------------- chains
def extract_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    return ex.flight_summary_extract(read_source(spark, data_dir, "flight_summary"), scope)


def override_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    runways = ex.runway_actuals_extract(read_source(spark, data_dir, "runway_actuals"), scope)
    return cl.runway_override(extract_rows(spark, data_dir, scope), runways)


def joined_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    undelayed = ex.undelayed_times_extract(read_source(spark, data_dir, "surface_summary"), scope)
    return cl.undelayed_times_join(override_rows(spark, data_dir, scope), undelayed)


def repaired_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    """One row per flight after fallback and leg-flag repair (with the
    surface system's undelayed times)."""
    deduped = cl.dedup_flights(joined_rows(spark, data_dir, scope))
    return cl.leg_flag_repair(cl.stand_time_fallback(deduped))


def clean_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    return cl.add_split(cl.total_taxi_time(repaired_rows(spark, data_dir, scope)), scope)


def impeded_base_rows(spark: SparkSession, data_dir: str, scope: RunScope, stored: bool = True) -> DataFrame:
    """Runway override, one row per flight, fallback and repair — without the
    surface-system join.  Departures are still present.

    The traffic sweeps, the gate proxy and the model input all read these
    rows; they are written once to the shared folder (one row per flight)
    instead of being recomputed from the feed by each consumer."""
    deduped = cl.dedup_flights(override_rows(spark, data_dir, scope))
    base = cl.leg_flag_repair(cl.stand_time_fallback(deduped))
    return materialize(base, "impeded_base_rows") if stored else base


CLEAN_COLUMNS = [
    "gufi", "seq", "acid", "carrier", "aircraft_type", "isarrival", "isdeparture", "arrival_stand_actual",
    "arrival_runway_actual", "arrival_runway_actual_time", "arrival_movement_area_actual_time",
    "arrival_stand_actual_time", "arrival_stand_actual_time_orig", "departure_stand_actual",
    "departure_runway_actual", "departure_stand_actual_time", "departure_stand_actual_time_orig",
    "departure_movement_area_actual_time", "departure_runway_actual_time", "actual_arrival_ramp_taxi_time",
    "actual_arrival_ama_taxi_time", "actual_arrival_total_taxi_time", "gufi_ffs",
    "undelayed_arrival_ramp_transit_time", "undelayed_arrival_ama_transit_time",
    "undelayed_arrival_total_transit_time", "group",
]


def log_split_counts(df: DataFrame, name: str) -> DataFrame:
    counts = {r["group"]: r["rows"] for r in split_counts_of(df).collect()}
    log.info("%s: train=%s test=%s", name, counts.get("train", 0), counts.get("test", 0))
    return df


def split_counts_of(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ---------------------------------------------------------------- jobs
def runway_override(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Feed runways replaced by surveillance detections."""
    return override_rows(spark, data_dir, scope).select(
        "gufi", "seq", "isarrival", "isdeparture", "arrival_runway_actual", "arrival_runway_actual_time",
        "departure_runway_actual", "departure_runway_actual_time", "actual_arrival_ama_taxi_time",
        "actual_arrival_ramp_taxi_time")


def undelayed_times_join(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Flights with the surface system's undelayed times, null-safe keys."""
    return joined_rows(spark, data_dir, scope).select("gufi", "seq", "gufi_ffs", *cl.UNDELAYED_TIMES)


def dedup_flights(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """First version of each flight."""
    return cl.dedup_flights(joined_rows(spark, data_dir, scope)).select(
        "gufi", "seq", "arrival_runway_actual", "arrival_runway_actual_time", "departure_runway_actual",
        "departure_runway_actual_time", "gufi_ffs", "undelayed_arrival_ramp_transit_time")


def stand_time_fallback(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Actual stand times filled from the airline's."""
    deduped = cl.dedup_flights(joined_rows(spark, data_dir, scope))
    return cl.stand_time_fallback(deduped).select(
        "gufi", "arrival_stand_actual_time", "arrival_stand_actual_time_orig", "departure_stand_actual_time",
        "departure_stand_actual_time_orig", "actual_arrival_ramp_taxi_time")


def leg_flag_repair(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Leg flags cleared where the leg has no milestone."""
    return repaired_rows(spark, data_dir, scope).select(
        "gufi", "isarrival", "isdeparture", "arrival_cleared", "departure_cleared")


def split_random(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Seeded hash split of the run's flights."""
    keys = extract_rows(spark, data_dir, scope).select("gufi").distinct()
    return cl.split_random(keys, scope.test_size, scope.seed)


def split_by_time(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                  cutoff: object = VALIDATION_CUTOFF) -> DataFrame:
    """Flights landing at or after the cutoff are test; a cutoff that is not
    a timestamp falls back to the seeded split."""
    rows = repaired_rows(spark, data_dir, scope)
    if isinstance(cutoff, datetime):
        return cl.split_by_time(rows, cutoff).select("gufi", "group")
    return cl.split_random(rows, scope.test_size, scope.seed).select("gufi", "group")


def clean_flights(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                  write: bool = True) -> DataFrame:
    """The clean flight table, one row per flight of the run; written to
    the shared folder with all columns of the chain."""
    df = clean_rows(spark, data_dir, scope)
    return (materialize(df, "clean_flights") if write else df).select(*CLEAN_COLUMNS)


def unimpeded_ramp_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    rows = clean_rows(spark, data_dir, scope)
    return rows.where(cl.is_arrival() & cl.has_arrival_times() & cl.has_stand_and_runway() & cl.valid_ramp_time())


def unimpeded_ramp_dataset(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                           write: bool = True) -> DataFrame:
    """Clean arrivals with stand, runway, all milestones and a positive ramp
    time; the split comes before the filters."""
    df = unimpeded_ramp_rows(spark, data_dir, scope).select(
        "gufi", "arrival_stand_actual", "arrival_runway_actual", "carrier", "actual_arrival_ramp_taxi_time",
        "undelayed_arrival_ramp_transit_time", "group")
    if not write:
        return df
    return log_split_counts(materialize(df, "unimpeded_ramp_dataset"), "unimpeded_ramp_dataset")


def total_taxi_dataset(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                       write: bool = True) -> DataFrame:
    """Clean arrivals with stand, runway, all milestones and a total taxi-in
    time between zero and an hour; its two parts are not judged."""
    rows = clean_rows(spark, data_dir, scope)
    keep = cl.is_arrival() & cl.has_arrival_times() & cl.has_stand_and_runway() & cl.valid_total_time()
    df = rows.where(keep).select(
        "gufi", "arrival_stand_actual", "arrival_runway_actual", "carrier", "actual_arrival_total_taxi_time",
        "undelayed_arrival_total_transit_time", "group")
    if not write:
        return df
    return log_split_counts(materialize(df, "total_taxi_dataset"), "total_taxi_dataset")


def valid_ama_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    rows = clean_rows(spark, data_dir, scope)
    return rows.where(cl.is_arrival() & cl.has_arrival_times() & cl.has_stand_and_runway() & cl.valid_ama_time())


def speed_fractions(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    return ex.speed_fraction(read_source(spark, data_dir, "flight_summary"),
                             read_source(spark, data_dir, "surface_positions"), scope)


def unimpeded_ama_rows(spark: SparkSession, data_dir: str, scope: RunScope) -> DataFrame:
    labelled = cl.attach_speed_fraction(valid_ama_rows(spark, data_dir, scope),
                                        speed_fractions(spark, data_dir, scope))
    return cl.unimpeded_label(labelled, scope.unimpeded_fraction)


def unimpeded_ama_dataset(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                          write: bool = True) -> DataFrame:
    """Clean arrivals with a valid movement-area time, their speed fraction
    and the unimpeded label."""
    df = unimpeded_ama_rows(spark, data_dir, scope).select(
        "gufi", "arrival_stand_actual", "arrival_runway_actual", "carrier", "actual_arrival_ama_taxi_time",
        "fraction_speed_gte_threshold", "unimpeded_AMA", "undelayed_arrival_ama_transit_time", "group")
    if not write:
        return df
    return log_split_counts(materialize(df, "unimpeded_ama_dataset"), "unimpeded_ama_dataset")


def unimpeded_label(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Unimpeded-in-the-movement-area label of valid arrivals."""
    return unimpeded_ama_rows(spark, data_dir, scope).select(
        "gufi", "fraction_speed_gte_threshold", "unimpeded_AMA")


def retention_funnel(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Rows kept by each step of the unimpeded movement-area chain, counted
    in one aggregation over the clean table."""
    rows = clean_rows(spark, data_dir, scope)
    frac = speed_fractions(spark, data_dir, scope).where(F.col("fraction_speed_gte_threshold").isNotNull())
    rows = rows.join(frac.select("gufi", "fraction_speed_gte_threshold"), "gufi", "left")
    steps = [
        ("only_arrivals", cl.is_arrival()),
        ("require_times", cl.has_arrival_times()),
        ("require_stand_runway", cl.has_stand_and_runway()),
        ("valid_ama_time", cl.valid_ama_time()),
        ("attach_speed_fraction", F.col("fraction_speed_gte_threshold").isNotNull()),
        ("unimpeded", F.col("fraction_speed_gte_threshold") >= F.lit(scope.unimpeded_fraction)),
    ]
    cumulative, aggs = F.lit(True), [F.count(F.lit(1)).alias("n0")]
    for i, (_, pred) in enumerate(steps, start=1):
        cumulative = cumulative & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cumulative).alias(f"n{i}"))
    totals = rows.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.lit(i).alias("step_order"),
                 F.col(f"n{i - 1}").cast("long").alias("rows_in"), F.col(f"n{i}").cast("long").alias("rows_out"))
        for i, (name, _) in enumerate(steps, start=1)]))
    out = totals.select(stack.alias("s")).select("s.*")
    return out.withColumn("share", F.try_divide(F.col("rows_out").cast("double"), F.col("rows_in").cast("double")))


def split_counts(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Train and test rows of the unimpeded ramp model input."""
    return split_counts_of(unimpeded_ramp_dataset(spark, data_dir, scope, write=False))


def landing_estimates(spark: SparkSession, data_dir: str, scope: RunScope) -> tuple[DataFrame, DataFrame]:
    flights = read_source(spark, data_dir, "flight_summary")
    messages = read_source(spark, data_dir, "airline_messages")
    return ex.estimate_at_landing(flights, messages, scope), ex.first_scheduled_estimate(flights, messages, scope)


def with_estimates(rows: DataFrame, at_landing: DataFrame, scheduled: DataFrame) -> DataFrame:
    est = at_landing.select("gufi", "arrival_runway_airline_time_at_landing",
                            "arrival_stand_airline_time_at_landing", "airline_taxi_in_prediction_seconds")
    return rows.join(est, "gufi", "left").join(scheduled, "gufi", "left")


ESTIMATE_COLUMNS = ["arrival_runway_airline_time_at_landing", "arrival_stand_airline_time_at_landing",
                    "airline_taxi_in_prediction_seconds", "message_type", "source_timestamp", "airline_on_time",
                    "airline_in_time", "scheduled_taxi_in_prediction_seconds"]


def attach_estimates(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Airline estimate at landing and scheduled estimate of each arrival."""
    arrivals = repaired_rows(spark, data_dir, scope).where(F.col("isarrival")).select("gufi")
    at_landing, scheduled = landing_estimates(spark, data_dir, scope)
    return with_estimates(arrivals, at_landing, scheduled).select("gufi", *ESTIMATE_COLUMNS)


def surface_counts(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Other flights in each surface segment at each landing."""
    return tr.surface_counts(impeded_base_rows(spark, data_dir, scope))


def gate_occupied(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Gate-occupied proxy at each landing."""
    return tr.gate_occupied(impeded_base_rows(spark, data_dir, scope))


def surface_occupancy_by_quarter_hour(spark: SparkSession, data_dir: str,
                                      scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Flights in each surface segment at every quarter hour of the range."""
    return tr.surface_occupancy(impeded_base_rows(spark, data_dir, scope), scope.start, scope.end)


IMPEDED_COLUMNS = [
    "gufi", "carrier", "aircraft_type", "arrival_stand_actual", "arrival_runway_actual",
    *SURFACE_COUNT_COLUMNS, "gate_occupied_at_landing_proxy", "airline_taxi_in_prediction_seconds",
    "scheduled_taxi_in_prediction_seconds", "actual_arrival_ama_taxi_time", "actual_arrival_ramp_taxi_time",
    "actual_arrival_total_taxi_time", "group",
]

# Columns that must be non-null in the impeded model input, per target.
IMPEDED_REQUIRED = {
    "actual_arrival_ama_taxi_time": ("carrier", "aircraft_type", *SURFACE_COUNT_COLUMNS,
                                     "gate_occupied_at_landing_proxy"),
    "actual_arrival_ramp_taxi_time": ("carrier", "aircraft_type", "AMA_gate_count", "total_flights_on_surface",
                                      "gate_occupied_at_landing_proxy"),
}


def impeded_rows(spark: SparkSession, data_dir: str, scope: RunScope,
                 target: str = "actual_arrival_ama_taxi_time") -> DataFrame:
    base = impeded_base_rows(spark, data_dir, scope)
    counts = tr.surface_counts(base)
    gate = tr.gate_occupied(base)
    at_landing, scheduled = landing_estimates(spark, data_dir, scope)
    rows = base.where(F.col("isarrival")).join(counts, "gufi", "left").join(gate, "gufi", "left")
    rows = with_estimates(rows, at_landing, scheduled)
    rows = cl.add_split(cl.total_taxi_time(rows), scope)
    required = (*IMPEDED_REQUIRED[target], target, "group")
    keep = (cl.has_stand_and_runway() & (F.col("actual_arrival_ama_taxi_time") > 0)
            & (F.col("actual_arrival_ramp_taxi_time") > 0))
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return rows.where(keep)


def impeded_dataset(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                    target: str = "actual_arrival_ama_taxi_time", write: bool = True) -> DataFrame:
    """Arrivals with surface traffic counts, gate occupancy, airline
    estimates and complete features."""
    df = impeded_rows(spark, data_dir, scope, target).select(*IMPEDED_COLUMNS)
    if not write:
        return df
    return log_split_counts(materialize(df, "impeded_dataset"), "impeded_dataset")


def impeded_ramp_dataset(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE,
                         write: bool = True) -> DataFrame:
    """The impeded model input built for the ramp target."""
    return impeded_dataset(spark, data_dir, scope, "actual_arrival_ramp_taxi_time", write)


def airport_hourly_movements(spark: SparkSession, data_dir: str, scope: RunScope = DEFAULT_SCOPE) -> DataFrame:
    """Landings and take-offs per hour after leg-flag repair."""
    rows = repaired_rows(spark, data_dir, scope)
    moves = rows.select(F.explode(F.array(
        F.when(F.col("isarrival") & F.col("arrival_runway_actual_time").isNotNull(),
               F.struct(hour_start("arrival_runway_actual_time").alias("hour"),
                        F.lit(1).alias("a"), F.lit(0).alias("d"))),
        F.when(F.col("isdeparture") & F.col("departure_runway_actual_time").isNotNull(),
               F.struct(hour_start("departure_runway_actual_time").alias("hour"),
                        F.lit(0).alias("a"), F.lit(1).alias("d"))))).alias("m")).where(F.col("m").isNotNull())
    out = moves.groupBy(F.col("m.hour").alias("hour")).agg(F.sum("m.a").cast("long").alias("arrivals"),
                                                          F.sum("m.d").cast("long").alias("departures"))
    return out.withColumn("movements", F.col("arrivals") + F.col("departures"))
