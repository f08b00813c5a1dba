"""Cleaning steps of the flight table and the model-input filters.

Order matters and is kept by the chains in ``tarmac.plans.datasets``:
runway override, undelayed-time join, one row per flight, stand-time
fallback, leg-flag repair, total taxi time, split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import RunScope
from tarmac.functions.aggregates import first_per_key
from tarmac.functions.columns import floor_seconds_between, seconds_between, seeded_unit_hash, ts_lit

ARRIVAL_MILESTONES = ("arrival_runway_actual_time", "arrival_movement_area_actual_time", "arrival_stand_actual_time")
DEPARTURE_MILESTONES = ("departure_stand_actual_time", "departure_movement_area_actual_time",
                        "departure_runway_actual_time")
RUNWAY_OVERRIDE_COLUMNS = ("departure_runway_actual", "departure_runway_actual_time",
                           "arrival_runway_actual", "arrival_runway_actual_time")
MATCH_KEYS = ("acid", "isarrival", "isdeparture", "departure_stand_initial_time",
              "departure_aerodrome_icao_name", "arrival_aerodrome_icao_name")
UNDELAYED_TIMES = ("undelayed_arrival_ramp_transit_time", "undelayed_arrival_ama_transit_time",
                   "undelayed_arrival_total_transit_time")


def runway_override(flights: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace feed runway names and times with surveillance detections.

    A detection matches a flight row on gufi and both leg flags, where the
    detection's flags mean "that leg's runway was seen".  Every match gives
    a row; a flight row without one stays as it is.  The movement-area time
    is then recomputed in whole seconds, rounded down.
    """
    right = detections.select(
        "gufi",
        F.col("arrival_runway_actual").isNotNull().alias("isarrival"),
        F.col("departure_runway_actual").isNotNull().alias("isdeparture"),
        *[F.col(c).alias(f"_r_{c}") for c in RUNWAY_OVERRIDE_COLUMNS])
    joined = flights.join(right, ["gufi", "isarrival", "isdeparture"], "left")
    replaced = {c: F.coalesce(F.col(f"_r_{c}"), F.col(c)) for c in RUNWAY_OVERRIDE_COLUMNS}
    out = joined.withColumns(replaced).withColumn(
        "actual_arrival_ama_taxi_time",
        floor_seconds_between("arrival_runway_actual_time", "arrival_movement_area_actual_time"))
    return out.select(*flights.columns)


def undelayed_times_join(flights: DataFrame, undelayed: DataFrame) -> DataFrame:
    """Attach the surface system's undelayed times by six match keys, two
    nulls counting as equal.  Adds ``gufi_ffs`` and three times (null when
    unmatched)."""
    right = undelayed.select(
        F.col("gufi").alias("gufi_ffs"),
        *[F.col(k).alias(f"_k_{k}") for k in MATCH_KEYS],
        *UNDELAYED_TIMES)
    cond = None
    for k in MATCH_KEYS:
        term = flights[k].eqNullSafe(right[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = flights.join(right, cond, "left")
    return joined.select(*flights.columns, "gufi_ffs", *UNDELAYED_TIMES)


def dedup_flights(df: DataFrame) -> DataFrame:
    """One row per gufi: lowest seq, then earliest landing, then earliest
    take-off, then smallest gufi_ffs, nulls last; remaining ties broken by
    the other columns, so exact repeats collapse."""
    order = ["seq", "arrival_runway_actual_time", "departure_runway_actual_time"]
    if "gufi_ffs" in df.columns:
        order.append("gufi_ffs")
    return first_per_key(df, ["gufi"], order, payload=df.columns).select(*df.columns)


def stand_time_fallback(df: DataFrame) -> DataFrame:
    """Fill missing actual stand times from the airline's; keep originals.
    Segment times are not recomputed."""
    return df.withColumns({
        "arrival_stand_actual_time_orig": F.col("arrival_stand_actual_time"),
        "departure_stand_actual_time_orig": F.col("departure_stand_actual_time"),
    }).withColumns({
        "arrival_stand_actual_time": F.coalesce("arrival_stand_actual_time", "arrival_stand_airline_time"),
        "departure_stand_actual_time": F.coalesce("departure_stand_actual_time", "departure_stand_airline_time"),
    })


def leg_flag_repair(df: DataFrame) -> DataFrame:
    """Clear a leg flag when that leg has no milestone time at all.
    Adds ``arrival_cleared`` / ``departure_cleared``."""
    arr = F.col("isarrival") & F.coalesce(*ARRIVAL_MILESTONES).isNotNull()
    dep = F.col("isdeparture") & F.coalesce(*DEPARTURE_MILESTONES).isNotNull()
    return df.withColumns({
        "arrival_cleared": F.col("isarrival") & ~arr,
        "departure_cleared": F.col("isdeparture") & ~dep,
    }).withColumns({"isarrival": arr, "isdeparture": dep})


def total_taxi_time(df: DataFrame) -> DataFrame:
    """Seconds from landing to the stand (after fallback)."""
    return df.withColumn("actual_arrival_total_taxi_time",
                         seconds_between("arrival_runway_actual_time", "arrival_stand_actual_time"))


def random_group(key: str, test_size: float, seed: int) -> Column:
    return F.when(seeded_unit_hash(f"{seed}:", key) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))


def split_random(df: DataFrame, test_size: float = 0.2, seed: int = 1234, key: str = "gufi") -> DataFrame:
    """Each flight is test with probability ``test_size``, by a seeded hash
    of its key: independent of row order and partitioning."""
    return df.withColumn("group", random_group(key, test_size, seed))


def split_by_time(df: DataFrame, cutoff: datetime, time_col: str = "arrival_runway_actual_time") -> DataFrame:
    """Landing at or after the cutoff is test; a null landing is train."""
    return df.withColumn("group", F.when(F.col(time_col) >= ts_lit(cutoff), F.lit("test")).otherwise(F.lit("train")))


def add_split(df: DataFrame, scope: RunScope) -> DataFrame:
    """Time split when the scope's cutoff is a timestamp, else the seeded
    random split."""
    if isinstance(scope.cutoff, datetime):
        return split_by_time(df, scope.cutoff)
    return split_random(df, scope.test_size, scope.seed)


# Model-input filters, each a predicate so that the funnel can count them
# in one pass.
def is_arrival() -> Column:
    return F.col("isarrival")


def has_arrival_times() -> Column:
    return F.col(ARRIVAL_MILESTONES[0]).isNotNull() & F.col(ARRIVAL_MILESTONES[1]).isNotNull() & \
        F.col(ARRIVAL_MILESTONES[2]).isNotNull()


def has_stand_and_runway() -> Column:
    return F.col("arrival_stand_actual").isNotNull() & F.col("arrival_runway_actual").isNotNull()


def valid_ramp_time() -> Column:
    return F.col("actual_arrival_ramp_taxi_time") > F.lit(0)


def valid_ama_time() -> Column:
    return (F.col("actual_arrival_ama_taxi_time") > F.lit(0)) & (F.col("actual_arrival_ama_taxi_time") < F.lit(3600))


def valid_total_time() -> Column:
    return (F.col("actual_arrival_total_taxi_time") > F.lit(0)) & \
        (F.col("actual_arrival_total_taxi_time") < F.lit(3600))


def attach_speed_fraction(df: DataFrame, fractions: DataFrame) -> DataFrame:
    """Keep rows that have a non-null speed fraction, adding it."""
    frac = fractions.where(F.col("fraction_speed_gte_threshold").isNotNull()).select(
        "gufi", "fraction_speed_gte_threshold")
    return df.join(frac, "gufi", "inner")


def unimpeded_label(df: DataFrame, threshold: float = 1.0) -> DataFrame:
    return df.withColumn("unimpeded_AMA", F.col("fraction_speed_gte_threshold") >= F.lit(threshold))
