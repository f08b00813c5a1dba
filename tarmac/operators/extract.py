"""Extracts: one airport and one time range out of each source.

Each extract is a filter that Catalyst pushes into the Parquet scan plus a
projection; only the point-in-time extracts (estimate at landing, first
scheduled estimate, speed fraction) shuffle, on the flight key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import RunScope
from tarmac.functions.aggregates import first_per_key, last_per_key
from tarmac.functions.columns import seconds_between, ts_lit
from tarmac.functions.skew import balanced_join

FLIGHT_EXTRACT_COLUMNS = [
    "gufi", "seq", "acid", "carrier", "aircraft_type", "departure_stand_initial_time",
    "departure_aerodrome_icao_name", "arrival_aerodrome_icao_name", "isarrival", "isdeparture",
    "arrival_stand_actual", "arrival_stand_actual_time", "arrival_stand_airline_time",
    "arrival_spot_actual", "arrival_movement_area_actual_time", "arrival_runway_actual",
    "arrival_runway_actual_time", "departure_stand_actual", "departure_stand_actual_time",
    "departure_stand_airline_time", "departure_spot_actual", "departure_movement_area_actual_time",
    "departure_runway_actual", "departure_runway_actual_time", "actual_arrival_ramp_taxi_time",
    "actual_arrival_ama_taxi_time",
]

UNDELAYED_COLUMNS = [
    "gufi", "isarrival", "isdeparture", "acid", "departure_stand_initial_time",
    "departure_aerodrome_icao_name", "arrival_aerodrome_icao_name",
    "undelayed_arrival_ramp_transit_time", "undelayed_arrival_ama_transit_time",
    "undelayed_arrival_total_transit_time",
]


def _in_range(c: str, scope: RunScope):
    return F.col(c).between(ts_lit(scope.start), ts_lit(scope.end))


def flight_rows_in_scope(flights: DataFrame, scope: RunScope) -> DataFrame:
    """Departures taking off in range, and arrivals with any of their three
    milestones in range (both ends inclusive)."""
    a = F.lit(scope.airport)
    departs = (F.col("departure_aerodrome_icao_name") == a) & _in_range("departure_runway_actual_time", scope)
    arrives = (F.col("arrival_aerodrome_icao_name") == a) & (
        _in_range("arrival_stand_actual_time", scope)
        | _in_range("arrival_runway_actual_time", scope)
        | _in_range("arrival_movement_area_actual_time", scope))
    return flights.where(departs | arrives)


def leg_flags(airport: str):
    """isarrival / isdeparture: the leg's aerodrome is the airport; null is false."""
    a = F.lit(airport)
    return {
        "isarrival": F.col("arrival_aerodrome_icao_name").eqNullSafe(a),
        "isdeparture": F.col("departure_aerodrome_icao_name").eqNullSafe(a),
    }


def resource_coalesce():
    """One resource per family, first non-null source wins."""
    out = {}
    for leg in ("arrival", "departure"):
        out[f"{leg}_stand_actual"] = F.coalesce(*[F.col(f"{leg}_stand_{s}") for s in ("actual", "user", "airline")])
        out[f"{leg}_spot_actual"] = F.coalesce(*[F.col(f"{leg}_spot_{s}") for s in ("actual", "user", "airline")])
        out[f"{leg}_runway_actual"] = F.coalesce(
            *[F.col(f"{leg}_runway_{s}") for s in ("actual", "user", "assigned", "airline")])
    return out


def segment_durations():
    return {
        "actual_arrival_ramp_taxi_time": seconds_between("arrival_movement_area_actual_time",
                                                         "arrival_stand_actual_time"),
        "actual_arrival_ama_taxi_time": seconds_between("arrival_runway_actual_time",
                                                        "arrival_movement_area_actual_time"),
    }


def flight_summary_extract(flights: DataFrame, scope: RunScope) -> DataFrame:
    """Flight records of the run: leg flags, one resource per family and the
    two arrival segment durations.  Repeats and versions are kept."""
    derived = {**leg_flags(scope.airport), **resource_coalesce(), **segment_durations()}
    return flight_rows_in_scope(flights, scope).withColumns(derived).select(*FLIGHT_EXTRACT_COLUMNS)


def runway_actuals_extract(runways: DataFrame, scope: RunScope) -> DataFrame:
    """Runway detections of the run.  The surveillance flag applies to
    arrivals only; departures need no flag."""
    code = F.lit(scope.airport_code)
    departs = (F.col("departure_aerodrome_iata_name") == code) & _in_range("departure_runway_actual_time", scope)
    arrives = ((F.col("arrival_aerodrome_iata_name") == code) & _in_range("arrival_runway_actual_time", scope)
               & (F.col("points_on_runway") == F.lit(scope.surface_surveillance)))
    return runways.where(departs | arrives).select(
        "gufi", "departure_runway_actual_time", "departure_runway_actual",
        "arrival_runway_actual_time", "arrival_runway_actual")


def _surface_rows(summary: DataFrame, scope: RunScope) -> DataFrame:
    departs = F.col("isdeparture") & _in_range("departure_runway_actual_time", scope)
    arrives = F.col("isarrival") & _in_range("arrival_stand_actual_time", scope)
    return summary.where((F.col("airport") == F.lit(scope.airport)) & (departs | arrives))


def undelayed_times_extract(summary: DataFrame, scope: RunScope) -> DataFrame:
    """The surface system's undelayed arrival times with their match keys."""
    return _surface_rows(summary, scope).select(*UNDELAYED_COLUMNS)


def surface_summary_extract(summary: DataFrame, scope: RunScope) -> DataFrame:
    """Every surface-system column but the airport, for the run's rows."""
    wide = [c for c in summary.columns if c != "airport"]
    ordered = UNDELAYED_COLUMNS + [c for c in wide if c not in UNDELAYED_COLUMNS]
    return _surface_rows(summary, scope).select(*ordered)


def arrivals_landing_in_scope(flights: DataFrame, scope: RunScope) -> DataFrame:
    return flights.where((F.col("arrival_aerodrome_icao_name") == F.lit(scope.airport))
                         & _in_range("arrival_runway_actual_time", scope))


def messages_in_lookback(messages: DataFrame, scope: RunScope) -> DataFrame:
    lo = ts_lit(scope.start - scope.message_lookback)
    return messages.where(F.col("timestamp").between(lo, ts_lit(scope.end)))


def estimate_at_landing(flights: DataFrame, messages: DataFrame, scope: RunScope) -> DataFrame:
    """Backward as-of join: per flight, the latest airline message recorded
    strictly before landing.

    Flight rows are first reduced to distinct (gufi, landing) — repeats
    cannot change the choice — then joined to the flight's bounded message
    history and reduced with a max-struct aggregate (combined map-side).
    """
    landings = arrivals_landing_in_scope(flights, scope).select("gufi", "arrival_runway_actual_time").distinct()
    msgs = messages_in_lookback(messages, scope).select(
        "gufi", "timestamp", "record_timestamp", "arrival_runway_airline_time", "arrival_stand_airline_time")
    pairs = balanced_join(msgs, landings, ["gufi"]).where(
        F.col("record_timestamp") < F.col("arrival_runway_actual_time"))
    best = last_per_key(
        pairs, ["gufi"],
        order=["record_timestamp", "timestamp", "arrival_runway_airline_time", "arrival_stand_airline_time",
               "arrival_runway_actual_time"],
        payload=["arrival_runway_actual_time", "timestamp", "arrival_runway_airline_time",
                 "arrival_stand_airline_time"])
    return best.select(
        "gufi", "arrival_runway_actual_time", "timestamp",
        F.col("arrival_runway_airline_time").alias("arrival_runway_airline_time_at_landing"),
        F.col("arrival_stand_airline_time").alias("arrival_stand_airline_time_at_landing"),
        seconds_between("arrival_runway_airline_time", "arrival_stand_airline_time")
        .alias("airline_taxi_in_prediction_seconds"))


def first_scheduled_estimate(flights: DataFrame, messages: DataFrame, scope: RunScope) -> DataFrame:
    """Per arrival of the airport, the earliest complete airline estimate in
    range; the filter comes before the choice."""
    candidates = messages_in_lookback(messages, scope).where(
        _in_range("arrival_runway_airline_time", scope) & F.col("arrival_stand_airline_time").isNotNull())
    arrivals = arrivals_landing_in_scope(flights, scope).select("gufi")
    # The choice is per flight and the semi-join keeps or drops whole flights,
    # so choosing first lets the top-1 aggregate combine map-side before any
    # shuffle of the messages.
    best = first_per_key(
        candidates, ["gufi"],
        order=["timestamp", "record_timestamp", "arrival_runway_airline_time", "arrival_stand_airline_time",
               "message_type"],
        payload=["message_type", "timestamp", "arrival_runway_airline_time", "arrival_stand_airline_time"])
    best = best.join(arrivals, "gufi", "left_semi")
    return best.select(
        "gufi", "message_type",
        F.col("timestamp").alias("source_timestamp"),
        F.col("arrival_runway_airline_time").alias("airline_on_time"),
        F.col("arrival_stand_airline_time").alias("airline_in_time"),
        seconds_between("arrival_runway_airline_time", "arrival_stand_airline_time")
        .alias("scheduled_taxi_in_prediction_seconds"))


def _speed_pairs(flights: DataFrame, positions: DataFrame, scope: RunScope, **join_opts) -> DataFrame:
    """Pairs of post-landing samples and flight rows.

    Flight rows are pre-counted per (gufi, landing) so that repeated rows
    weigh the pair instead of multiplying it; the join is balanced against
    hot flights (parked aircraft that report all span long).
    """
    lo = ts_lit(scope.start - scope.position_margin)
    hi = ts_lit(scope.end + scope.position_margin)
    landings = (flights.where((F.col("arrival_aerodrome_icao_name") == F.lit(scope.airport))
                              & _in_range("arrival_stand_actual_time", scope))
                .groupBy("gufi", "arrival_runway_actual_time").agg(F.count(F.lit(1)).alias("_copies")))
    samples = positions.where((F.col("timestamp") > lo) & (F.col("timestamp") < hi)).select(
        "gufi", "system_id", "timestamp", "position_speed")
    joined = balanced_join(samples, landings, ["gufi"], **join_opts)
    return joined.where(F.col("timestamp") > F.col("arrival_runway_actual_time"))


def _fraction_aggs(scope: RunScope):
    w = F.col("_copies")
    counted = F.sum(F.when(F.col("position_speed").isNotNull(), w).otherwise(F.lit(0)))
    fast = F.sum(F.when(F.col("position_speed") >= F.lit(scope.speed_threshold_knots), w).otherwise(F.lit(0)))
    return counted, fast


def speed_fraction(flights: DataFrame, positions: DataFrame, scope: RunScope, **join_opts) -> DataFrame:
    """Share of post-landing ASDEX samples at or above the threshold speed."""
    asdex = positions.where(F.col("system_id") == F.lit("ASDEX"))
    pairs = _speed_pairs(flights, asdex, scope, **join_opts)
    counted, fast = _fraction_aggs(scope)
    agg = pairs.groupBy("gufi").agg(counted.alias("n"), fast.alias("k"))
    return agg.select("gufi", F.try_divide(F.col("k").cast("double"), F.col("n").cast("double"))
                      .alias("fraction_speed_gte_threshold"))


def speed_fraction_by_system(flights: DataFrame, positions: DataFrame, scope: RunScope, **join_opts) -> DataFrame:
    """The post-landing speed fraction per surveillance system."""
    pairs = _speed_pairs(flights, positions, scope, **join_opts)
    counted, fast = _fraction_aggs(scope)
    agg = pairs.groupBy("gufi", "system_id").agg(counted.alias("samples"), fast.alias("k"))
    return agg.select("gufi", "system_id", F.col("samples").cast("long").alias("samples"),
                      F.try_divide(F.col("k").cast("double"), F.col("samples").cast("double"))
                      .alias("fraction_speed_gte_threshold"))


def _trim_all(c: str):
    """Trim leading and trailing white space, carriage returns included."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def aircraft_class_lookup(classes: DataFrame) -> DataFrame:
    """Clean type -> class lookup; fails on a type with two classes."""
    cleaned = classes.select(_trim_all("aircraft_type").alias("aircraft_type"),
                             _trim_all("category").alias("category"))
    cleaned = cleaned.where(F.col("aircraft_type").isNotNull() & (F.col("aircraft_type") != ""))
    grouped = cleaned.groupBy("aircraft_type").agg(
        F.count_distinct("category").alias("_n"), F.max("category").alias("category"))
    # The check is a filter, not a projected column, so that it runs whatever
    # the consumer selects (an unused column would be pruned away).
    conflict = F.raise_error(F.concat(F.lit("conflicting aircraft classes for type "), F.col("aircraft_type")))
    checked = grouped.where(F.when(F.col("_n") > 1, conflict.cast("boolean")).otherwise(F.lit(True)))
    return checked.select("aircraft_type", F.col("category").cast("string").alias("category"))
