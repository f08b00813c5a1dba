"""Declared schemas of the seven sources.

Times are wall-clock timestamps without zone; runway, stand and spot names
are text so that '05' and '5' stay distinct.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS, D, B, L = StringType(), TimestampNTZType(), DoubleType(), BooleanType(), LongType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


def _leg_resources(leg: str):
    return [
        (f"{leg}_stand_actual", S), (f"{leg}_stand_user", S), (f"{leg}_stand_airline", S),
        (f"{leg}_spot_actual", S), (f"{leg}_spot_user", S), (f"{leg}_spot_airline", S),
        (f"{leg}_runway_actual", S), (f"{leg}_runway_user", S), (f"{leg}_runway_assigned", S),
        (f"{leg}_runway_airline", S),
    ]


FLIGHT_SUMMARY = _schema(
    ("gufi", S), ("seq", L), ("acid", S), ("carrier", S), ("aircraft_type", S),
    ("departure_aerodrome_icao_name", S), ("arrival_aerodrome_icao_name", S),
    ("departure_stand_initial_time", TS),
    *_leg_resources("departure"),
    ("departure_stand_actual_time", TS), ("departure_stand_airline_time", TS),
    ("departure_movement_area_actual_time", TS), ("departure_runway_actual_time", TS),
    ("arrival_runway_actual_time", TS), ("arrival_movement_area_actual_time", TS),
    ("arrival_stand_actual_time", TS), ("arrival_stand_airline_time", TS),
    *_leg_resources("arrival"),
)

RUNWAY_ACTUALS = _schema(
    ("gufi", S), ("departure_aerodrome_iata_name", S), ("arrival_aerodrome_iata_name", S),
    ("departure_runway_actual", S), ("departure_runway_actual_time", TS),
    ("arrival_runway_actual", S), ("arrival_runway_actual_time", TS), ("points_on_runway", B),
)

AIRLINE_MESSAGES = _schema(
    ("gufi", S), ("message_type", S), ("timestamp", TS), ("record_timestamp", TS),
    ("arrival_runway_airline_time", TS), ("arrival_stand_airline_time", TS),
)

SURFACE_POSITIONS = _schema(
    ("gufi", S), ("timestamp", TS), ("system_id", S), ("position_speed", D),
    ("latitude", D), ("longitude", D),
)

SURFACE_SUMMARY = _schema(
    ("gufi", S), ("airport", S), ("isarrival", B), ("isdeparture", B), ("acid", S),
    ("departure_stand_initial_time", TS), ("departure_aerodrome_icao_name", S),
    ("arrival_aerodrome_icao_name", S),
    ("undelayed_arrival_ramp_transit_time", D), ("undelayed_arrival_ama_transit_time", D),
    ("undelayed_arrival_total_transit_time", D),
    ("departure_stand_actual_time", TS), ("departure_runway_actual_time", TS),
    ("arrival_runway_actual_time", TS), ("arrival_movement_area_actual_time", TS),
    ("arrival_stand_actual_time", TS),
    ("arrival_stand_actual", S), ("arrival_runway_actual", S), ("arrival_terminal", S),
    ("departure_stand_actual", S), ("departure_runway_actual", S),
    ("metered_indicator", B), ("gate_conflict_at_landing", B), ("gate_conflict_duration_at_landing", D),
    ("associated_gate_conflict_gufi", S), ("flow_at_in", S), ("aircraft_type", S), ("carrier", S),
)

AIRCRAFT_CLASSES = _schema(("aircraft_type", S), ("category", S))

RUN_LOG = _schema(
    ("run_id", S), ("experiment_name", S), ("run_name", S), ("airport", S), ("status", S),
    ("start_time", TS), ("end_time", TS), ("registered_model", S), ("model_version", L),
    ("metric_key", S), ("metric_value", D),
)

SCHEMAS = {
    "flight_summary": FLIGHT_SUMMARY,
    "runway_actuals": RUNWAY_ACTUALS,
    "airline_messages": AIRLINE_MESSAGES,
    "surface_positions": SURFACE_POSITIONS,
    "surface_summary": SURFACE_SUMMARY,
    "aircraft_classes": AIRCRAFT_CLASSES,
    "run_log": RUN_LOG,
}
