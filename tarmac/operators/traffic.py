"""Surface traffic features at the instant of landing.

Both features are sweeps over time, never pairwise joins:

- ``surface_counts``: how many other flights are in each of four surface
  segments when a flight lands.  Interval starts (+1) and ends (-1) and the
  landing probes are unioned; a running sum inside each hour bucket plus
  the bucket's opening count (a cumulative sum over a one-row-per-hour
  table) gives the number of open intervals at every probe.  Work is
  O(n log n) per bucket and buckets spread over tasks.
- ``gate_occupied``: whether the last event at the flight's stand before it
  landed was another aircraft moving in.  The three latest stand events are
  carried from hour to hour to each probe; a flight owns at most two events,
  so one of three is always someone else's.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import hour_start, ts_lit
from tarmac.functions.skew import broadcast_if_small

SEGMENTS = (
    # (name, leg flag, start column, end column)
    ("arr_runway_AMA", "isarrival", "arrival_runway_actual_time", "arrival_movement_area_actual_time"),
    ("AMA_gate", "isarrival", "arrival_movement_area_actual_time", "arrival_stand_actual_time"),
    ("dep_stand_AMA", "isdeparture", "departure_stand_actual_time", "departure_movement_area_actual_time"),
    ("dep_AMA_runway", "isdeparture", "departure_movement_area_actual_time", "departure_runway_actual_time"),
)
SEGMENT_NAMES = tuple(s[0] for s in SEGMENTS)


def _valid(flag: str, start: str, end: str):
    return F.col(flag) & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))


def surface_intervals(base: DataFrame) -> DataFrame:
    """(gufi, kind, start, end) for each valid segment of each row: the leg
    flag is set, both ends are known and end > start.  One scan."""
    packed = F.array(*[
        F.when(_valid(flag, s, e), F.struct(F.lit(name).alias("kind"), F.col(s).alias("start"),
                                            F.col(e).alias("end")))
        for name, flag, s, e in SEGMENTS])
    return (base.select("gufi", F.explode(packed).alias("iv"))
            .where(F.col("iv").isNotNull()).select("gufi", "iv.kind", "iv.start", "iv.end"))


def open_interval_counts(intervals: DataFrame, probes: DataFrame, kinds=SEGMENT_NAMES,
                         bucket: str = "hour") -> DataFrame:
    """For each probe row (any columns plus ``t``), the number of intervals
    of each kind with start <= t < end, as columns named after the kinds.

    Starts and ends at the probe's own instant are applied before the probe,
    so an interval starting at t counts and one ending at t does not.
    """
    probe_cols = [c for c in probes.columns if c != "t"]
    zero = F.lit(0).cast("long")
    events = intervals.select(F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).cast("long").alias("delta"), F.col("kind")),
        F.struct(F.col("end").alias("t"), F.lit(-1).cast("long").alias("delta"), F.col("kind")))).alias("e"))
    events = events.select(
        F.col("e.t").alias("t"), F.lit(0).alias("_ord"),
        *[F.when(F.col("e.kind") == F.lit(k), F.col("e.delta")).otherwise(zero).alias(f"_d{i}")
          for i, k in enumerate(kinds)],
        F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType).alias("_probe"))
    marks = probes.select("t", F.lit(1).alias("_ord"), *[zero.alias(f"_d{i}") for i in range(len(kinds))],
                          F.struct(*probe_cols).alias("_probe"))
    stream = events.unionByName(marks).withColumn("_bucket", F.date_trunc(bucket, "t"))

    within = Window.partitionBy("_bucket").orderBy("t", "_ord").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    running = stream.select("_bucket", "_probe", *[F.sum(f"_d{i}").over(within).alias(f"_r{i}")
                                                   for i in range(len(kinds))]).where(F.col("_probe").isNotNull())

    # Opening count of every bucket: one row per bucket (hours of the range),
    # cumulated in time order.
    per_bucket = stream.groupBy("_bucket").agg(*[F.sum(f"_d{i}").alias(f"_b{i}") for i in range(len(kinds))])
    before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", *[F.coalesce(F.sum(f"_b{i}").over(before), zero).alias(f"_c{i}")
                                           for i in range(len(kinds))])
    carry = broadcast_if_small(carry) or carry
    out = running.join(carry, "_bucket")
    return out.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
                      *[(F.col(f"_c{i}") + F.col(f"_r{i}")).cast("long").alias(k) for i, k in enumerate(kinds)])


COUNT_COLUMNS = {
    "arr_runway_AMA": "arr_runway_AMA_count",
    "AMA_gate": "AMA_gate_count",
    "dep_stand_AMA": "dep_stand_AMA_count",
    "dep_AMA_runway": "dep_AMA_runway_count",
}


def surface_counts(base: DataFrame) -> DataFrame:
    """At each landing (rows with isarrival and a landing time), the number
    of other flights in each surface segment, and their sum."""
    t = F.col("arrival_runway_actual_time")
    own = {name: (_valid(flag, s, e) & (F.col(s) <= t) & (t < F.col(e))).cast("long")
           for name, flag, s, e in SEGMENTS}
    probes = base.where(F.col("isarrival") & t.isNotNull()).select(
        "gufi", t.alias("t"), *[own[n].alias(f"_own_{n}") for n in SEGMENT_NAMES])
    counts = open_interval_counts(surface_intervals(base), probes)
    cols = [(F.col(n) - F.col(f"_own_{n}")).alias(COUNT_COLUMNS[n]) for n in SEGMENT_NAMES]
    out = counts.select("gufi", *cols)
    total = sum((F.col(COUNT_COLUMNS[n]) for n in SEGMENT_NAMES), F.lit(0).cast("long"))
    return out.withColumn("total_flights_on_surface", total.cast("long")).select(
        "gufi", "arr_runway_AMA_count", "AMA_gate_count", "dep_stand_AMA_count", "dep_AMA_runway_count",
        "total_flights_on_surface")


def surface_occupancy(base: DataFrame, start: datetime, end: datetime,
                      step: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Open intervals of every kind at each instant start + k * step <= end
    (all flights counted), zeros included."""
    spark = base.sparkSession
    minutes = int(step.total_seconds() // 60)
    grid = spark.range(1).select(F.explode(F.sequence(ts_lit(start), ts_lit(end),
                                                      F.expr(f"INTERVAL {minutes} MINUTES"))).alias("t"))
    grid = grid.select("t", F.col("t").alias("probe_t"))
    counts = open_interval_counts(surface_intervals(base), grid)
    total = sum((F.col(n) for n in SEGMENT_NAMES), F.lit(0).cast("long"))
    return counts.select(F.col("probe_t").alias("t"), *SEGMENT_NAMES, total.cast("long").alias("total"))


def gate_occupied(base: DataFrame) -> DataFrame:
    """True when, among other flights' events at the flight's stand strictly
    before it lands, the latest is an 'in'; false for an 'out' or none (an
    'in' and an 'out' at the same latest instant give false).  Null when the
    flight's stand or landing time is null.  One row per arrival."""
    ins = base.where(F.col("isarrival")).select(
        "gufi", F.col("arrival_stand_actual").alias("stand"), F.col("arrival_stand_actual_time").alias("t"),
        F.lit(1).alias("_ord"))
    outs = base.where(F.col("isdeparture")).select(
        "gufi", F.col("departure_stand_actual").alias("stand"), F.col("departure_stand_actual_time").alias("t"),
        F.lit(2).alias("_ord"))
    events = ins.unionByName(outs).where(F.col("stand").isNotNull() & F.col("t").isNotNull())

    # A stand's history is cut into hours.  Each hour gets the stand's three
    # latest events before it, so no task needs the whole history.
    events = events.withColumn("_hour", hour_start("t"))
    me = F.struct("t", "_ord", "gufi")
    kind = "array<struct<t: timestamp_ntz, _ord: int, gufi: string>>"
    latest = lambda found: F.slice(F.sort_array(found, asc=False), 1, 3)
    within = Window.partitionBy("stand", "_hour").orderBy(F.desc("t"), F.desc("_ord"), F.desc("gufi"))
    ends = events.withColumn("_back", F.row_number().over(within)).where("_back <= 3")
    ends = ends.groupBy("stand", "_hour").agg(F.collect_list(me).alias("_own"))
    hours = Window.partitionBy("stand").orderBy("_hour")
    lagged = [F.coalesce(F.lag("_own", n).over(hours), F.array().cast(kind)) for n in (1, 2)]
    ends = ends.withColumn("_upto", latest(F.concat("_own", *lagged))).drop("_own")

    arrivals = base.where(F.col("isarrival"))
    probes = arrivals.where(F.col("arrival_stand_actual").isNotNull() & F.col("arrival_runway_actual_time").isNotNull()
                            ).select("gufi", F.col("arrival_stand_actual").alias("stand"),
                                     F.col("arrival_runway_actual_time").alias("t"), F.lit(0).alias("_ord"))
    probes = probes.withColumn("_hour", hour_start("t"))
    asked = probes.select("stand", "_hour").distinct().withColumn("_upto", F.lit(None).cast(kind))
    known = ends.unionByName(asked).groupBy("stand", "_hour").agg(F.max("_upto").alias("_upto"))
    before = F.last("_upto", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    known = known.select("stand", "_hour", before.alias("_before"))

    stream = events.unionByName(probes)
    recent = Window.partitionBy("stand", "_hour").orderBy("t", "_ord", "gufi")
    event = F.when(F.col("_ord") > 0, me)
    stream = stream.withColumn("_place", F.sum(F.when(F.col("_ord") > 0, 1).otherwise(0)).over(recent.rowsBetween(Window.unboundedPreceding, 0)))
    # Events and probes are numbered by the events so far: a probe sees its own number and the two before.
    near = F.collect_list(event).over(Window.partitionBy("stand", "_hour").orderBy("_place").rangeBetween(-2, 0))
    seen = stream.withColumn("_near", near).where(F.col("_ord") == 0).join(known, ["stand", "_hour"], "left")
    last = F.sort_array(F.concat("_near", F.coalesce("_before", F.array().cast(kind))), asc=False)
    other = F.filter(last, lambda e: e["gufi"] != F.col("gufi"))
    pick = F.coalesce(F.try_element_at(other, F.lit(1))["_ord"] == 1, F.lit(False))
    flags = seen.select("gufi", pick.alias("gate_occupied_at_landing_proxy"))
    return arrivals.select("gufi").join(flags, "gufi", "left")
