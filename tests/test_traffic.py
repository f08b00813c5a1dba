"""The gate proxy at one busy stand against a plain search, with ties, quiet hours and nulls."""

import random
from datetime import datetime, timedelta

from tarmac.operators.traffic import gate_occupied

SCHEMA = ("gufi string, isarrival boolean, isdeparture boolean, arrival_stand_actual string, arrival_runway_actual_time timestamp_ntz, "
          "arrival_stand_actual_time timestamp_ntz, departure_stand_actual string, departure_stand_actual_time timestamp_ntz")


def test_gate_proxy_equals_plain_search(spark):
    rng = random.Random(6)
    start = datetime(2026, 3, 2)
    # Made-up flights: few distinct minutes, so that events tie, and gaps of many hours.
    when = lambda: rng.choice([None, *(start + timedelta(minutes=m) for m in (rng.randrange(40), rng.randrange(3000)))])
    stand = lambda: rng.choice(["A1"] * 9 + ["A2", None])
    flights = [(f"f{n}", rng.random() < 0.8, rng.random() < 0.5, stand(), when(), when(), stand(), when()) for n in range(600)]
    found = {row[0]: row[1] for row in gate_occupied(spark.createDataFrame(flights, SCHEMA).repartition(5)).collect()}
    events = [(s, t, 1, g) for g, arrives, _, s, _, t, _, _ in flights if arrives and s and t]
    events += [(s, t, 2, g) for g, _, departs, _, _, _, s, t in flights if departs and s and t]
    assert set(found) == {flight[0] for flight in flights if flight[1]}
    for gufi, arrives, _, own, landing, *_ in flights:
        if arrives:
            before = [(t, kind) for s, t, kind, g in events if landing and s == own and t < landing and g != gufi]
            assert found[gufi] == (None if own is None or landing is None else bool(before) and max(before)[1] == 1)
