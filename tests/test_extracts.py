import os

import pytest


def test_aircraft_lookup_fails_on_conflict(spark):
    from tarmac.operators.extract import aircraft_class_lookup
    # Made-up lookup rows: one type listed with two classes.
    df = spark.createDataFrame([(" A320", "NB\r"), ("A320", "WB"), ("B738", "NB")], "aircraft_type string, category string")
    with pytest.raises(Exception, match="conflicting"):
        aircraft_class_lookup(df).collect()


def test_aircraft_lookup_conflict_fails_any_action(spark):
    from tarmac.operators.extract import aircraft_class_lookup
    # Made-up lookup rows: one type listed with two classes.
    df = spark.createDataFrame([("A320", "NB"), ("A320 ", "WB")], "aircraft_type string, category string")
    with pytest.raises(Exception, match="conflicting"):
        aircraft_class_lookup(df).count()
