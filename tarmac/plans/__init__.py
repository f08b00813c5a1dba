"""Named jobs.  Each job takes ``(spark, data_dir)`` — the folder holding
the source tables — plus optional parameters, and returns a DataFrame.

- ``extracts``  one airport and time range out of each source
- ``datasets``  the clean flight table, traffic features and model inputs
- ``modeling``  baselines, guard, encoders, training, scoring, runs
- ``reports``   analytic reports over clean flights and model inputs
- ``storage``   snapshots, chunked extraction with resume, source validation
- ``sql/``      SQL statements stating what deterministic jobs return
"""
