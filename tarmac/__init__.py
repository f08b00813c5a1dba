"""tarmac: airport surface-operations analytics on Spark.

Turns flight milestone feeds, airline estimate messages and surface
surveillance reports into point-in-time model tables, surface traffic
features, guarded taxi-in models and their evaluation reports, all as
DataFrame plans and ``pyspark.ml`` stages.

Layout:

- ``sources``   declared schemas, typed readers, snapshots, chunked extracts
- ``functions`` column expressions and aggregate builders
- ``operators`` DataFrame -> DataFrame steps (extracts, cleaning, traffic,
                encoders, baselines, learners, metrics, audits)
- ``plans``     the named jobs: each takes ``(spark, data_dir)`` and returns
                a DataFrame
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
