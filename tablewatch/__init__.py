"""tablewatch: load, model and monitor warehouse tables with Spark DataFrames.

Subpackages:

* ``functions``  -- column expressions shared by the operators (dates, ids, JSON, statistics).
* ``sources``    -- readers and writers: Parquet, CSV, JDBC, dataset file manifests.
* ``operators``  -- generic table operators, DataFrame in and DataFrame out: column mapping,
  upserts and type-2 history, data checks, profiling, anomaly scoring, freshness, schema
  history, lineage traversal and incident transitions.
* ``plans``      -- the jobs of a daily warehouse load and its monitoring, composed from the
  operators; each job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the freshness and volume monitors.
"""

__version__ = "0.1.0"
