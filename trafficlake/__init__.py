"""trafficlake: Spark jobs for web-proxy access logs.

Raw access-log lines are parsed into typed request records, loaded
incrementally per proxy into a dictionary-encoded fact table, and summarised
into user-hour and site traffic rollups.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Subpackages:

* ``functions`` - column expressions (site keys, time buckets, quoting).
* ``operators`` - DataFrame -> DataFrame steps (parsing, dictionaries,
  rollups, reports).
* ``sources``   - readers and writers (log files, the Parquet store, JDBC).
* ``plans``     - whole jobs over a folder of tables (loads and reports).
* ``streaming`` - Structured Streaming variants of the loads.
"""

__version__ = "0.1.0"
