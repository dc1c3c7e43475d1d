"""portico: a Spark-native ETL and reporting engine for gate access logs.

Raw access-log lines (one row per vehicle entry at a car-park gate) move through
three layers:

* bronze   - every raw line kept as a JSON payload with load metadata and a stable id;
* silver   - typed, validated records with error codes, duplicate marks, weekday and
             time band; rows the table cannot store go to a quarantine table;
* gold     - hourly, daily, per-type and per-time-band roll-ups.

Reports, data-quality checks, incremental and streaming loads are built on top.
Every operator is a DataFrame -> DataFrame function made of native Spark
expressions, so Catalyst can prune, push down and fuse the whole chain.
"""

__version__ = "0.1.0"
