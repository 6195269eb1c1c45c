"""keyflow: keyed sensor, payment, activity and word-count jobs on Spark.

The library turns raw lines and Kafka records into typed tables, computes
word counts, per-key running aggregates, routing and stateful alerts, and
delivers results to files, Kafka payloads and JDBC tables.  Every job is a
function from DataFrame to DataFrame, so the same code serves batch tables
and Structured Streaming input.
"""

__version__ = "0.1.0"
