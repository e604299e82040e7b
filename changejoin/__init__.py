"""changejoin: enrich keyed event logs from keyed changelogs, on Spark.

A changelog of upserts and deletes (a NULL value deletes its key) is reduced
to a lookup table, events are joined to it by any key expression, inner or
left, against the current table or the version in force when each event was
sent, and the results are rendered and delivered to sinks, as batch jobs or
restartable Structured Streaming queries.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
