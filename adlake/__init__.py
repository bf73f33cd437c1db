"""adlake: an ad-analytics lake on Spark.

Impressions and clicks are captured as JSON batches, landed as raw gzip JSON
lines, loaded incrementally into an ORC lake partitioned by arrival month,
attributed (clicks to impressions), aggregated into daily traffic per ad,
served through keyset-paged lookups, and loaded into bucketed warehouse
tables.  Live streams count events per minute into a metric store, from
which clickthrough rate, dashboard rollups and threshold alarms are derived.

Every job is expressed with DataFrame, Spark SQL and Structured Streaming
operations; paths and run days are arguments.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session"]
