"""stratus: a Spark-native lakehouse for weather observations.

Raw current-conditions replies land as JSON lines in a bronze area partitioned
by ingest day. They are validated, flattened, converted and deduplicated into a
typed silver table, and rolled up into a gold star schema (daily per-city
averages with date and city dimensions). Every step is a DataFrame-to-DataFrame
function built from Spark's own operators, so the same code serves one city on
a laptop or thousands of cities on a cluster.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
