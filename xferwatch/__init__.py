"""Transfer-log analytics on Spark.

Rolls outbound file transfers up per time bucket (duration percentiles and volume
by protocol and API), trains a k-means model of normal transfers and scores new
transfers against it, in batch, incrementally from a cursor, or as a stream.

Layout:

- ``functions``: column expressions (time buckets and labels, exact and
  approximate percentiles, distances).
- ``sources``: the transfer log, the stored model, the scan cursor, document
  sinks and keyed upserts into partitioned tables.
- ``operators``: rollups, features, scoring, clustering, model checks, splits.
- ``plans``: end-to-end jobs and the named reports built from them.
- ``streaming``: the same rollups and scoring as Structured Streaming queries.
"""

__version__ = "0.1.0"
