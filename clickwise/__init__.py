"""Click prediction and ad bidding as Spark DataFrame and Structured Streaming jobs.

The package turns an impression log into a typed click-feature table, joins features to
probes as of a point in time, trains and evaluates a boosted-tree click model with MLlib,
keeps per-user intent profiles from search queries, decides bids over tables or streams of
requests and measures drift between datasets.

Layout:

- ``sources``: table readers with schema checks, the JSON bid-request decoder and sinks.
- ``functions``: column expressions (flags, intent rules, scores, formatting, statistics).
- ``operators``: DataFrame-to-DataFrame jobs (features, intent, bidding, feature store,
  metrics, model, runs, drift, stored summaries).
- ``plans``: end-to-end jobs that chain operators and write their tables.
- ``streaming``: the same jobs over ``readStream`` with checkpointed state.
"""

from clickwise.workspace import Workspace, session

__all__ = ["Workspace", "session"]
