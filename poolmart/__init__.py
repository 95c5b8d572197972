"""poolmart: Spark jobs for liquidity-pool and protocol TVL/APY data.

The package turns landed API responses, pool snapshots and per-pool history
points into a pool dimension, a daily fact table and a versioned (SCD2)
dimension, checks their quality, reports on them and publishes them. Every
function takes and returns Spark DataFrames, so the work runs on the cluster.
"""

__version__ = "0.1.0"
