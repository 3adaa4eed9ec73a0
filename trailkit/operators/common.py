"""Join helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) broadcast to every task; bigger ones are shuffle-joined,
# where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 200_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a per-key dimension, broadcasting it only if provably small.

    The dimension is checkpointed (written once to the shared checkpoint folder), counted,
    and broadcast when it has at most ``max_rows`` rows; otherwise the join is a shuffle
    join. The checkpoint also keeps a costly dimension (a model fit, say) from being
    computed twice.
    """
    dim = dim.checkpoint(eager=True)
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
