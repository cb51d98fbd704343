"""Size thresholds for choosing between a fast path and a fully distributed plan.

Limits never affect results. Each can be set like any other Spark config, for example
``--conf spark.fareword.broadcastBytes=134217728``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer session config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table; larger tables use a salted join.
BROADCAST_BYTES = Limit("spark.fareword.broadcastBytes", 64 << 20)

# Maximum rows per group in a single task; larger groups are split.
GROUP_ROWS = Limit("spark.fareword.groupRows", 1 << 20)

# Approximate maximum sparse matrix entries multiplied per task; larger inputs use more tiles.
TILE_ENTRIES = Limit("spark.fareword.tileEntries", 4 << 20)

# Maximum stop words inlined in the query plan; longer lists are joined as a table.
INLINE_WORDS = Limit("spark.fareword.inlineWords", 5_000)

# Maximum shards written directly (one file per shard per input partition); more need a shuffle.
DIRECT_SHARDS = Limit("spark.fareword.directShards", 16)

# Maximum input file bytes per micro-batch, which also bounds reprocessing after a failure.
BATCH_BYTES = Limit("spark.fareword.batchBytes", 64 << 30)
