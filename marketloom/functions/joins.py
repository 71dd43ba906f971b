"""Joins that hold up when one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows broadcast at most: about 10 MB of short rows, small enough to ship to
# every executor of a large cluster.
BROADCAST_ROWS = 250_000
SALTS = 16


def meet(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner", broadcast_limit: int = BROADCAST_ROWS, salt_buckets: int = SALTS
) -> DataFrame:
    """Join many ``rows`` with a ``table`` that has far fewer.

    The table is counted first. Up to ``broadcast_limit`` it is broadcast, and
    every row is matched where it is. A larger one is copied into ``salt_buckets``
    buckets, and each row takes a bucket from a hash of its own fields (stable
    across retries), so the rows of one key spread over as many tasks.
    """
    if table.limit(broadcast_limit + 1).count() <= broadcast_limit:
        return rows.join(F.broadcast(table), list(on), how)
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(salt_buckets))
    return rows.withColumn("_salt", bucket).join(copies, [*on, "_salt"], how).drop("_salt")
