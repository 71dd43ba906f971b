"""Deal rows into shards of near equal weight that hold similar rows.

The shards are the leaves of a k-d tree over metadata. Each node is split
along the dimension in which its rows spread most, at the weighted quantile
that gives either side weight in proportion to its number of leaves. The
quantiles of all nodes of a level are found together, from histograms that
Spark sums and that hold at most a few thousand bins per node.

Rows of one group (such as copies of one text) have the same place in every
dimension and stay together, unless the group outweighs a sixteenth of a
shard: then it is salted and may be cut.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketloom.storage import checkpointed

BINS = 4096
# A key orders rows in one dimension: value, then group, then salt.
VALUE_BITS, GROUP_BITS, SALT_BITS = 20, 32, 10
# A cut is good enough within this share of the node's weight.
TOLERANCE = 0.0005
SLOT_BUCKETS = 64


def scaled(value: Column) -> Column:
    """A number from 0 to 1 as a value of ``VALUE_BITS`` bits; NULL is 0."""
    top = (1 << VALUE_BITS) - 1
    return F.coalesce((F.greatest(F.lit(0.0), F.least(F.lit(1.0), value)) * top).cast("long"), F.lit(0))


def category(value: Column) -> Column:
    """A category as a number from 0 to 1; equal categories are equal."""
    return F.crc32(value.cast("string")) / float(1 << 32)


def _small_table(spark: SparkSession, rows: list[tuple[int, ...]], columns: str) -> DataFrame:
    """Whole numbers as a table inside the plan: no job makes it."""
    values = ", ".join("(" + ", ".join(f"{v}L" for v in row) + ")" for row in rows)
    return spark.sql(f"select * from values {values} as t({columns})")


def _keys(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``id``, ``weight``, one key per dimension, and the root as ``node``."""
    total = rows.agg(F.sum("weight")).first()[0] or 0
    light = max(1, total // (16 * shards))
    groups = rows.groupBy("group_id").agg(
        F.sum("weight").alias("group_weight"), *[F.min(d).alias(f"group_{d}") for d in dimensions]
    )
    salts = F.least(F.lit(1 << SALT_BITS), F.ceil(F.col("group_weight") / light)).cast("long")
    tail = F.shiftleft(F.pmod(F.col("group_id"), F.lit(1 << GROUP_BITS)), SALT_BITS) + F.pmod(F.xxhash64("id"), salts)
    return rows.join(groups, "group_id").select(
        "id",
        "weight",
        F.array(*[F.shiftleft(scaled(F.col(f"group_{d}")), GROUP_BITS + SALT_BITS) + tail for d in dimensions]).alias("keys"),
        F.lit(0).cast("long").alias("node"),
    )


def _descend(points: DataFrame, cuts: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """Move the rows of every node that was split to the child they fall in."""
    table = _small_table(points.sparkSession, cuts, "node, dim, cut, low_node, high_node")
    # One row per node: no more than there are shards.
    joined = points.join(F.broadcast(table), "node", "left")
    child = F.when(F.element_at("keys", (F.col("dim") + 1).cast("int")) <= F.col("cut"), F.col("low_node")).otherwise(F.col("high_node"))
    return joined.select("id", "weight", "keys", F.coalesce(child, F.col("node")).alias("node"))


def _cuts(points: DataFrame, leaves: dict[int, int], dimensions: int) -> dict[int, tuple[int, int]]:
    """The dimension and the highest low-side key for every node with more
    than one leaf."""
    spreads = points.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        *[f(F.element_at("keys", d + 1)).alias(f"{name}{d}") for d in range(dimensions) for name, f in (("lo", F.min), ("hi", F.max))],
    )
    value_shift = GROUP_BITS + SALT_BITS
    search = {}
    for row in spreads.collect():
        if leaves[row["node"]] > 1:
            width = lambda d: (row[f"hi{d}"] >> value_shift) - (row[f"lo{d}"] >> value_shift)
            d = max(range(dimensions), key=width)
            share = leaves[row["node"]] // 2 / leaves[row["node"]]
            search[row["node"]] = (d, row[f"lo{d}"], row[f"hi{d}"], row["weight"] * share, row["weight"] * TOLERANCE)
    found = {}
    while search:
        step = [(n, d, lo, hi, -(-(hi - lo + 1) // BINS)) for n, (d, lo, hi, _, _) in search.items()]
        table = _small_table(points.sparkSession, step, "node, dim, lo, hi, width")
        key = F.element_at("keys", (F.col("dim") + 1).cast("int"))
        bins = (
            points.join(F.broadcast(table), "node")
            .where(key.between(F.col("lo"), F.col("hi")))
            .groupBy("node", F.expr("(element_at(keys, int(dim + 1)) - lo) div width").alias("bin"))
            .agg(F.sum("weight").alias("weight"))
        )
        histogram = defaultdict(list)
        for node, place, weight in bins.collect():
            histogram[node].append((place, weight))
        for node, _, lo, hi, width in step:
            d, _, _, target, tolerance = search.pop(node)
            below = 0
            for place, weight in sorted(histogram[node]):
                if below + weight >= target:
                    break
                below += weight
            first, last = lo + place * width, min(hi, lo + (place + 1) * width - 1)
            if target - below <= tolerance and first > lo:
                found[node] = (d, first - 1)
            elif below + weight - target <= tolerance or width == 1:
                nearer_low = target - below < below + weight - target and first > lo
                found[node] = (d, first - 1 if nearer_low else last)
            else:
                search[node] = (d, first, last, target - below, tolerance)
    return found


def assign(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``id`` and ``shard`` (0 to ``shards - 1``) for every row.

    ``rows`` holds ``id``, ``group_id`` (both long), ``weight`` (long, over 0)
    and the dimensions as numbers from 0 to 1. An empty table gives an empty
    result.
    """
    points = checkpointed(_keys(rows, dimensions, shards))
    leaves, first_shard = {0: shards}, {0: 0}
    while any(n > 1 for n in leaves.values()):
        cuts = _cuts(points, leaves, len(dimensions))
        if not cuts:
            break
        moves = []
        for node, (d, cut) in cuts.items():
            low, high = len(leaves), len(leaves) + 1
            leaves[low] = leaves[node] // 2
            leaves[high] = leaves[node] - leaves[low]
            first_shard[low], first_shard[high] = first_shard[node], first_shard[node] + leaves[low]
            leaves[node] = 0
            moves.append((node, d, cut, low, high))
        points = _descend(points, moves)
    table = _small_table(rows.sparkSession, list(first_shard.items()), "node, shard")
    return points.join(F.broadcast(table), "node").select("id", F.col("shard").cast("int").alias("shard"))


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """How many leaves it takes until none outweighs ``target_bytes``."""
    return max(1, -(-total_bytes // target_bytes))


def number_slots(placed: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard. Rows are numbered in
    buckets of a shard, so no task sorts a whole one."""
    dealt = placed.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(SLOT_BUCKETS)))
    counts = dealt.groupBy(shard, "bucket").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(shard).orderBy("bucket")) - F.col("n")
    firsts = counts.select(shard, "bucket", earlier.alias("first"))
    place = F.row_number().over(Window.partitionBy(shard, "bucket").orderBy(key)) - 1
    numbered = dealt.withColumn("place", place).join(firsts, [shard, "bucket"])
    return numbered.withColumn("slot", F.col("first") + F.col("place")).drop("bucket", "first", "place")
