"""The trie of all beginnings that conversations share.

Each distinct sequence of first turns is a node, under the node of the sequence
without its last turn. A sequence is named by a 128-bit checksum that combines
its turns and their places, so conversations meet in one aggregation, whatever
their length, and texts are hashed where they are read.

Totals over subtrees come from parallel tree contraction. Every round rakes all
leaves, whose totals go to their parents, and compresses chains: of each run of
nodes with one child, those between neighbours less even in depth are spliced
out. A node of any degree receives partial sums. What was spliced out gets its
total afterwards from the node below it. The number of rounds grows with the
logarithm of the number of nodes, also for one very long conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketloom.storage import checkpointed

NODE = ["depth", "key_a", "key_b"]
TOTALS = ("n_leaves", "saved_tokens")
_ENDS = "depth int, key_a long, key_b long, ends_sha256 string"


def _prefixes(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """One row for each conversation and depth, 0 included: the node, the key
    of its parent, and whether the conversation ends there."""
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.xxhash64(F.lit("a"), *said).alias("turn_a"),
        F.xxhash64(F.lit("b"), *said).alias("turn_b"),
        F.char_length(said[1]).cast("long").alias("chars"),
    )
    start = everyone.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    rows = hashed.unionByName(start, allowMissingColumns=True)
    # The row without a checksum is the start of its conversation.
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn_a").isNotNull(), F.asc_nulls_first("turn"), "turn_a", "turn_b")
    placed = rows.withColumn("depth", F.row_number().over(order) - 1).withColumns(
        {f"own_{x}": F.when(F.col("depth") > 0, F.xxhash64("depth", f"turn_{x}")).otherwise(0) for x in "ab"}
    )
    so_far = conversation.orderBy("depth")
    named = placed.withColumns({f"key_{x}": F.bit_xor(f"own_{x}").over(so_far) for x in "ab"})
    return named.select(
        "conv_id",
        *NODE,
        *(F.when(F.col("depth") > 0, F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}"))).alias(f"parent_{x}") for x in "ab"),
        F.coalesce("chars", F.lit(0)).alias("chars"),
        F.lead("depth").over(so_far).isNull().alias("ends"),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of the ids of each node; rows are sorted by node and id."""
    node, total = None, None
    for batch in batches:
        out = []
        for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if node is not None:
                    out.append((*node, total.hexdigest()))
                node, total = key, hashlib.sha256(b"%d" % conv_id)
            else:
                total.update(b",%d" % conv_id)
        yield _table(out)
    if node is not None:
        yield _table([(*node, total.hexdigest())])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "ends_sha256"])


def _nodes(prefixes: DataFrame) -> DataFrame:
    """The nodes, each named by its smallest member and its depth."""
    grouped = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"),
        F.max("chars").alias("chars"),
    )
    nodes = checkpointed(grouped)
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key_a").alias("parent_a"),
        F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    linked = nodes.join(above, ["depth", "parent_a", "parent_b"], "left")
    children = linked.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    counted = linked.join(children.agg(F.count("*").alias("n_children")), ["depth", "conv_id"], "left").fillna(0, ["n_children"])
    return checkpointed(counted.drop("parent_a", "parent_b"))


def _unevenness(depth: Column) -> Column:
    """The largest power of two in a depth; on a run of depths, each second
    one is less than its neighbours."""
    return depth.bitwiseAND(-depth)


def _round(live: DataFrame) -> DataFrame:
    """Rake and compress once.

    ``live`` holds nodes by ``conv_id`` and ``depth``, their parent
    (``up_conv``, ``up_depth``), totals so far and totals of nodes spliced out
    above them (``over_...``). Leaves are told by ``kids``. In the result
    ``spliced`` marks nodes that left, with the node below them.
    """
    leaf = F.col("kids") == 0
    reports = live.where("up_depth is not null").select(
        F.col("up_conv").alias("conv_id"),
        F.col("up_depth").alias("depth"),
        F.when(leaf, 0).otherwise(1).alias("kids"),
        *(F.when(leaf, F.col(t) + F.col(f"over_{t}")).otherwise(0).alias(t) for t in TOTALS),
        # Of use only to a parent with one child left.
        *(F.when(~leaf, F.col(c)).alias(f"down_{c}") for c in ("conv_id", "depth")),
        *(F.when(~leaf, F.col(f"over_{t}")).alias(f"between_{t}") for t in TOTALS),
    )
    own = live.where(~leaf).withColumn("kids", F.lit(0))
    least = ("up_conv", "up_depth", "down_conv_id", "down_depth", *(f"{x}_{t}" for x in ("over", "between") for t in TOTALS))
    met = own.unionByName(reports, allowMissingColumns=True).groupBy("conv_id", "depth")
    met = met.agg(*(F.sum(c).alias(c) for c in ("kids", *TOTALS)), *(F.max(c).alias(c) for c in least))

    less = F.least(*(_unevenness(F.col(c)) for c in ("down_depth", "up_depth")))
    # The root's depth of 0 is even in every way.
    less = F.when(F.col("up_depth") == 0, _unevenness(F.col("down_depth"))).otherwise(less)
    splice = F.coalesce((F.col("kids") == 1) & F.col("up_depth").isNotNull() & (_unevenness(F.col("depth")) < less), F.lit(False))
    marked = met.withColumn("spliced", splice)
    orders = marked.where("spliced").select(
        F.col("down_conv_id").alias("conv_id"),
        F.col("down_depth").alias("depth"),
        F.col("up_conv").alias("new_conv"),
        F.col("up_depth").alias("new_depth"),
        *((F.col(t) + F.col(f"over_{t}")).alias(f"more_{t}") for t in TOTALS),
    )
    moved = marked.join(orders, ["conv_id", "depth"], "left")
    return moved.withColumns(
        {
            "up_conv": F.coalesce("new_conv", "up_conv"),
            "up_depth": F.coalesce("new_depth", "up_depth"),
            **{f"over_{t}": F.col(f"over_{t}") + F.coalesce(f"more_{t}", F.lit(0)) for t in TOTALS},
        }
    ).drop("new_conv", "new_depth", *(f"more_{t}" for t in TOTALS))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of the subtree of every node."""
    live = nodes.select(
        "conv_id",
        "depth",
        F.col("parent_conv_id").alias("up_conv"),
        F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_depth"),
        F.col("n_children").alias("kids"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        *(F.lit(0).cast("long").alias(f"over_{t}") for t in TOTALS),
    )
    final = ["conv_id", "depth", *TOTALS]
    known, spliced, rounds = [live.where("kids = 0").select(final)], [], 0
    while not live.where("up_depth is not null").isEmpty():
        after, rounds = checkpointed(_round(live)), rounds + 1
        gone = after.where("spliced")
        spliced.append(
            gone.select(
                "conv_id",
                "depth",
                F.col("down_conv_id").alias("to_conv"),
                F.col("down_depth").alias("to_depth"),
                *((F.col(t) + F.col(f"between_{t}")).alias(t) for t in TOTALS),
            )
        )
        live = after.where("not spliced").select(live.columns)
        known.append(live.where("kids = 0").select(final))
    raked = functools.reduce(DataFrame.unionByName, known)
    if not spliced:
        return raked

    # A node spliced out leads to one that left later; halve these ways until
    # all lead to a leaf.
    ways = checkpointed(functools.reduce(DataFrame.unionByName, spliced))
    for _ in range(rounds.bit_length()):
        further = ways.select(
            F.col("conv_id").alias("to_conv"),
            F.col("depth").alias("to_depth"),
            F.col("to_conv").alias("next_conv"),
            F.col("to_depth").alias("next_depth"),
            *(F.col(t).alias(f"more_{t}") for t in TOTALS),
        )
        ways = checkpointed(
            ways.join(further, ["to_conv", "to_depth"], "left").select(
                "conv_id",
                "depth",
                F.coalesce("next_conv", "to_conv").alias("to_conv"),
                F.coalesce("next_depth", "to_depth").alias("to_depth"),
                *((F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in TOTALS),
            )
        )
    ends = raked.select(F.col("conv_id").alias("to_conv"), F.col("depth").alias("to_depth"), *(F.col(t).alias(f"more_{t}") for t in TOTALS))
    expanded = ways.join(ends, ["to_conv", "to_depth"]).select(
        "conv_id", "depth", *((F.col(t) + F.col(f"more_{t}")).alias(t) for t in TOTALS)
    )
    return raked.unionByName(expanded)


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for every node of the trie of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``): ``conv_id`` (its smallest member) and ``depth``, which
    name it, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (over its subtree, the
    characters of each last text times the conversations that could reuse it)
    and ``ends_sha256`` (checksum of the ids of conversations that end there).

    ``everyone`` may add conversations without turns (``conv_id``); they end at
    the root. Rows without a turn number come first; rows of one turn are taken
    in a fixed order. A NULL role or text is empty, rows without a ``conv_id``
    are left out, other columns aren't read, and an empty table has no nodes.
    """
    ids = turns.select("conv_id")
    prefixes = checkpointed(_prefixes(turns, ids if everyone is None else everyone.select("conv_id").unionByName(ids)))
    nodes = _nodes(prefixes)
    ended = prefixes.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    ends = ended.mapInArrow(_digest, _ENDS)
    found = nodes.join(_subtree_totals(nodes), ["conv_id", "depth"]).join(ends, NODE, "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
