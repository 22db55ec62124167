"""Prefix trie of conversations by collapsing equal sequences.

Equal conversations become one weighted sequence. Sequences that are proper prefixes of others are
dropped by an anti-join; the rest are the leaves. Every figure of a node is then a sum over the
sequences or leaves that pass through it. Texts are hashed where they are read: the trie is built
from fingerprints of prefixes, two 64-bit sums over hashes of (place, role, text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch

#: Nodes with more children than this, and than HOT_SHARE of all nodes, reach their children by
#: broadcast: never more than 1 / HOT_SHARE nodes.
HOT_CHILDREN, HOT_SHARE = 10_000, 1e-5
#: Conversations ending at a node are listed in runs of ids this wide.
ID_RUN = 1 << 16


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv, place, role, text) with places from 1; null turns first, equal turns by role and text."""
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    return rows.select("conv", place.alias("place"), "role", "text")


def hashed_turns(turns: DataFrame) -> DataFrame:
    """Roles and texts of ``ordered_turns`` as two hashes, ``a`` and ``b``, and the text's ``length``."""
    return turns.select("conv", "place", F.xxhash64("role", "text").alias("a"),
                        F.xxhash64(F.lit("b"), "role", "text").alias("b"), F.length("text").alias("length"))


def share_openings(turns: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Replace each conversation's first h turns by those of its family's first conversation.

    The family of conversation c starts at c - c % ``family``; h is the unsigned CRC-32 of c in
    decimal, modulo ``most`` + 1. If the first conversation is shorter, or absent, all it has is taken.
    Takes and returns rows of (conv, place, ...); one row with place 0 stands for every conversation,
    so those left without turns stay known.
    """
    opening = (F.crc32(F.col("conv").cast("string").cast("binary")) % (most + 1)).cast("int")
    values = [c for c in turns.columns if c not in ("conv", "place")]
    convs = turns.where("place = 1").select("conv", opening.alias("h"), (F.col("conv") - F.col("conv") % family).alias("first"))
    start = turns.where((F.col("place") <= most) & (F.col("conv") % family == 0)).withColumnRenamed("conv", "first")
    taken = convs.join(start, "first").where("place <= h").select("conv", "place", *values)
    own = turns.where(F.col("place") > opening).withColumn("place", F.col("place") + most)
    known = turns.where("place = 1").select("conv", F.lit(0).alias("place"), *(F.lit(0).cast(turns.schema[c].dataType).alias(c) for c in values))
    return known.unionByName(taken).unionByName(own)


def prefixes(turns: DataFrame) -> DataFrame:
    """Each prefix of each conversation, the empty one included: its depth, fingerprint and parent's fingerprint.

    ``turns`` has (conv, place, a, b, length), with place 0 for the empty prefix. ``ends`` marks whole conversations.
    """
    order = Window.partitionBy("conv").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("depth", F.row_number().over(order) - 1)

    def total(*parts: str) -> Column:
        mixed = F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64("depth", *parts))
        return F.sum(mixed.cast("decimal(20,0)")).over(so_far)

    summed = placed.withColumn("x", total("a", "b")).withColumn("y", total("b", "a"))
    node = F.unhex(F.md5(F.concat_ws(" ", "depth", "x", "y").cast("binary")))
    return summed.select("conv", "depth", "length", node.alias("node")).select(
        "*", F.lag("node").over(Window.partitionBy("conv").orderBy("depth")).alias("parent"),
        F.lead("node").over(Window.partitionBy("conv").orderBy("depth")).isNull().alias("ends"))


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs of ids, joined by commas; rows come sorted by node and run."""
    node, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    nodes.append(node)
                    hashes.append(digest.hexdigest())
                node, digest = key, hashlib.sha256()
            digest.update(text.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node the hash of its ending conversations' ids, in numeric order.

    Ids are first joined in runs of bounded width, so a node where very many conversations end is
    hashed from few rows, one after another.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv") / ID_RUN).alias("run")).agg(F.array_sort(F.collect_list("conv")).alias("ids"))
    runs = runs.select("node", "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(
        _hash_lists, "node binary, ends_sha256 string")


def _parents_of(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; nodes with very many children are joined by broadcast."""
    families = scratch.save(nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")), "families")
    children = scratch.save(nodes.join(families.withColumnRenamed("parent", "node"), "node", "left")
                            .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "with-children")
    limit = max(HOT_CHILDREN, int(children.count() * HOT_SHARE))
    above = children.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(above.where(F.col("n_children") > limit).drop("n_children"))
    few = above.where(F.col("n_children").between(1, limit)).drop("n_children")
    below = children.where("parent is not null")
    top = children.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return top.unionByName(below.join(hot, "parent")).unionByName(below.join(hot, "parent", "left_anti").join(few, "parent"))


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (depth 0) included.

    ``turns`` is as for ``prefixes``. Columns: ``conv_id``, the smallest conversation that starts with
    the prefix; ``depth``; ``parent_conv_id``, that of the prefix one turn shorter (null at depth 0);
    ``n_convs`` that start with it; ``n_children``; ``n_leaves``, the childless nodes below it or itself;
    ``saved_tokens``, over the node and all below it, (``n_convs`` - 1) times the characters of the last
    text: what storing shared turns once saves; ``ends_sha256``, the hash of the ids, in order and
    joined by commas, of the conversations that are exactly this prefix. No turns, no nodes.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    c = F.col
    every = scratch.save(prefixes(turns), "prefixes")
    ends = every.where("ends").select("conv", "node")
    # equal conversations collapse into the one with the smallest id, weighted
    sequences = scratch.save(ends.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("weight")), "sequences")
    paths = scratch.save(every.drop("ends").join(sequences.select("conv", "weight"), "conv"), "paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), ((F.sum("weight") - 1) * F.max("length")).alias("saved"))
    nodes = scratch.save(_parents_of(scratch.save(nodes, "nodes"), scratch), "linked")
    # a sequence whose last node has children is a proper prefix of another
    inner = nodes.where("n_children > 0").select("node")
    leaves = sequences.join(inner, "node", "left_anti").select(c("conv").alias("leaf"))
    leaf_paths = scratch.save(paths.select(c("conv").alias("leaf"), "depth", "node").join(leaves, "leaf"), "leaf-paths")
    # a node's own saving counts on the path of its smallest leaf; those of one path are its lowest nodes
    owners = leaf_paths.groupBy("node").agg(F.min("leaf").alias("leaf"), F.count("*").alias("n_leaves"))
    nodes = scratch.save(nodes.join(owners, "node"), "owned")
    below = Window.partitionBy("leaf").orderBy(c("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    savings = leaf_paths.join(nodes.select("leaf", "depth", "saved"), ["leaf", "depth"], "left").select(
        "node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved")).groupBy("node").agg(F.sum("saved").alias("saved_tokens"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(savings, "node").join(_end_hashes(ends), "node", "left").select(
        "conv_id", c("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def conversation_trie(spark, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, whose openings are shared within families of 100."""
    turns = ordered_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    return build_trie(share_openings(Scratch(spark, "turns").save(hashed_turns(turns), "hashed")))
