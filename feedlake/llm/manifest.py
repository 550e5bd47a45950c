"""A hash tree over all documents, and for each document the proof that it belongs there.

Leaves are documents in the order of their ids, one tree per source; the trees' roots are the leaves
of a last tree.  Every node carries the interval of leaf ranks that it covers.  A node lies above a
leaf if its interval contains the leaf's, and its siblings are what is left of their parent's
interval.  Both are found by an equality join: at each level, the parent of a rank is its bucket.

Blocks of 243 leaves keep the work apart.  Five levels are made or climbed inside a block, and all
higher levels are joined to blocks instead of documents, so no source is too large for one task.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows, stage

FAN = 3
STEP = 5
BLOCK = FAN**STEP

NODES = "tree string, size long, level int, node long, first long, last long, digest string"


def digest(*parts: Column) -> Column:
    """Lower-case hex sha256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def parents(digests: list[str]) -> list[str]:
    """The next level: one digest for each three in a row, the last of what is left."""
    return [hashlib.sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]


def _grow(level: int):
    """All nodes up to ``STEP`` levels above one block of nodes at ``level``."""

    def run(key: tuple, below: pd.DataFrame) -> pd.DataFrame:
        tree, block = key
        below = below.sort_values("node")
        size, digests, made = int(below["size"].iloc[0]), below["digest"].tolist(), []
        for up in range(level + 1, level + STEP + 1):
            if size <= FAN ** (up - 1):
                break
            digests = parents(digests)
            span, start = FAN**up, block * FAN ** (level + STEP - up)
            made += [(tree, size, up, n, n * span, min((n + 1) * span, size) - 1, d) for n, d in enumerate(digests, start)]
        return pd.DataFrame(made, columns=[f.split()[0] for f in NODES.split(", ")])

    return run


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """Every node above the leaves (``tree``, ``rank``, ``size``, ``digest``), stored, with the interval of ranks it covers."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = spark.createDataFrame([], NODES)
    below, level = leaves.select("tree", "size", F.col("rank").alias("node"), "digest"), 0
    while largest > FAN**level:
        blocks = below.withColumn("block", F.expr(f"node div {BLOCK}")).groupBy("tree", "block")
        made = stage(blocks.applyInPandas(_grow(level), NODES), "nodes")
        nodes, level = nodes.unionByName(made), level + STEP
        below = made.where(F.col("level") == level)
    return nodes


def roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``tree`` and ``root``: the node that covers all of a tree, or its only leaf."""
    alone = leaves.where("size = 1").select("tree", "digest")
    return alone.unionByName(nodes.where("first = 0 and last = size - 1").select("tree", "digest")).withColumnRenamed("digest", "root")


def _siblings_above(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per block of leaves and level from ``STEP`` on: digests of the siblings left and right of the node above the block."""
    blocks = leaves.where(f"rank % {BLOCK} = 0").select("tree", "size", F.expr(f"rank div {BLOCK}").alias("block"))
    levels = blocks.withColumn("level", F.explode(F.expr(f"filter(sequence({STEP}, 39), l -> size > power({FAN}, l))").cast("array<int>")))
    wanted = levels.select("tree", "block", "level", F.expr(f"block div cast(power({FAN}, level - {STEP} + 1) as bigint)").alias("parent"))
    family = nodes.select("tree", "level", F.expr(f"node div {FAN}").alias("parent"), "first", "last", "digest")
    place = F.col("block") * BLOCK
    side = {"before": F.col("last") < place, "after": F.col("first") > place}
    texts = [F.array_join(F.transform(F.array_sort(F.collect_list(F.when(s, F.struct("first", "digest")))), lambda n: n.digest), "").alias(n) for n, s in side.items()]
    return wanted.join(family, ["tree", "level", "parent"]).groupBy("tree", "block", "level").agg(*texts)


def _climb(columns: list[str]):
    def run(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("rank")
        above = above.sort_values("level")
        if leaves.empty:
            return pd.DataFrame(columns=[*columns, "before", "after"])
        size, digests = int(leaves["size"].iloc[0]), leaves["digest"].tolist()
        before, after = [[] for _ in digests], [[] for _ in digests]
        for level in range(STEP):
            if size <= FAN**level:
                break
            for i in range(len(before)):
                at = i // FAN**level
                run_start = at - at % FAN
                before[i].append("".join(digests[run_start:at]))
                after[i].append("".join(digests[at + 1 : run_start + FAN]))
            digests = parents(digests)
        higher = above["before"].tolist(), above["after"].tolist()
        return leaves[columns].assign(before=[b + higher[0] for b in before], after=[a + higher[1] for a in after])

    return run


def with_siblings(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` with ``before`` and ``after``: per level, from below, the digests of the siblings on either side in a row."""
    kept = leaves.withColumn("block", F.expr(f"rank div {BLOCK}")).groupBy("tree", "block")
    above = _siblings_above(leaves, nodes).withColumnsRenamed({"tree": "_tree", "block": "_block"}).groupBy("_tree", "_block")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    return kept.cogroup(above).applyInPandas(_climb(leaves.columns), f"{schema}, before array<string>, after array<string>")


def folded(leaf: Column) -> Column:
    """The root that a leaf digest leads to along its row's ``before`` and ``after``."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda below, s: digest(s.before, below, s.after))


def proven_documents(docs: DataFrame) -> DataFrame:
    """Each document's place in the hash tree, and whether the text that was ``received`` still leads to its root.

    ``docs`` has the documents' columns and ``received``.  Returns ``doc_id``, ``leaf``, ``subroot`` (of
    its source), ``root``, the siblings ``before`` and ``after`` it per level, ``folded_root`` (computed
    from the received text) and ``verified``.  Null ids come first; rows alike in source and id go by digest.
    A null source has a tree of its own.  Without documents there is no row.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # A leading digit keeps the null source apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    rows = docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*fields, F.col("text")).alias("digest"),
        leaf_digest(*fields, F.col("received")).alias("received"),
    )
    leaves = number_rows(stage(rows, "leaves"), "tree", "doc_id", "digest")
    nodes = tree_nodes(leaves)

    subroots = roots(leaves, nodes).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    top = number_rows(subroots, "tree", "source")
    top_nodes = tree_nodes(top)
    sources = with_siblings(top, top_nodes).join(roots(top, top_nodes), "tree").select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("before").alias("_before"), F.col("after").alias("_after")
    )
    # Sources are few next to documents: small ones are broadcast by their measured size, and a split join serves the rest.
    proven = with_siblings(leaves, nodes).join(stage(sources, "sources"), "tree")
    proven = proven.withColumn("before", F.concat("before", "_before")).withColumn("after", F.concat("after", "_after"))
    return proven.withColumn("folded_root", folded(F.col("received"))).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "before", "after", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def proof_digests(proven: DataFrame) -> DataFrame:
    """``proven_documents`` with one digest of all siblings, from the leaf up and left to right, in their place."""
    proof = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    return proven.select("doc_id", "leaf", "subroot", "root", digest(proof).alias("proof_sha256"), "folded_root", "verified")
