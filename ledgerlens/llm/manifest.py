"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows are ranked within their group, and every FANOUT consecutive hashes are
hashed together until one is left, the group's subroot. The subroots are
hashed the same way to the root.

The digits of a rank in base FANOUT say where its row stands in the tree. So the
tree is a nested rollup: grouping by all digits but the last nests siblings in
their parent, grouping by all but the last two nests parents, and so on. A block
covers BLOCK_LEVELS levels, so a row never holds more than FANOUT**BLOCK_LEVELS
leaves, and the blocks' own hashes are the leaves of the next blocks. One
shuffle and one sort serve all levels of a block. On the way down each block
meets the path from its hash to the root, and hands every leaf its own path in
one transform and explode; nothing is joined.

Defined cases: a null group comes first, and so does a null key; rows with the
same group and key are ordered by their hash; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored, without
from ledgerlens.llm.ranks import running_total

FANOUT = 3
BLOCK_LEVELS = 6
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes ahead, so that no two records read alike; null is '-'."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """tree, block, size and node (nested down to the given ones) from tree, rank, size and node.

    size is the number of nodes of the whole tree. A level that would hash a
    single node with itself, as its tree is done, hands the hash on.
    """
    digits = [f"digit{i}" for i in range(BLOCK_LEVELS)]
    places = [F.expr(f"rank div {FANOUT**i} % {FANOUT}").alias(d) for i, d in enumerate(digits)]
    block = F.expr(f"rank div {FANOUT**BLOCK_LEVELS}").alias("block")
    nodes = nodes.select("tree", block, "size", *reversed(places), "node").repartition("tree", "block")
    for i, digit in enumerate(digits):
        keys = ["tree", "block", "size", *reversed(digits[i + 1 :])]
        below = [F.first(F.when(F.col(digit) == j, F.col("node")), ignorenulls=True) for j in range(FANOUT)]
        nodes = nodes.groupBy(*keys).agg(F.array_compact(F.array(*below)).alias("below"))
        together = F.sha2(F.array_join(F.col("below.hash"), ""), 256)
        digest = F.when(F.col("size") > FANOUT**i, together).otherwise(F.col("below")[0]["hash"])
        nodes = nodes.select(*keys, F.struct(digest.alias("hash"), "below").alias("node"))
    return nodes


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each height, lowest first, and the last hash of each tree."""
    heights = []
    while True:
        blocks = stored(_blocks(nodes), "manifest-blocks")
        heights.append(blocks)
        size = F.ceil(F.col("size") / FANOUT**BLOCK_LEVELS).alias("size")
        row = F.struct(F.col("block").alias("rank")).alias("row")
        nodes = blocks.select("tree", F.col("block").alias("rank"), size, F.struct("node.hash", row).alias("node"))
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            return heights, blocks.select("tree", "node.hash")


def _children(parent: Column, taken: Column) -> Column:
    """The nodes right below a node with their proofs; taken tells whether they were hashed together."""
    nodes = parent["node"]["below"]

    def child(node: Column, at: Column) -> Column:
        before, after = F.slice(nodes, F.lit(1), at), F.slice(nodes, at + 2, F.lit(FANOUT))
        hashes = [F.array_join(x.getField("hash"), "").alias(name) for x, name in ((before, "before"), (after, "after"))]
        path = F.when(taken, F.concat(F.array(F.struct(*hashes)), parent["proof"])).otherwise(parent["proof"])
        return F.struct(node.alias("node"), path.alias("proof"))

    return F.transform(nodes, child)


def _leaves(blocks: DataFrame) -> DataFrame:
    """tree, roots, and row and proof of each leaf; blocks come with the proof of their own hash."""
    found = F.array(F.struct("node", "proof"))
    for i in reversed(range(BLOCK_LEVELS)):
        taken = F.col("size") > FANOUT**i
        found = F.flatten(F.transform(found, lambda parent: _children(parent, taken)))
    return blocks.select("tree", "roots", F.explode(found).alias("leaf")).select("tree", "roots", "leaf.node.row", "leaf.proof")


def _descend(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of the lowest blocks; above has tree, block, proof and roots of the highest."""
    for blocks in reversed(heights[1:]):
        above = _leaves(_met(blocks, above)).select("tree", F.col("row.rank").alias("block"), "proof", "roots")
    return _leaves(_met(heights[0], above))


def _met(blocks: DataFrame, above: DataFrame) -> DataFrame:
    rows = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
    return rows.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "proof", "roots")))


def prove(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """rows with subroot, root and proof; leaf names the column with each row's hash.

    All columns of rows travel with their hash, so leave out long ones. proof
    lists, from the leaf up, the hashes before and after it in its run.
    """
    rows = without(rows, ["subroot", "root", "proof"])
    ranked = running_total(rows, F.col(group), [F.col(key), F.col(leaf)], F.lit(1))
    node = F.struct(F.col("row")[leaf].alias("hash"), "row").alias("node")
    lower, subroots = _climb(ranked.select(F.col("group").alias("tree"), F.col("before").alias("rank"), F.col("total").alias("size"), node))
    ranked = running_total(subroots, F.lit(0), [F.col("tree")], F.lit(1))
    node = F.struct("row.hash", "row").alias("node")
    upper, root = _climb(ranked.select(F.col("group").alias("tree"), F.col("before").alias("rank"), F.col("total").alias("size"), node))

    first = F.lit(0).cast("long").alias("block")
    nothing = F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("proof")
    above = _descend(upper, root.select("tree", first, nothing, F.struct(F.col("hash").alias("root")).alias("roots")))
    roots = F.struct(F.col("row.hash").alias("subroot"), "roots.root").alias("roots")
    proven = _descend(lower, above.select("row.tree", first, "proof", roots))
    return proven.select("row.*", "roots.subroot", "roots.root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a hash leads to by a proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The hashes of a proof as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def verify_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Whether each document's copy, whose text is in the column copied_text, is still the one of the manifest."""
    columns = [F.col(c) for c in DOCUMENT]
    copied = record_hash(*columns[:-1], F.col(copied_text))
    leaves = docs.select("doc_id", "source", record_hash(*columns).alias("leaf"), copied.alias("copied"))
    proofs = prove(stored(leaves, "document-hashes"), "source", "doc_id", "leaf")
    digest = F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256")
    proofs = proofs.select("doc_id", "leaf", "subroot", "root", digest, fold(F.col("copied"), F.col("proof")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
