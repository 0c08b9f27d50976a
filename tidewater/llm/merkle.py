"""Merkle trees over the rows of a corpus, with a proof for each row.

The nodes of a tree are handled in the order of their labels, children before parents
(time-forward processing). A node sends its digest ahead to its parent through a priority queue
ordered by label; a sweep in reverse order then hands each node's proof down to its children.
The queue is external: within a block of leaves it is a heap, and between blocks it is Spark's
shuffle. Blocks raise their part of the tree by a few levels, and their roots are the leaves of
the next round, so no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint, join_lookup
from tidewater.operators.scan import Agg, bucket_count, running
from tidewater.session import stored_table

#: Children of a node, and levels that a block raises its leaves by.
FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS

#: Digests to the left and right of a node's path at one level.
Step = tuple[str, str]
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PROOF = "array<struct<left string, right string>>"


def sha(*digests: str) -> str:
    """Lower-case hex SHA-256 of digests, as hex texts one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, a colon and its text, or ``-`` if it is null."""

    def part(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    columns = (F.col(f) if isinstance(f, str) else f for f in fields)
    return F.sha2(F.concat(*(part(c.cast("string")) for c in columns)), 256)


def depth(nodes: int) -> int:
    """Levels from a tree's leaves to its root; a lone leaf is the root itself."""
    found = 0
    while nodes > 1:
        nodes, found = -(-nodes // FANOUT), found + 1
    return found


def _label(place: int, level: int, last: int) -> tuple[int, int, int]:
    """Orders nodes by the last leaf under them, then by level: children come before parents."""
    return min((place + 1) * FANOUT**level - 1, last), level, place


def raise_leaves(leaves: Sequence[str], levels: int) -> tuple[str, dict[tuple, list[str]]]:
    """The digest ``levels`` above ``leaves``, at most one node, and the child digests of each node by label."""
    queue, children, last = [], {}, len(leaves) - 1
    root = leaves[0]
    for at, leaf in enumerate(leaves):
        if levels:
            heappush(queue, (_label(at // FANOUT, 1, last), at, leaf))
        while queue and queue[0][0][0] <= at:
            label = queue[0][0]
            own = children[label] = []
            while queue and queue[0][0] == label:
                own.append(heappop(queue)[2])
            _, level, place = label
            root = sha(*own)
            if level < levels:
                heappush(queue, (_label(place // FANOUT, level + 1, last), place, root))
    return root, children


def hand_down(children: dict[tuple, list[str]], leaves: int, levels: int, above: list[Step]) -> list[list[Step]]:
    """For each leaf, the siblings to the left and right of its path, level by level, then ``above``.

    Nodes pass their own proof on in reverse order of labels, parents before children.
    """
    last = leaves - 1
    proofs = {_label(0, levels, last): above}
    for label, own in reversed(children.items()):
        proof, (_, level, place) = proofs.pop(label), label
        for i in range(len(own)):
            child = _label(place * FANOUT + i, level - 1, last)
            proofs[child] = [("".join(own[:i]), "".join(own[i + 1 :])), *proof]
    return [proofs[_label(at, 0, last)] for at in range(leaves)]


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives with its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _levels(size: int) -> int:
    return min(LEVELS, depth(size))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _placed(nodes: DataFrame, order: list[str], buckets: int) -> DataFrame:
    """``nodes`` with their place in their tree and the tree's size, stored."""
    sizes = checkpoint(nodes.groupBy("tree").agg(F.count("*").alias("size")))
    counted = running(nodes.withColumn("_one", F.lit(1)), order, [Agg("count", "_one", "_n")], keys=["tree"], buckets=buckets)
    return checkpoint(join_lookup(counted.withColumn("place", F.col("_n") - 1).drop("_one", "_n"), sizes, ["tree"], "inner"))


def _raised(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as nodes of the trees above them."""

    def raised(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        root, _ = raise_leaves(rows["digest"].to_pylist(), _levels(size))
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "digest": [root], "size": [-(-size // BLOCK)]})

    own = _blocks(nodes.select("tree", "place", "digest", "size"))
    return checkpoint(own.groupBy("tree", "block").applyInArrow(raised, "tree string, place bigint, digest string, size bigint"))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, then what each round makes of them, down to one root for each tree."""
    rounds, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or len(rounds) == 1:
        rounds.append(_raised(rounds[-1]))
        size = -(-size // BLOCK)
    return rounds


def _proven(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first of ``rounds`` with a proof for each node, from those of the roots ``above`` (tree, place, proof)."""

    def proven(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = _levels(rows["size"][0].as_py())
        _, children = raise_leaves(rows["digest"].to_pylist(), levels)
        steps = [(step["left"], step["right"]) for step in block["proof"][0].as_py()]
        proofs = hand_down(children, len(rows), levels, steps)
        return rows.drop("block").append_column("proof", pa.array(proofs, pa.list_(STEP)))

    for nodes in reversed(rounds[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = above.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
        above = _blocks(nodes).groupBy("tree", "block").cogroup(above).applyInArrow(proven, f"{schema}, proof {PROOF}")
    return above


def manifest(records: DataFrame, digest: Column, key: str = "doc_id", tree: str = "lang", keep: dict[str, Column] | None = None) -> DataFrame:
    """A Merkle tree for each value of ``tree``, and one over their roots.

    Every row is a leaf with its ``digest``; a tree's leaves ascend by ``key``, then by digest.
    While several nodes remain, each run of eight becomes the SHA-256 of its digests. The trees'
    roots, a null ``tree`` first, likewise give the ``root`` of all. Returns for each row: ``key``,
    its ``leaf``, ``subroot``, ``root`` and ``proof`` (see `fold`), and the columns of ``keep``,
    computed from the row. Repeated rows are leaves of their own; an empty table has no rows.
    """
    # The mark before a name keeps nulls apart from texts, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    # Columns to keep travel in one, so that their names cannot clash.
    kept = F.struct(F.lit(0).alias("_"), *(value.alias(n) for n, value in (keep or {}).items()))
    rows = records.select(name.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), kept.alias("kept"))
    leaves = stored_table(rows, "leaves")
    buckets = bucket_count(leaves)
    rounds = _rounds(_placed(leaves, ["key", "digest"], buckets))
    roots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _rounds(_placed(roots, ["name"], buckets))
    none = F.array().cast(PROOF)
    subroots = checkpoint(_proven(top, top[-1].withColumn("proof", none)).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot")))
    found = join_lookup(_proven(rounds, subroots), subroots.select("tree", "subroot"), ["tree"], "inner")
    root = top[-1].select("digest").scalar()
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", *(f"kept.{n}" for n in keep or {}))
