"""A Merkle tree over a dataset: one digest per language and one for all, and proofs that a row belongs to them.

Trees are cut into aligned subtrees, or blocks, which tasks build on their own; block roots are the leaves
of further blocks until each tree has a single one. A block keeps its nodes in van Emde Boas order: a tree
is split at half its height, and its upper part is followed by the lower subtrees, each laid out likewise.
So a node lies near its relatives at every scale, whatever is read at once, and its place can be computed.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidymart.llm.texts import stored
from tidymart.operators.dimensions import dense_ids
from tidymart.operators.duplicates import number_within_groups

FANOUT = 8
#: Levels of nodes below the root of a full block, which so has 4,096 leaves.
BLOCK_HEIGHT = 4
BLOCK_LEAVES = FANOUT**BLOCK_HEIGHT

PROOF = "array<struct<before string, after string>>"


def digest_of(*columns: Column | str) -> Column:
    """Hexadecimal SHA-256 of the columns' values: ``-`` if null, else the number of UTF-8 bytes, ``:`` and the text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level of a full tree, root first, the places of its nodes in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, int)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    n_upper, n_lower = (sum(map(len, part)) for part in (upper, lower))
    roots = n_upper + n_lower * np.arange(FANOUT ** len(upper))
    return upper + [(roots[:, None] + level).ravel() for level in lower]


def _levels_below(block: int, n_leaves: int) -> int:
    """A block that isn't its tree's first has others beside it, so its root lies at full height."""
    return BLOCK_HEIGHT if block else next(h for h in range(BLOCK_HEIGHT + 1) if FANOUT**h >= n_leaves)


def _nodes(leaves: list[bytes], height: int) -> np.ndarray:
    """The block's digests in van Emde Boas order; places of nodes that a part-filled block lacks stay empty."""
    places = addresses(height + 1)
    nodes = np.zeros(sum(map(len, places)), "S64")
    nodes[places[height][: len(leaves)]] = leaves
    n = len(leaves)
    for level in range(height, 0, -1):
        below, n_below = nodes[places[level][:n]].tobytes(), n
        n = -(-n_below // FANOUT)
        runs = (below[64 * FANOUT * i : 64 * FANOUT * (i + 1)] for i in range(n))
        nodes[places[level - 1][:n]] = [sha256(run).hexdigest().encode() for run in runs]
    return nodes


def _siblings(nodes: np.ndarray, height: int, n_leaves: int, positions: np.ndarray) -> tuple[list[str], list[str]]:
    """The digests before and after the node in its run, for each position and level from the leaves up."""
    before, after, widths = [], [], [n_leaves]
    for _ in range(height):
        widths.append(-(-widths[-1] // FANOUT))
    texts = [nodes[addresses(height + 1)[height - up][:n]].tobytes().decode() for up, n in enumerate(widths[:-1])]
    for position in positions.tolist():
        for text in texts:
            run = position - position % FANOUT
            before.append(text[64 * run : 64 * position])
            after.append(text[64 * (position + 1) : 64 * (run + FANOUT)])
            position //= FANOUT
    return before, after


def _blocks(leaves: DataFrame) -> DataFrame:
    """(tree, position, n_leaves, nodes, digest) per block of the (tree, position, digest) leaves."""

    def built(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        height = _levels_below(key[1].as_py(), rows.num_rows)
        nodes = _nodes([d.encode() for d in rows["digest"].to_pylist()], height)
        columns = {"tree": [key[0].as_py()], "position": [key[1].as_py()], "n_leaves": [rows.num_rows], "nodes": [nodes.tobytes()], "digest": [nodes[0].decode()]}
        return pa.table(columns, pa.schema({"tree": pa.string(), "position": pa.int64(), "n_leaves": pa.int64(), "nodes": pa.binary(), "digest": pa.string()}))

    block = F.floor(F.col("position") / BLOCK_LEAVES).alias("block")
    found = leaves.select("tree", "position", "digest").groupBy("tree", block)
    return stored(found.applyInArrow(built, "tree string, position long, n_leaves long, nodes binary, digest string"), "merkle-blocks")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest first; in the last tier, each tree has a single block, whose digest is its root.

    ``leaves`` has (tree, position, digest); positions count from 0 in each tree.
    """
    tiers = [_blocks(leaves)]
    while tiers[-1].where("position > 0").limit(1).count():
        tiers.append(_blocks(tiers[-1]))
    return tiers


def with_proofs(rows: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``rows``, which have (tree, position), with ``root`` and ``proof``: the digests around the row's node, leaf level first.

    ``above`` has (tree, root, proof) if the trees' roots belong to a tree themselves. ``subroot`` is then the row's own tree's.
    """
    blocks, *upper = tiers
    if upper:
        blocks = with_proofs(blocks, upper, above)
    else:
        own = blocks.withColumn("subroot", F.col("digest"))
        blocks = own.join(above, "tree") if above else own.withColumns({"root": F.col("digest"), "proof": F.from_json(F.lit("[]"), PROOF)})
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "subroot string", "root string", f"proof {PROOF}"])

    def proven(rows: pa.Table, block: pa.Table) -> pa.Table:
        top = block.slice(0, 1).to_pylist()[0]
        height = _levels_below(top["position"], top["n_leaves"])
        positions = rows["position"].to_numpy() % BLOCK_LEAVES
        before, after = _siblings(np.frombuffer(top["nodes"], "S64"), height, top["n_leaves"], positions)
        n, path = rows.num_rows, top["proof"]
        sides = [np.array(x, object).reshape(n, height) for x in (before, after)]
        sides = [np.hstack([x, np.tile(np.array([p[side] for p in path], object), (n, 1))]).ravel() for x, side in zip(sides, ("before", "after"))]
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in sides], ["before", "after"])
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (height + len(path)), pa.int32()), pairs)
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([top[name]] * n, pa.string()))
        return rows.append_column("proof", proofs)

    block = F.floor(F.col("position") / BLOCK_LEAVES)
    return rows.groupBy("tree", block).cogroup(blocks.groupBy("tree", "position")).applyInArrow(proven, schema)


def prove(rows: DataFrame, tree_col: str = "lang", order_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """(row, subroot, root, proof) per input row, ``row`` being a struct of its columns.

    Each value of ``tree_col`` has a tree over its rows' digests, ordered by ``order_col``; ``subroot`` is its
    root. One more tree over these roots, ordered by value, gives ``root``. Every eight neighbours are hashed
    together, and the last, shorter run by itself, until one digest is left. Missing values come first, and rows
    that are equal in ``order_col`` are ordered by digest. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(tree_col).cast("string")), F.lit("")).alias("tree")
    placed = number_within_groups(rows.select(tree, F.struct(order_col, digest_col).alias("order"), F.struct("*").alias("row")), ["tree"], "order", "position")
    leaves = placed.select("tree", (F.col("position") - 1).alias("position"), F.col(f"row.{digest_col}").alias("digest"), "row")
    leaves = stored(leaves, "merkle-leaves")
    tiers = grow(leaves)
    roots = dense_ids(tiers[-1].select(F.col("tree").alias("below"), "digest"), "below", "position", start=0)
    roots = stored(roots.withColumn("tree", F.lit("")), "merkle-roots")
    above = with_proofs(roots, grow(roots)).select(F.col("below").alias("tree"), "root", "proof")
    return with_proofs(leaves.drop("digest"), tiers, above).select("row", "subroot", "root", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; it equals the true root only if the row is unchanged."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(proof, lambda level: F.array(level["before"], level["after"])))), 256)
