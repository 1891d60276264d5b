"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

A row's leaf is a digest of its columns. Leaves stand in order of their id, one
tree per group (such as a language); every :data:`FANOUT` neighbours become the
digest of their joined digests until one node, the group's subroot, is left. The
subroots, in order of their group, form the tree above in the same way.

Leaves are dealt to blocks of :data:`BLOCK_LEAVES` neighbours, each hashed in one
task. From there on blocks work as a *butterfly*: in every round, those that have
the same place in neighbouring subtrees swap the roots they know, and each hashes
the common ancestor for itself. After the last round every block holds the root
and the siblings on its way there, so no proofs have to travel down the tree.
A group may hold any share of the rows, as its blocks are spread over all tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import unique_rank
from cartwheel.session import cut_lineage

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS

_PROOFS = "row_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of a row: ``-`` for a null, else byte count, colon and value."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], block_only: bool) -> list[list[str]]:
    """Nodes of a block from the leaves up; ``block_only`` if the tree goes on above it."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS if block_only else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return levels


def _block_root(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    top = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py() > BLOCK_LEAVES)[-1][0]
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "size": rows["size"][:1], "node": [top]})


def _prove_block(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Fold every row of a block up to the root, with its siblings below and above."""
    rows = rows.sort_by("place")
    held = above.to_pylist()[0]
    upper = [(s["before"], s["after"]) for s in held["path"]]
    levels = _levels(rows["leaf"].to_pylist(), held["size"] > BLOCK_LEAVES)
    sides = []
    for nodes in levels[:-1]:
        runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        sides.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
    proofs, folded = [], []
    for k, claim in enumerate(rows["claim"].to_pylist()):
        path = [own[k // FANOUT**level] for level, own in enumerate(sides)] + upper
        proofs.append(_digest("".join(before + after for before, after in path)))
        for before, after in path:
            claim = _digest(before + claim + after)
        folded.append(claim)
    same = lambda value: pa.array([value] * len(rows), pa.string())
    return pa.table(
        {
            "row_id": rows["row_id"], "leaf": rows["leaf"], "subroot": same(held["subroot"]), "root": same(held["root"]),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()), "verified": pa.array([f == held["root"] for f in folded], pa.bool_()),
        }
    )


def climb(nodes: DataFrame) -> DataFrame:
    """Root of every node's tree (``top``) and the siblings on the way there (``path``).

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps), ``count`` (nodes of
    the tree) and ``node``. A round swaps roots between :data:`FANOUT` subtrees of
    ``width`` nodes: the nodes with the same seat meet. A tree's last subtree may
    lack seats; its nodes then also take the seats that are missing.
    """
    state = cut_lineage(nodes.withColumn("top", F.col("node")).withColumn("path", F.expr("cast(array() as array<struct<before: string, after: string>>)")))
    largest, width = state.agg(F.max("count")).first()[0] or 0, 1
    while width < largest:
        held = state.withColumn("subtree", F.expr(f"place div {width}")).withColumn("own", F.expr(f"place % {width}"))
        step = F.expr(f"if(subtree % {FANOUT} = 0, {width}, least({width}, count - subtree * {width}))")
        seated = held.withColumn("seat", F.explode(F.sequence("own", F.lit(width - 1).cast("long"), step)))
        met = Window.partitionBy("tree", F.expr(f"subtree div {FANOUT}"), "seat").orderBy("subtree").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        swapped = seated.withColumn("run", F.collect_list("top").over(met)).where("seat = own")
        sibling = F.expr(
            f"struct(array_join(slice(run, 1, int(subtree % {FANOUT})), '') as before, array_join(slice(run, int(subtree % {FANOUT}) + 2, {FANOUT}), '') as after)"
        )
        grows = F.col("count") > width
        state = cut_lineage(
            swapped.withColumn("path", F.when(grows, F.concat("path", F.array(sibling))).otherwise(F.col("path")))
            .withColumn("top", F.when(grows, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("top")))
            .select(*nodes.columns, "top", "path")
        )
        width *= FANOUT
    return state


def prove(rows: DataFrame) -> DataFrame:
    """Proof of every row, and whether a claimed leaf fits it.

    ``rows`` has ``tree`` (any type that sorts), ``row_id``, ``leaf`` and
    ``claim``: the leaf as computed from the copy of the row that is checked.
    Returns ``row_id, leaf, subroot, root``, ``proof_sha256`` (of all siblings
    from the leaf to the root), ``folded_root`` (what the claim and the siblings
    give) and ``verified`` (whether that is the root).

    A null tree or id comes first in its order. Rows that share an id are ordered
    by leaf, so equal rows are leaves of their own. Other columns are ignored; an
    empty table has no proofs.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = cut_lineage(rows.select("tree", F.col("row_id").cast("long").alias("row_id"), "leaf", "claim"))
    ranked = unique_rank(leaves, [F.col(c) for c in ("tree", "row_id", "leaf", "claim")], "position", partitions=parts)
    sizes = ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = cut_lineage(unique_rank(sizes, [F.col("tree")], "number").withColumnRenamed("tree", "name"))
    placed = ranked.join(trees, F.col("tree").eqNullSafe(F.col("name"))).selectExpr(
        "number as tree", f"(position - first) div {BLOCK_LEAVES} as block", "position - first as place", "size", "row_id", "leaf", "claim"
    )
    blocks = placed.select("tree", "block", "place", "size", "leaf").groupBy("tree", "block").applyInArrow(_block_root, "tree long, block long, size long, node string")
    lower = climb(blocks.selectExpr("tree", "block as place", f"ceil(size / {BLOCK_LEAVES}) as count", "node", "size"))
    upper = climb(lower.where("place = 0").selectExpr("0L as tree", "tree - 1 as place", f"{trees.count()}L as count", "top as node"))
    above = lower.join(upper.selectExpr("place + 1 as tree", "top as root", "path as path_above"), "tree").select(
        "tree", F.col("place").alias("block"), "size", F.col("top").alias("subroot"), "root", F.concat("path", "path_above").alias("path")
    )
    return placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_prove_block, _PROOFS)
