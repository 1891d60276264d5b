"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. The trie is built by *truncation peeling*, from the longest
sequences up: at each depth, conversations that end there merge with the nodes
that survive from below, every node found is complete, and dropping its last turn
hands it to its parent one level up.

A conversation travels as its path, :data:`STEP` bytes per turn: a running digest
of all turns so far and the size of the last text. Dropping a turn is thus cutting
the path. Equal conversations merge before the first round, and every level
aggregates before it shuffles, so a beginning that a third of all conversations
share is no burden. Deep levels are sparse: beginnings of a depth at which each has
few conversations are peeled down to there in one task each.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

#: Bytes of a path per turn: 16 of the digest, 8 of the text's size.
STEP = 24
#: Most distinct conversations, and turns, that are peeled together in one task.
GROUP_CONVS, GROUP_TURNS = 1024, 1 << 18
#: Ids are hashed in pieces of about this many characters.
PIECE_CHARS = 1 << 16

_PATHS = "conv_id long, path binary"
_PIECES = "path binary, first long, n_convs long, ids string"
_ENDED = "path binary, conv_id long, n_convs long, ends_sha256 string"
_NODES = "node binary, parent binary, up binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NO_IDS = hashlib.sha256().hexdigest()


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of conversations whose turns come in order."""
    conv_id, path, digest = None, bytearray(), b""
    for batch in batches:
        out = []
        for at, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size")), strict=True):
            if at != conv_id:
                if conv_id is not None:
                    out.append((conv_id, bytes(path)))
                conv_id, path, digest = at, bytearray(), b""
            if turn is not None:
                digest = hashlib.sha256(digest + turn).digest()[:16]
                path += digest + size.to_bytes(8, "big")
        yield _table(out, _PATHS)
    if conv_id is not None:
        yield _table([(conv_id, bytes(path))], _PATHS)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation, see :func:`build`."""
    order = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), order.alias("t")).select(
        "conv_id", F.col("t.turn").alias("turn"), F.col("t.role").alias("role"), F.octet_length("t.text").cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.octet_length("t.role"), F.lit(":"), "t.role", "t.text"), 256)).alias("digest"),
    )
    if conversations is not None:
        none = F.lit(None)
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("long").alias("size"), none.cast("binary").alias("digest")))
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.select("conv_id", "digest", "size").mapInArrow(_chain, _PATHS)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the sorted ids of equal conversations."""
    path, ids, length = None, [], 0
    piece = lambda: (path, ids[0], len(ids), ",".join(map(str, ids)))
    for batch in batches:
        out = []
        for at, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if at != path or length > PIECE_CHARS:
                if ids:
                    out.append(piece())
                path, ids, length = at, [], 0
            ids.append(conv_id)
            length += len(str(conv_id)) + 1
        yield _table(out, _PIECES)
    if ids:
        yield _table([piece()], _PIECES)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of equal conversations, piece by piece."""
    path, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        out = []
        for at, low, count, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != path:
                if path is not None:
                    out.append((path, first, n, digest.hexdigest()))
                path, first, n, digest = at, low, 0, hashlib.sha256()
            digest.update((("," if n else "") + ids).encode())
            n += count
        yield _table(out, _ENDED)
    if path is not None:
        yield _table([(path, first, n, digest.hexdigest())], _ENDED)


def _peel(rows: pa.Table) -> pa.Table:
    """All nodes deeper than ``floor`` of conversations that share their first ``floor`` turns."""
    floor = rows["floor"][0].as_py()
    levels: defaultdict[int, dict[bytes, list]] = defaultdict(dict)
    for path, conv_id, n, ends in zip(*(rows[c].to_pylist() for c in ("path", "conv_id", "n_convs", "ends_sha256")), strict=True):
        levels[len(path) // STEP][path] = [conv_id, n, 0, 0, 0, ends]
    out = []
    for depth in range(max(levels), floor, -1):
        for path, (conv_id, n, children, leaves, saved, ends) in levels.pop(depth, {}).items():
            leaves, saved = leaves or 1, saved + (n - 1) * int.from_bytes(path[-8:], "big")
            up = path[:-STEP]
            out.append((path[-STEP:], up[-STEP:], up if depth == floor + 1 else None, depth, conv_id, n, children, leaves, saved, ends))
            if depth > floor + 1:
                parent = levels[depth - 1].setdefault(up, [conv_id, 0, 0, 0, 0, _NO_IDS])
                parent[:5] = min(parent[0], conv_id), parent[1] + n, parent[2] + 1, parent[3] + leaves, parent[4] + saved
    return pa.Table.from_batches([_table(out, _NODES)])


def _level(ended: DataFrame, deeper: DataFrame, depth: int) -> DataFrame:
    """Nodes of one depth, from conversations that end there and nodes one turn deeper."""
    ends = ended.where(F.length("path") == depth * STEP).selectExpr("path", "conv_id", "n_convs", "0L as n_children", "0L as n_leaves", "0L as saved_tokens", "ends_sha256")
    alive = deeper.selectExpr("up as path", "conv_id", "n_convs", "1L as n_children", "n_leaves", "saved_tokens", "cast(null as string) as ends_sha256")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = ends.unionByName(alive).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *total, F.max("ends_sha256").alias("ends_sha256"))
    size = "coalesce(cast(conv(hex(substring(path, -8)), 16, 10) as bigint), 0)" if depth else "0L"
    cut = max(0, depth - 1) * STEP
    return merged.selectExpr(
        f"substring(path, -{STEP}) as node", f"substring(path, 1, {cut}) as up", f"substring(path, {max(1, cut - STEP + 1)}, {min(cut, STEP)}) as parent",
        f"{depth}L as depth", "conv_id", "n_convs", "n_children", "greatest(n_leaves, 1L) as n_leaves", f"saved_tokens + (n_convs - 1) * {size} as saved_tokens", f"coalesce(ends_sha256, '{_NO_IDS}') as ends_sha256",
    )


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list ids, so
    that those without turns count too. Returns per node:

    * ``conv_id`` (its smallest member), ``depth`` (the root has 0) and
      ``parent_conv_id`` (null for the root), which together name the node;
    * ``n_convs`` (members), ``n_children``, ``n_leaves`` (in its subtree);
    * ``saved_tokens``: bytes of text that need not be processed again if every
      node of the subtree is processed once for all its members;
    * ``ends_sha256``: digest of the ids, ascending and joined by commas, of the
      conversations that end here.

    Turns are ordered by ``turn``, a null first, then by role and text. Null roles
    and texts are empty, repeated rows are turns of their own, rows without a
    ``conv_id`` are left out, and other columns are ignored. An empty table has no
    nodes. Each depth at which some beginning has many conversations takes a round.
    A single conversation may have some ten thousand turns: its path is a row.
    """
    pieces = paths(turns, conversations).transform(cut_lineage).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    hashed = pieces.select("path", "conv_id").mapInArrow(_join_ids, _PIECES).repartition("path").sortWithinPartitions("path", "first")
    ended = cut_lineage(hashed.mapInArrow(_hash_ids, _ENDED))
    floor, fits = 0, False
    while not fits:  # the depth from which on every beginning has few conversations
        floor = max(1, 2 * floor)
        below = ended.where(F.length("path") > floor * STEP).withColumn("start", F.expr(f"substring(path, 1, {floor * STEP})"))
        held = below.groupBy("start").agg(F.count("*").alias("convs"), F.sum(F.length("path") / STEP).alias("turns"))
        fits = held.where(f"convs > 1 and (convs > {GROUP_CONVS} or turns > {GROUP_TURNS})").isEmpty()
    level = cut_lineage(below.withColumn("floor", F.lit(floor)).groupBy("start").applyInArrow(_peel, _NODES))
    levels, level = [level], level.where("up is not null")
    for depth in range(floor, -1, -1):
        level = cut_lineage(_level(ended, level, depth))
        levels.append(level)
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    parents = nodes.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["parent", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
