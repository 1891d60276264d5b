"""Near-duplicates and repeated passages against brute force."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import near_duplicates, repeated_passages
from cartwheel.llm.components import components

DRAW = random.Random(8)
WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with exact copies, edited copies, nulls, ties and repeated rows."""
    base = [[DRAW.choice(WORDS) for _ in range(DRAW.choice((3, 60, 200)))] for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base[:12]:
        for _ in range(6):
            edited = list(b)
            for _ in range(DRAW.randrange(4)):
                edited[DRAW.randrange(len(edited))] = DRAW.choice(WORDS)
            texts.append(" ".join(edited).upper() if DRAW.random() < 0.2 else " ".join(edited))
    texts += [None, "", " \n", "é" * 150, "é" * 150 + "x", "a" * 400, texts[3], texts[3]]
    DRAW.shuffle(texts)
    return [*enumerate(texts), (0, texts[0])]


def _set(text, size):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    found = [w for w in found if w]
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(spark, rows, size):
    sets = {k: _set(t, size) for k, t in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, component_id int")
    found = near_duplicates.groups(docs, words=size).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(k, len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_one_row_of_each_group_is_kept(spark):
    # Made-up texts; ids are repeated or missing.
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (2, f"{one} x"), (2, two), (None, three), (None, three), (None, f"{three} x"), (None, four), (3, four), (4, ""), (4, ""), (5, ""), (None, None), (None, None)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, _row string")
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, (r.text or "").removesuffix(" x")) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, one), (2, two), (None, three), (3, four), (4, ""), (5, ""), (None, "")], key=str)


def test_removed_bytes_equal_brute_force(spark, rows):
    seen, want = set(), {}
    for key, text in dict(rows).items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[key] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, id string")
    found = repeated_passages.report(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want


def test_large_groups_are_merged_over_blocks(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in repeated_passages.report(docs).collect()}
    monkeypatch.setattr(repeated_passages, "BLOCK_RUNS", 2)
    assert {tuple(r) for r in repeated_passages.report(docs).collect()} == whole


def test_texts_without_ids_look_for_their_own_anchors_only(spark, monkeypatch):
    # Made-up texts: each shares a passage with one other, and none has an id.
    passages = [" ".join(DRAW.choice(WORDS) for _ in range(60)) for _ in range(30)]
    docs = spark.createDataFrame([(None, f"{end} {p}") for p in passages for end in "xy"], "doc_id long, text string")
    held, original = [], repeated_passages._repeated_runs

    def watched(texts):
        held.extend(r.n for r in texts.selectExpr("size(anchors) n").collect())
        return original(texts)

    monkeypatch.setattr(repeated_passages, "_repeated_runs", watched)
    found = repeated_passages.report(docs).collect()
    assert len(held) == 60 and max(held) < 30
    assert sum(r.n_removed > 0 for r in found) == 30


def test_merge_parts_follow_the_windows(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in repeated_passages.report(docs).collect()}
    sizes, original = [], repeated_passages._merged

    def watched(blocks):
        sizes.extend(r.n for r in blocks.where("not repeats").groupBy("part").agg(F.expr("sum(length(places)) div 24 n")).collect())
        return original(blocks)

    monkeypatch.setattr(repeated_passages, "_merged", watched)
    monkeypatch.setattr(repeated_passages, "BLOCK_RUNS", 2)
    monkeypatch.setattr(repeated_passages, "MERGE_WINDOWS", 20)
    assert {tuple(r) for r in repeated_passages.report(docs).collect()} == whole
    assert len(sizes) > 8 and max(sizes) < 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.groups(docs).count() == repeated_passages.report(docs).count() == 0


def test_a_small_graph_stays_in_few_parts(spark):
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = components(spark.createDataFrame([(1, 2), (3, 2), (4, 3), (9, 8)], "a long, b long"))
        assert found.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
