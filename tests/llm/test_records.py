"""Chats, archives, neighbours, licences and quality."""

import math
import random

import numpy as np
import pytest

from cartwheel.llm import chat, licenses, neighbours, quality_classifier, quality_rules, warc

DRAW = random.Random(2)


def test_chat_events_fold_into_messages(spark):
    # Made-up chat turns.
    log = [
        (1, 0, 0, "message", "user", "hi \\### x </turn>"),
        (1, 1, 1, "message", "assistant", None), (1, 1, 2, "delta", None, "wro"), (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "right"),
        (1, 0, 5, "edit", None, "hello\\"),
        (2, 0, 0, None, None, None),
    ]
    turns = chat.render(spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string"))
    read = {(r.conv_id, r.turn): chat.read_turns(r.formatted) for r in turns.collect()}
    assert read == {(1, 0): [("user", "hello\\")], (1, 1): [("assistant", "right")], (2, 0): [("", "")]}
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.digests(turns).collect()} == {(1, 2, 5), (2, 1, 0)}


def test_chat_template_is_reversible():
    parts = ["\\", "###", "#", "</turn>", "\n", ": ", "a", "é"]
    for _ in range(2000):
        turns = [tuple("".join(DRAW.choice(parts) for _ in range(DRAW.randrange(8))) for _ in range(2)) for _ in range(3)]
        assert chat.read_turns("".join(chat.format_turn(*t) for t in turns)) == turns


def test_archives_round_trip(spark, tmp_path):
    pages = [(k, f"http://a/{k}", DRAW.choice([None, "", "<p>é", "x" * 3000])) for k in range(60)] + [(7, "again", "only here")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = warc.new_folder(f"file://{tmp_path}")
    manifest = warc.write(table, folder, least_bytes=4, file_bytes=500).collect()
    assert len(manifest) > 1 and sum(r.records for r in manifest) == len(pages)
    last = {}
    for k, _, html in pages:
        last[html or ""] = max(k, last.get(html or "", -1))
    want = {(k, len((h or "").encode()), last[h or ""] if len((h or "").encode()) >= 4 and last[h or ""] != k else None) for k, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.refers_to) for r in warc.read(spark, folder).collect()} == want
    none = warc.new_folder(f"file://{tmp_path}")
    assert warc.write(table.limit(0), none).count() == warc.read(spark, none).count() == 0


def test_neighbours_of_a_small_table_are_exact(spark):
    vectors = [(k, [DRAW.gauss(0, 1) for _ in range(8)]) for k in range(300)] + [(300, [0.0] * 8), (301, None), (302, [math.nan] * 8)]
    vectors += [(400 + k, vectors[0][1]) for k in range(15)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    good = {k: v for k, v in vectors if v and any(v) and not math.isnan(v[0])}
    got = {}
    for r in neighbours.search(table, table.where("vec_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = {q: [k for _, k in sorted((math.dist(good[q], v), k) for k, v in good.items() if k != q)[:5]] for q in good if q % 100 == 0}
    assert got == want
    assert neighbours.search(table.limit(0), table).count() == 0


def test_neighbours_by_index_over_blocks_and_chunks(spark, monkeypatch):
    # Small parts, so that the index picks a fifth of each block and queries meet several blocks.
    for name, value in {"BLOCK_ROWS": 1000, "CHUNK_QUERIES": 20, "LEAST_COMPARED": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    numbers = np.random.default_rng(4)
    points = numbers.normal(size=(4000, 24))
    points[3000:3300] = points[0]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(points.tolist())], "vec_id long, vector array<double>")
    rows = neighbours.search(table, table.where("vec_id % 50 = 0"), compared=0.2).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        assert r.score == pytest.approx(math.dist(points[r.query_id], points[r.vec_id]), abs=1e-12)
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 4000, 50)) and all(f == sorted(f) and len(f) == 10 for f in found.values())
    hits = 0
    for q, near in found.items():
        apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = sorted((a, k) for k, a in enumerate(apart.tolist()) if k != q)[:10]
        hits += len({k for _, k in best} & {k for _, k in near})
    assert hits >= 0.9 * 10 * len(found)
    assert [k for _, k in found[3050]] == [0, *range(3000, 3009)]


def test_licences_by_phrase_and_by_edited_notice(spark):
    notice = next(iter(licenses.NOTICES)).split()
    texts = [None, "", "Under the MIT-license, under the mit license", "under the mit", "x " + " ".join(notice[:8] + ["new"] + notice[8:])]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(found[k].n_base, found[k].first_word, found[k].last_word, found[k].base_labels, found[k].labels) for k in range(5)] == [
        (0, None, None, "", ""), (0, None, None, "", ""), (2, 0, 4, "mit", "mit"), (0, None, None, "", ""), (0, None, None, "", "mit"),
    ]


def test_a_repeated_part_of_a_notice_is_no_notice(spark):
    # Made-up photo credits.
    credits = " ".join(f"Creative Commons Attribution {name}" for name in "ann bob cem dee eli fay gus hal".split())
    notice = next(text for text, label in licenses.NOTICES.items() if label == "cc-by-nc")
    docs = spark.createDataFrame([(0, credits), (1, f"{credits} {notice}")], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan(docs).collect()}
    assert found == {0: ("", 1 / 12), 1: ("cc-by-nc", 1.0)}


def test_quality_models_tell_junk_from_text(spark):
    syllables = ["an", "the", "tion", "ou", "re", "ing", "st", "ble", "or", "ea"]
    word = lambda: "".join(DRAW.choice(syllables) for _ in range(DRAW.randrange(1, 4)))
    good = [" ".join(word() for _ in range(150)) + "." for _ in range(300)]
    bad = [" ".join(word().upper() + "!!" for _ in range(150)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(good + bad), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(360) if k % 3], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(docs, model).collect()}
    held = [k for k in range(360) if k % 3 == 0]
    assert sum((scores[k] >= 0.5) == (k < 300) for k in held) >= 0.95 * len(held) and scores[None] == 0
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert all(kept[k] == (k < 300) for k in range(360)) and not kept[None]
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.keep_good(docs).count() == 300


@pytest.mark.parametrize("share", [5, 10, 20, 33, 50])
def test_a_source_that_fails_one_rule_only_is_kept(share):
    # Made-up votes: clean text, a source such as code, and junk with four bad votes.
    junk = ["bbbbggg", "gbbbbgg", "ggbbbbg", "gggbbbb"]
    found = quality_rules.posterior({"ggggggg": 100 * (95 - share), "ggbgggg": 100 * share} | dict.fromkeys(junk, 125))
    assert found["ggggggg"] > 0.9 and found["ggbgggg"] > 0.9 and all(found[j] < 0.1 for j in junk)


def test_rules_that_blame_every_document_or_none():
    assert quality_rules.posterior({"ggbgggg": 100})["ggbgggg"] > 0.9
    assert all(0 <= p <= 1 for p in quality_rules.posterior({}).values())
