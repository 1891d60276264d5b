"""The whole preparation of a small corpus, and removal of repeated passages."""

import os
import random

import corpus_pipeline
from cartwheel.llm import repeated_passages
from cartwheel.session import output_path

DRAW = random.Random(8)
SYLLABLES = ["an", "the", "tion", "ou", "re", "ing", "st", "ble", "or", "ea"]


def prose(words):
    return " ".join("".join(DRAW.choice(SYLLABLES) for _ in range(DRAW.randrange(1, 4))) for _ in range(words)) + "."


def test_a_corpus_is_filtered_deduplicated_and_packed(spark, tmp_path):
    good = [prose(150) for _ in range(200)]
    # Made-up junk: shouted words.
    junk = [prose(150).upper().replace(" ", "!! ") for _ in range(60)]
    shared = prose(80)
    rows = [*enumerate(good + junk), (300, good[0]), (301, good[1] + " x"), (302, None), (303, ""), (None, prose(150)), (304, f"{prose(90)} {shared}"), (305, f"{prose(90)} {shared}")]
    spark.createDataFrame([(k, t, "en", 0) for k, t in rows], "doc_id long, text string, lang string, _kept int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(260)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = set(os.listdir(output_path(spark))) if os.path.exists(output_path(spark)) else set()
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & {*range(200, 260), 300, 301, 302, 303} and {304, 305, None} <= kept and len(kept & set(range(200))) > 190
    made = next(d for d in set(os.listdir(output_path(spark))) - before if d.startswith("corpus-"))
    assert sorted(os.listdir(output_path(spark, made))) == ["documents", "sequences"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(output_path(spark, made, "documents")).where("doc_id >= 304").collect()}
    assert shared in texts[304] and shared[10:-10] not in texts[305]


def test_repeated_passages_leave_other_columns_alone(spark):
    passage = "é" + prose(40)
    rows = [(1, passage + "a", "x", 5), (2, "b" + passage + "c", None, None), (3, None, "y", 6), (4, passage + "a", "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _kept string, _id int")
    found = repeated_passages.without_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, passage + "a", "x", 5), (2, "bc", None, None), (3, None, "y", 6)]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0
