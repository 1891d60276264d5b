"""Encoding against the tokenizer library, and packing."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe, near_duplicates, packing, quality_rules

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "t", "12", "é", "🙂", "!", "<|endoftext|>", "的"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(300)]
    unsplit = ["a" * 3000, "ab" * 700, "".join(draw.choice("abcdefgh") for _ in range(6000))]
    return [None, "", " ", "it's we'll", *unsplit, *mixed]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = bpe.encode(docs, PATH)
    library = Tokenizer.from_file(PATH)
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r.doc_id: list(r.ids) for r in tokens.collect()} == want
    assert {r.doc_id: r.text for r in bpe.decode(tokens, PATH).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_packing_keeps_every_token_and_all_limits(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts), (1, ""), (None, "x y")], "doc_id long, text string")
    rows = packing.pack(docs, PATH, tokens=64, documents=5, attention=3000, group_pieces=100).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert len(held) <= 5 and sum(r.length**2 for r in held) <= 3000
    library = Tokenizer.from_file(PATH)
    assert sum(r.length for r in rows) == sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, PATH).count() == packing.pack(docs, PATH).count() == 0


def alike_words():
    """Two words of 1,024 letters whose hashes modulo any power of two collide."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_words_that_collide_modulo_powers_of_two_stay_apart(spark):
    one, two = alike_words()
    docs = spark.createDataFrame([(0, f"{one} {two} {one}"), (1, one), (2, two), (3, f"{one}\n{two}")], "doc_id long, text string")
    library = Tokenizer.from_file(PATH)
    ids = {r.doc_id: r.ids for r in bpe.encode(docs, PATH).collect()}
    assert ids == {r.doc_id: library.encode(r.text, add_special_tokens=False).ids for r in docs.collect()}
    pieces = {r.doc_id: r.ids_crc32 for r in packing.cut(docs, PATH, tokens=1 << 20).collect()}
    assert pieces[1] != pieces[2]
    assert {r.doc_id: r.component_id for r in near_duplicates.groups(docs.where("doc_id in (1, 2)")).collect()} == {1: 1, 2: 2}
    assert {r.doc_id: r.n_dup_lines for r in quality_rules.judge(docs.where("doc_id = 3")).collect()} == {3: 0}
