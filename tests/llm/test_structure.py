"""Manifests, conversation prefixes and main texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import main_text, merkle, prefix_trie

DRAW = random.Random(3)
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and per node its siblings (before, after) from the bottom up."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [sha("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
    return nodes[0], paths


def test_subtrees_of_any_size_swap_their_roots(spark):
    sizes = [1, 2, 8, 9, 57, 64, 65, 73, 449, 513]
    rows = [(t, k, n, sha(f"{t} {k}")) for t, n in enumerate(sizes) for k in range(n)]
    found = merkle.climb(spark.createDataFrame(rows, "tree long, place long, count long, node string")).collect()
    got = {(r.tree, r.place): (r.top, [(s.before, s.after) for s in r.path]) for r in found}
    assert len(got) == len(found) == len(rows)
    for t, n in enumerate(sizes):
        root, paths = tree([sha(f"{t} {k}") for k in range(n)])
        assert all(got[t, k] == (root, paths[k]) for k in range(n))


def test_proofs_equal_plain_hashing_and_find_altered_rows(spark):
    texts = {None: 3, "de": 1, "en": 4097, "fr": 12, "é": 9}
    rows = [(k, lang, f"Text {k % 50}") for lang, n in texts.items() for k in DRAW.sample(range(n), n)] + [(0, "fr", "Text 0"), (None, "fr", None)]
    table = spark.createDataFrame(rows, "row_id long, tree string, text string").withColumn("extra", F.lit(1))
    leaf = lambda text: merkle.leaf_digest(F.col("row_id"), F.col("tree"), text)
    found = merkle.prove(table.select("*", leaf(F.col("text")).alias("leaf"), leaf(F.when(F.col("row_id") == 7, F.lower("text")).otherwise(F.col("text"))).alias("claim")))
    got = sorted((str(r.row_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found.collect())
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = {}
    for k, lang, text in rows:
        by_lang.setdefault(lang, []).append((k is not None, k or 0, sha(shown(k) + shown(lang) + shown(text)), k))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(by_lang[lang], key=lambda r: r[:3])]) for lang in order]
    root, above = tree([top for top, _ in trees])
    want = []
    for lang, (subroot, paths), upper in zip(order, trees, above, strict=True):
        for (_, _, leaf, k), path in zip(sorted(by_lang[lang], key=lambda r: r[:3]), paths, strict=True):
            want.append((str(k), leaf, subroot, root, sha("".join(a + b for a, b in path + upper)), k != 7))
    assert got == sorted(want)
    assert merkle.prove(table.limit(0).selectExpr("*", "'' as leaf", "'' as claim")).count() == 0


def plain_trie(conversations):
    """Rows of the trie from complete conversations."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in held if len(conversations[c]) == len(node))))
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), sum(len(m) == len(node) + 1 for m in below), len(leaves), saved, sha(ends)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("together", [prefix_trie.GROUP_CONVS, 3])
def test_prefixes_equal_a_plain_trie(spark, monkeypatch, together):
    monkeypatch.setattr(prefix_trie, "GROUP_CONVS", together)
    # Made-up chat turns.
    turn = lambda: (DRAW.choice(["user", "assistant", ""]), DRAW.choice(["a", "é", "", "a b"]))
    talks = {c: [turn() for _ in range(DRAW.choice([1, 2, 3, 5]))] for c in range(-5, 60)}
    talks |= {c: [("user", "hi")] * 20 + [turn()] for c in range(100, 110)} | {c: [("user", "hi")] * 3 for c in range(200, 230)} | {300: [], 301: []}
    rows = [(c, k or None, r or None, t or None, 0) for c, turns in talks.items() for k, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost", 0)]
    table = spark.createDataFrame(DRAW.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted(map(tuple, prefix_trie.build(table, ids).collect()), key=str) == plain_trie(talks)
    assert prefix_trie.build(table.limit(0)).count() == 0


def test_ids_of_many_equal_conversations_are_hashed_in_order(spark):
    table = spark.range(30_000).selectExpr("id as conv_id", "0 as turn", "'user' as role", "'hi' as text")
    found = {r.depth: r.ends_sha256 for r in prefix_trie.build(table).collect()}
    assert found == {0: sha(""), 1: sha(",".join(map(str, range(30_000))))}


PAGES = {
    None: "",
    "": "",
    "<p>one<p>two": "one two",
    "a &lt;b&gt;&nbsp;c<br>d<!-- x --> e<!-- open": "a <b> c d e",
    "<script>var t='<p>no</p>';</script><b>bo</b>ld": "bold",
    # Notices, comments, menus, a form and a sidebar around a short article in two parts.
    "<body class='has-sidebar'><header><h1>Site</h1></header><div class='cookie-notice'>We use cookies, many, many, of them, all day</div>"
    "<div><h2>News</h2><p>First, <a href='x'>part</a></p></div><div><p>Second, part</p></div><ul class='menu'><li><a>Home</a></ul>"
    "<form>Name, please</form><div id='comments'><p>Great, great, great, great text, really</p></div><aside>Also, this</aside><footer>(c)</footer>": "News First, part Second, part",
    "<article><header><h1>Title</h1></header><section><p>a</p></section><section><p>b</p></section></article><p>not this": "Title a b",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a b c d",
}


def test_main_text_of_pages(spark):
    rows = [(k, "u", page, "clash") for k, page in enumerate(PAGES)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [r.text for r in found] == list(PAGES.values())
    assert [r.n_chars for r in found] == [len(t) for t in PAGES.values()]


def test_broken_and_very_long_pages():
    for page in ("<" * 100_000, "<div " * 100_000, '<a b="' * 100_000, "<div>" * 50_000 + "x", "<!--" * 50_000):
        main_text.main_text(page)
    assert main_text.main_text("<p>" + "word " * 2_000_000) == ("word " * 2_000_000).strip()
