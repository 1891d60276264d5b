"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes *good*, *bad* or abstains.
No labels are needed: expectation-maximisation over the votes of all documents
estimates how often each rule votes either way on good and on bad documents,
and from that the probability that a document is good. A rule that rarely
blames good text thus counts for much, and one vote need not decide.

The estimate only needs how often each combination of votes occurs, a table
bounded by the number of rules, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.llm.text import byte_set, lean, mix, prefix_hash, shingles, slices, span_hash, words
from cartwheel.session import cut_lineage

#: Each rule: bad from the first condition on, good by the second, else it abstains.
RULES = {
    "length": ("n_words < 50", "n_words >= 80"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines", "n_lines >= 3 and n_dup_lines <= 0.05 * n_lines"),
    "repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "stutter": ("n_stutters > 0.2 * n_words", "n_stutters <= 0.05 * n_words"),
    "capitals": ("n_capitals > 0.5 * word_chars", "n_capitals <= 0.2 * word_chars"),
}

#: Share of good documents that a rule is expected to blame.
FALSE_BLAME = 0.002
#: Share of all documents that a rule is expected to blame rightly, at most.
JUNK = 0.1

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITALS = byte_set("41-5A")


def _first_and_repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item is its text's first of its value, and whether the value recurs there."""
    _, first, which, count = np.unique(mix(owner.astype(np.uint64)) ^ hashes, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(hashes), dtype=bool)
    leads[first] = True
    return leads, (count > 1)[which]


def _count(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The values of ``_COUNTS``, a row per text."""
    n = len(offsets) - 1
    found = words(data, offsets)
    sums = prefix_hash(data)
    hashes = span_hash(sums, found.starts, found.ends)
    owner = np.repeat(np.arange(n), np.diff(found.first))
    per_text = lambda where: np.bincount(where, minlength=n)

    windows = shingles(hashes, 3)
    whole = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, dtype=bool)
    covered = np.zeros(len(hashes), dtype=bool)
    if whole.any():
        at = np.flatnonzero(whole)
        again = at[_first_and_repeated(owner[at], windows[at])[1]]
        for k in range(3):
            covered[again + k] = True
    stutter = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))

    newline = data == 0x0A
    opens = np.unique(np.r_[offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(newline) + 1])
    opens = opens[opens < len(data)]
    closes = np.r_[opens[1:], len(data)]
    closes = closes - newline[closes - 1] if len(opens) else closes[:0]
    filled = np.searchsorted(found.starts, closes) > np.searchsorted(found.starts, opens)
    opens, closes = opens[filled], closes[filled]
    line_owner = np.searchsorted(offsets, opens, side="right") - 1
    leads, _ = _first_and_repeated(line_owner, span_hash(sums, opens, closes))

    totals = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
    spaces = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    letters = np.zeros(n, dtype=np.int64)
    np.add.at(letters, owner, spaces[found.ends] - spaces[found.starts])
    return np.c_[
        np.diff(found.first), letters, totals(_SYMBOLS[data]), per_text(line_owner), per_text(line_owner[~leads]),
        per_text(owner[covered]), per_text(owner[stutter]), totals(_CAPITALS[data]),
    ]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
@lean
def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Word, symbol, line and repetition counts of a text; all 0 for null and empty texts.

    Words are runs without white space. ``word_chars`` counts their code points,
    ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in three-word windows that occur twice or more, and
    ``n_stutters`` words equal to the one before.
    """
    for batch in batches:
        parts = [_count(data, offsets) for _, data, offsets in slices(batch)]
        table = np.concatenate(parts) if parts else np.zeros((0, len(_COUNTS)), dtype=np.int64)
        yield pa.StructArray.from_arrays([pa.array(c) for c in table.T.astype(np.int64)], list(_COUNTS))


def votes(counts: str) -> Column:
    """One character per rule, from the struct column ``counts``: b(ad), g(ood) or - (abstains)."""
    named = lambda rule: " ".join(f"{counts}.{w}" if w in _COUNTS else w for w in rule.split())
    return F.concat(*[F.expr(f"case when {named(bad)} then 'b' when {named(good)} then 'g' else '-' end") for bad, good in RULES.values()])


def posterior(counts: dict[str, int], steps: int = 200) -> dict[str, float]:
    """Probability of being good for every combination of votes, by expectation-maximisation.

    Starts from the guess that documents with a bad vote are bad. Votes alone
    can't tell junk that only one rule sees from good text of a kind that this
    rule misjudges, so each rule's rate of blaming good documents has a strong
    prior: it is low for rules that blame few documents, and what a rule blames
    beyond :data:`JUNK` is expected to be good. The rates for bad documents have a
    weak prior. Combinations that never occur are included.
    """
    n_rules = len(RULES)
    patterns = ["".join(p) for p in product("bg-", repeat=n_rules)]
    weight = np.array([counts.get(p, 0) for p in patterns], dtype=float)
    bad, good = (np.array([[v == kind for v in p] for p in patterns], dtype=float) for kind in "bg")
    probability = np.where(bad.any(axis=1), 0.05, 0.95)
    total = max(1.0, weight.sum())
    blame = weight @ bad / np.maximum(1.0, weight @ (bad + good))
    expected = np.clip((blame - JUNK) / (1 - JUNK), FALSE_BLAME, 1 - FALSE_BLAME)
    for _ in range(steps):
        log_odds = np.zeros(len(patterns))
        for share, sign, prior, strength in ((weight * probability, 1, expected, 10 * total), (weight * (1 - probability), -1, 0.3, max(1.0, 0.01 * total))):
            blamed = (share @ bad + strength * prior) / (share @ (bad + good) + strength)
            log_odds += sign * (np.log((share.sum() + 1) / (weight.sum() + 2)) + bad @ np.log(blamed) + good @ np.log(1 - blamed))
        updated = 1 / (1 + np.exp(-log_odds))
        if np.abs(updated - probability).max() < 1e-9:
            break
        probability = updated
    return dict(zip(patterns, probability.tolist(), strict=True))


def _failed(counts: str) -> Column:
    return F.expr(f"{counts}.n_words < 50 or 100 * {counts}.n_repeat_words > 50 * {counts}.n_words")


def judge(docs: DataFrame) -> DataFrame:
    """Counts, votes and verdict of every document.

    Returns ``doc_id``, the counts of :func:`measure`, ``base_failed`` (fewer
    than 50 words, or more than half of them repeated), ``votes``,
    ``probability`` (of being good) and ``kept``: not failed, and more likely
    good than bad. Repeated rows give repeated results.
    """
    measured = cut_lineage(docs.select("doc_id", measure("text").alias("counts")).withColumn("votes", votes("counts")))
    tally = {r.votes: r["count"] for r in measured.groupBy("votes").count().collect()}
    table = docs.sparkSession.createDataFrame([*posterior(tally).items()], "votes string, probability double")
    judged = measured.join(F.broadcast(table), "votes", "left").withColumn("base_failed", _failed("counts"))
    return judged.select("doc_id", "counts.*", "base_failed", "votes", "probability", (~F.col("base_failed") & (F.col("probability") >= 0.5)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns and no shuffle of texts."""
    tally = {r.votes: r["count"] for r in docs.select(measure("text").alias("counts")).groupBy(votes("counts").alias("votes")).count().collect()}
    good = [p for p, probability in posterior(tally).items() if probability >= 0.5]
    counts = "_quality_counts"
    while counts in docs.columns:
        counts += "_"
    return docs.withColumn(counts, measure("text")).where(~_failed(counts) & votes(counts).isin(good)).drop(counts)
