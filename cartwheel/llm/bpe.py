"""Byte-level BPE encoding and decoding of whole texts.

:func:`encode` turns a text column into token ids exactly as the tokenizer file
defines them, and :func:`decode` turns ids back into text. The work is done per
Arrow batch on whole columns of words:

* Texts are cut into pre-tokens (contractions, letters, digits, symbols, white
  space) with array operations over code points.
* Words seen before come from a fixed-size table in each Python worker; all new
  words of a slice are merged together, one merge per word and step.
* Long unsplit text is encoded by *tree concatenation*: leaves of
  :data:`LEAF_BYTES` bytes are encoded side by side, then neighbours are joined
  level by level. A join re-encodes a window around the seam and widens it until
  the tokens next to the window agree with it on both sides. Two tokens agree if
  their joint text encodes to exactly these two; a sequence in which all
  neighbours agree is the one encoding of its text.

Null and empty texts have no ids. A text that contains a special token's string
gets that token's id in its place, as the tokenizer library does by default.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.text import lean, prefix_hash, slices, span_hash

#: Longest piece of unsplit text that is merged in one go.
LEAF_BYTES = 64
#: Slots of a worker's table of words, and the most tokens of a word kept there.
_SLOT_BITS = 20
_WIDTH = 8

_NONE = np.int64(1) << 62
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4


def _code_point_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            low, high = ord(found[0][0]), ord(found[0][-1])
            table[low : high + 1] = kind
    return table


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in character of each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE tokenizer, built from the JSON text of its file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = _byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, at in vocab.items():
            if token not in self.special:
                self.token_bytes[at] = bytes(alphabet[c] for c in token)
        for token, at in self.special.items():
            self.token_bytes[at] = token.encode()
        self.byte_id = np.array([vocab[c] for c in sorted(alphabet, key=alphabet.get)], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 24) | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._classes = _code_point_classes()
        self._special_pattern = re.compile("|".join(map(re.escape, self.special)).encode()) if self.special else None
        self._known = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self._known_ids = np.zeros((1 << _SLOT_BITS, _WIDTH), dtype=np.int32)
        self._known_count = np.zeros(1 << _SLOT_BITS, dtype=np.uint8)

    # -- merging ---------------------------------------------------------

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 24) | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NONE)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode short pieces of unsplit text, all at once: ids end to end, and bounds."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = self.byte_id[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        rank = np.full(len(ids), _NONE)  # of each id with the next one of its piece
        if len(ids):
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        finished = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            spot = np.where(rank == _NONE, _NONE, (rank << 32) | np.arange(len(ids)))
            best = np.minimum.reduceat(spot, first)
            done = np.repeat(best == _NONE, np.diff(np.r_[first, len(ids)]))
            finished.append((owner[done], ids[done]))
            keep = ~done
            best = best[best != _NONE]
            place = best & 0xFFFFFFFF
            ids[place] = self._merged[best >> 32]
            keep[place + 1] = False
            moved = np.cumsum(keep) - 1
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            place = moved[place]
            follows = place[place + 1 < len(ids)]
            follows = follows[owner[follows + 1] == owner[follows]]
            rank[place] = _NONE
            rank[follows] = self._ranks(ids[follows], ids[follows + 1])
            before = place[place > 0] - 1
            before = before[owner[before] == owner[before + 1]]
            rank[before] = self._ranks(ids[before], ids[before + 1])
        owners = np.concatenate([o for o, _ in finished] or [owner])
        order = np.argsort(owners, kind="stable")
        flat = np.concatenate([i for _, i in finished] or [ids])[order].astype(np.int32)
        return flat, np.r_[0, np.cumsum(np.bincount(owners, minlength=len(pieces)))]

    def _merge_each(self, pieces: list[bytes]) -> list[np.ndarray]:
        flat, bounds = self._merge(pieces)
        return np.split(flat, bounds[1:-1]) if pieces else []

    def _text(self, ids: np.ndarray) -> bytes:
        return b"".join([self.token_bytes[i] for i in ids.tolist()])

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """Tree concatenation of one long unsplit piece."""
        parts = self._merge_each([piece[k : k + LEAF_BYTES] for k in range(0, len(piece), LEAF_BYTES)])
        while len(parts) > 1:
            joined = self._join(parts[0::2], parts[1::2])
            parts = joined + parts[2 * len(joined) :]
        return parts[0]

    def _join(self, lefts: list[np.ndarray], rights: list[np.ndarray]) -> list[np.ndarray]:
        """Encodings of all concatenated pairs, by windows that grow where needed."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(rights)
        open_ = [(k, 2, 2) for k in range(len(rights))]
        while open_:
            cut = [(k, max(0, len(lefts[k]) - a), min(b, len(rights[k]))) for k, a, b in open_]
            middles = self._merge_each([self._text(lefts[k][low:]) + self._text(rights[k][:high]) for k, low, high in cut])
            seams, owners = [], []
            for (k, low, high), middle in zip(cut, middles, strict=True):
                if low:
                    seams.append((int(lefts[k][low - 1]), int(middle[0])))
                    owners.append((k, 0))
                if high < len(rights[k]):
                    seams.append((int(middle[-1]), int(rights[k][high])))
                    owners.append((k, 1))
            checked = self._merge_each([self.token_bytes[a] + self.token_bytes[b] for a, b in seams])
            wrong = {o for o, pair, ids in zip(owners, seams, checked, strict=True) if tuple(ids.tolist()) != pair}
            still = []
            for (k, a, b), (_, low, high), middle in zip(open_, cut, middles, strict=True):
                if (k, 0) in wrong or (k, 1) in wrong:
                    still.append((k, a * 2 if (k, 0) in wrong else a, b * 2 if (k, 1) in wrong else b))
                else:
                    out[k] = np.concatenate([lefts[k][:low], middle, rights[k][high:]])
            open_ = still
        return out

    # -- whole texts -----------------------------------------------------

    def _pre_tokens(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Starts of the pre-tokens in texts laid end to end at ``bounds``."""
        n = len(points)
        kind = self._classes[points]
        text_start = np.zeros(n + 1, dtype=bool)
        text_start[bounds] = True
        start = np.zeros(n + 1, dtype=bool)
        start[1:n] = kind[1:] != kind[:-1]
        start |= text_start
        # The last white space before other text stands alone, or leads the
        # next token if it is a plain space.
        head = np.flatnonzero(start[1:n] & ~text_start[1:n] & (kind[:-1] == _SPACE)) + 1
        start[head - 1] = True
        start[head[points[head - 1] == 0x20]] = False
        # An apostrophe that opens a token takes a contraction's letters along.
        quote = np.flatnonzero((points[:-1] == 0x27) & start[: n - 1] & (kind[1:] == _LETTER) & ~text_start[1:n])
        if len(quote):
            padded = np.r_[points, 0, 0]
            one, two = padded[quote + 1], padded[quote + 2]
            inside = ~text_start[np.minimum(quote + 2, n)]
            double = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
            single = np.isin(one, np.frombuffer(b"stmd", dtype=np.uint8))
            for found, size in ((quote[single], 2), (quote[double & ~single], 3)):
                start[found + 1] = False
                start[found + size] = True
        return np.flatnonzero(start[:n])

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, end to end, and the texts' bounds in them."""
        raw = data.tobytes()
        if self._special_pattern and self._special_pattern.search(raw):
            return self._encode_with_special(raw, offsets)
        return self._encode_plain(raw, data, offsets)

    def _encode_with_special(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts: list[bytes] = []
        slots: list[tuple[int, int]] = []  # (text, special id after the part or -1)
        for text in range(len(offsets) - 1):
            own, at = raw[offsets[text] : offsets[text + 1]], 0
            for found in self._special_pattern.finditer(own):
                parts.append(own[at : found.start()])
                slots.append((text, self.special[found[0].decode()]))
                at = found.end()
            parts.append(own[at:])
            slots.append((text, -1))
        joined = b"".join(parts)
        inner = np.r_[0, np.cumsum([len(p) for p in parts])]
        ids, bounds = self._encode_plain(joined, np.frombuffer(joined, dtype=np.uint8), inner)
        pieces, sizes = [], np.zeros(len(offsets) - 1, dtype=np.int64)
        for k, (text, special) in enumerate(slots):
            pieces.append(ids[bounds[k] : bounds[k + 1]])
            sizes[text] += len(pieces[-1])
            if special >= 0:
                pieces.append(np.array([special], dtype=np.int32))
                sizes[text] += 1
        return np.concatenate(pieces), np.r_[0, np.cumsum(sizes)]

    def _encode_plain(self, raw: bytes, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        leading = np.flatnonzero((data & 0xC0) != 0x80)  # byte place of each code point
        byte_at = np.r_[leading, len(data)]
        bounds = np.searchsorted(leading, offsets)
        starts = self._pre_tokens(points, bounds)
        ends = np.r_[starts[1:], len(points)]
        hashes = span_hash(prefix_hash(data), byte_at[starts], byte_at[ends])
        slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self._known[slot] != hashes)
        count = self._known_count[slot].astype(np.int64)
        rows = self._known_ids[slot]
        long_: dict[int, np.ndarray] = {}
        if len(missing):
            _, one, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            table, sizes, large = self._encode_words(raw, byte_at[starts[one]], byte_at[ends[one]])
            count[missing], rows[missing] = sizes[which], table[which]
            for k in np.flatnonzero(sizes[which] > _WIDTH):
                long_[int(missing[k])] = large[int(which[k])]
            # Of words that share a slot, one stays; long encodings aren't kept.
            keep = np.flatnonzero(sizes <= _WIDTH)
            at, last = np.unique(slot[one[keep]], return_index=True)
            keep = keep[last]
            self._known[at], self._known_count[at], self._known_ids[at] = hashes[one[keep]], sizes[keep], table[keep]
        ids_at = np.r_[0, np.cumsum(count)]
        mask = np.arange(_WIDTH) < np.where(count <= _WIDTH, count, 0)[:, None]
        if not long_:
            return rows[mask], ids_at[np.searchsorted(starts, bounds)]
        out = np.empty(ids_at[-1], dtype=np.int32)
        out[(ids_at[:-1, None] + np.arange(_WIDTH))[mask]] = rows[mask]
        for k, ids in long_.items():
            out[ids_at[k] : ids_at[k] + len(ids)] = ids
        return out, ids_at[np.searchsorted(starts, bounds)]

    def _encode_words(self, raw: bytes, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Encode distinct words: a row of ids each, their counts, and those longer than a row."""
        words = [raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)]
        unsplit = np.flatnonzero(high - low > LEAF_BYTES).tolist()
        large = {k: self._encode_long(words[k]) for k in unsplit}
        for k in unsplit:
            words[k] = b""
        flat, bounds = self._merge(words)
        sizes = np.diff(bounds)
        for k in np.flatnonzero(sizes > _WIDTH).tolist():
            large[k] = flat[bounds[k] : bounds[k + 1]]
        table = np.zeros((len(words), _WIDTH), dtype=np.int32)
        fits = sizes <= _WIDTH
        table[np.arange(_WIDTH) < np.where(fits, sizes, 0)[:, None]] = flat[np.repeat(fits, sizes)]
        for k in unsplit:
            sizes[k] = len(large[k])
            table[k, : min(_WIDTH, sizes[k])] = large[k][:_WIDTH]
        return table, sizes, large

    def decode(self, ids: np.ndarray) -> str:
        """The ids' text; bytes that are no valid UTF-8 become U+FFFD."""
        return self._text(ids).decode("utf-8", errors="replace")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON text, read from any store Spark or Arrow reaches."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    store, inner = pafs.FileSystem.from_uri(path)
    with store.open_input_stream(inner) as stream:
        return stream.read().decode()


def encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[ByteBPE, pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Encode the ``text`` column: (tokenizer, batch, first row, ids, bounds) per slice."""
    bpe = ByteBPE(definition)
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            ids, bounds = bpe.encode_slice(data, offsets)
            yield bpe, batch, row, ids, bounds


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids`` (array of int).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Repeated
    rows give repeated results.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch, row, ids, bounds in encoded(batches, definition):
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(lists)), lists], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(lean(run), "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of token ids: ``doc_id`` and ``text`` from ``doc_id`` and ``ids``. Null ids give null."""
    definition = read_tokenizer(tokens.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(definition)
        for batch in batches:
            texts = [None if ids is None else bpe.decode(np.asarray(ids, dtype=np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(lean(run), "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text in UTF-8). The ids
    stay inside the task that made them, so nothing is shuffled.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = None
        for bpe, batch, row, ids, bounds in encoded(batches, definition):
            if digits is None:
                shown = [f"{i},".encode() for i in range(len(bpe.token_bytes))]
                digits = np.zeros((len(shown), max(map(len, shown))), dtype=np.uint8)
                for i, text in enumerate(shown):
                    digits[i, : len(text)] = np.frombuffer(text, dtype=np.uint8)
            counts, ids_sha, text_sha = np.diff(bounds), [], []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = ids[low:high]
                shown = digits[own].ravel()
                ids_sha.append(hashlib.sha256(shown[shown != 0][:-1].tobytes()).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(counts)), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(lean(run), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
