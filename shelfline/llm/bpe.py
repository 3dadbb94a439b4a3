"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The leaves of a word's tree hold the merge rank of each symbol with its right
neighbour, and every inner node the smaller of its two children, so the root
names the lowest rank and, among equals, the leftmost place. A merge changes
three leaves and the nodes above them. Many words are encoded at once: each
step applies the root's merge in every word that still has one.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from .rows import shape

WORD_FILE = "word_bpe_49k.json"
#: Stretches of text whose ids a worker remembers, about 200 bytes each.
CACHED_WORDS = 200_000

_NONE = np.int64(1 << 62)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordCoder:
    """Encodes as the ``tokenizers`` file at ``path`` says: NFC, lower case,
    words split by its pattern, byte letters, word ends marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}") + "|\n")
        self.names = np.empty(max([*vocab.values(), *special.values()]) + 1, object)
        for name, i in (vocab | special).items():
            self.names[i] = name
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.last = np.array([vocab[x + end] for x in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.pairs = keys[self.order]
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or _NONE; a missing neighbour is -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.order[at], _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge words of up to ``width`` symbols each, padded with -1; a symbol
        that was merged into its left neighbour becomes -1."""
        count, width = symbols.shape
        bits = width.bit_length() - 1
        places = np.arange(width)
        right = np.broadcast_to(places + 1, symbols.shape).copy()
        left = np.broadcast_to(places - 1, symbols.shape).copy()
        padded = np.concatenate([symbols, np.full((count, 1), -1)], axis=1)
        ranks = self._ranks(padded[:, :-1], padded[:, 1:])
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = np.where(ranks < _NONE, ranks << bits | places, _NONE)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        # Flat views: row r of the tree begins at 2 * width * r, the others at width * r.
        tree, right, left = tree.ravel(), right.ravel(), left.ravel()
        symbols = np.ascontiguousarray(padded[:, :-1]).ravel()
        live = np.flatnonzero(tree[1::2 * width] < _NONE)
        while len(live):
            row, top = live * width, live * (2 * width)
            root = tree[top + 1]
            at = root & (width - 1)
            gone = right[row + at]
            after = right[row + gone]
            before = left[row + at]
            symbols[row + at] = made = self.made[root >> bits]
            symbols[row + gone] = -1
            right[row + at] = after
            inside = after < width
            left[(row + after)[inside]] = at[inside]
            beyond = np.where(inside, symbols[np.where(inside, row + after, 0)], -1)
            first = np.maximum(before, 0)
            ranks = self._ranks(np.concatenate([made, symbols[row + first]]), np.concatenate([beyond, made]))
            ranks = np.where(ranks < _NONE, ranks << bits | np.concatenate([at, first]), _NONE)
            tree[top + width + gone] = _NONE
            tree[top + width + at] = ranks[:len(live)]
            has = before >= 0
            tree[(top + width + first)[has]] = ranks[len(live):][has]
            node = np.stack([gone, at, first]) + width
            while node[0, 0] > 1:
                node >>= 1
                child = top + 2 * node
                tree[top + node] = np.minimum(tree[child], tree[child + 1])
            live = live[tree[top + 1] < _NONE]
        return symbols.reshape(count, width)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        out: list[bytes] = [b""] * len(words)
        for w in np.unique(width).tolist():
            chosen = np.flatnonzero(width == w)
            for part in np.array_split(chosen, -(-len(chosen) * w // (1 << 20))):
                data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
                inside = np.arange(w) < sizes[part][:, None]
                symbols = np.full((len(part), w), -1)
                symbols[inside] = self.inner[data]
                symbols[np.arange(len(part)), sizes[part] - 1] = self.last[data[np.cumsum(sizes[part]) - 1]]
                symbols = self._merge(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
                for i, a, b in zip(part.tolist(), [0, *ends[:-1]], ends):
                    out[i] = ids[a:b]
        return out

    def _pieces(self, text: str) -> list[str]:
        """Words of a text and the line ends between them."""
        # Lower-casing letter by letter: a sigma at a word's end is no exception.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _learn(self, chunks: list[str]) -> None:
        """Encode stretches without white space and keep the result."""
        plain = [c for c in chunks if "<|" not in c]
        marked = [(c, self.special_pattern.split(c) if self.special else [c]) for c in chunks if "<|" in c]
        pieces = self._pieces("\n".join(plain))
        parts = {p: self._pieces(p) for _, split in marked for p in split if p not in self.special}
        words = set(pieces).union(*parts.values()) - {"\n"}
        coded = {w: self.known[w] for w in words if w in self.known}
        words = list(words.difference(coded))
        coded.update(zip(words, self.encode_words([w.encode() for w in words])))
        self.known.update(coded)
        # No two ids in a row can hold four such bytes.
        coded["\n"] = b"\xff" * 4
        self.known.update(zip(plain, b"".join(map(coded.__getitem__, pieces)).split(b"\xff" * 4)))
        for chunk, split in marked:
            self.known[chunk] = b"".join(
                [self.special[p].to_bytes(4, "little") if p in self.special else b"".join(map(coded.__getitem__, parts[p]))
                 for p in split])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        # Nothing that the pattern matches reaches over white space. str.split
        # also splits at four control characters, which are not white space here.
        chunks = [regex.split(r"\p{White_Space}+", t) if regex.search("[\x1c-\x1f]", t) else t.split() for t in texts]
        missing = set().union(*chunks).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > CACHED_WORDS:
                self.known.clear()
                missing = set().union(*chunks)
            self._learn(list(missing))
        find = self.known.__getitem__
        return [b"".join(map(find, c)) for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's names of the ids, joined by spaces."""
        return " ".join(self.names[ids].tolist())


@functools.lru_cache(maxsize=2)
def coder(path: str) -> WordCoder:
    """The coder of a file, kept with its known words while a worker lives."""
    return WordCoder(path)


def word_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def text_groups(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Texts of a batch in groups of about ``limit`` characters, NULL as empty."""
    held, size, start = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield start, held
            held, size, start = [], 0, i + 1
    if held:
        yield start, held


def encode_texts(documents: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the text by its token ids, an array of int; NULL gives none."""
    others = [c for c in documents.columns if c not in (text, into)]
    source = documents.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                              F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch, "text"):
                coded = coder(path).encode(texts)
                offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 4)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], ["row", into])

    coded = source.mapInArrow(encode, shape(row=source.schema["row"].dataType, **{into: T.ArrayType(T.IntegerType())}))
    return coded.select(*[F.col(f"row.`{c}`").alias(c) for c in others], into)


def decode_ids(coded: DataFrame, path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that the ids decode to, special tokens included."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            texts = [coder(path).decode(x.values.to_numpy()) if x.values is not None else "" for x in lists]
            columns = {n: batch.column(n) for n in batch.schema.names if n != into}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(texts, pa.string())], [*columns, into])

    kept = coded.drop(into)
    return kept.mapInArrow(decode, shape(**{f.name: f.dataType for f in kept.schema}, **{into: "string"}))
