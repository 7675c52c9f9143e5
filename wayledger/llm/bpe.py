"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Every leaf of a word's tree holds the rank of the pair that begins at that place, and every
inner node the least rank below it. The root so names the leftmost pair of lowest rank; the
merge updates three leaves and their ancestors, until no pair of the word can merge. Many
words go through their trees side by side in numpy, and every distinct word only once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table, text_or_empty
from wayledger.llm.token_ids import MARKS, PROBES, byte_characters, tokenizer_file

_NONE = np.iinfo(np.int64).max
_TREE_CELLS = 1 << 21


class MergeTrees:
    """The merges of a vocabulary, applied to many sequences of symbol ids at once."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        """``merges``: left id, right id and merged id, by rising rank."""
        table = np.array(merges, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, table[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; _NONE for a pair that never merges."""
        if not len(self.keys):
            return np.full(left.shape, _NONE)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (right >= 0) & (left >= 0), self.ranks[at], _NONE)

    def apply(self, words: Sequence[Sequence[int]]) -> list[list[int]]:
        """Merge every word as far as its pairs allow."""
        out: list[list[int]] = [list(w) for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        wide = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for bits in np.unique(wide[sizes > 1]):
            width = 1 << int(bits)
            members = np.flatnonzero((wide == bits) & (sizes > 1))
            step = max(1, _TREE_CELLS // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for i, ids in zip(part.tolist(), self._run([words[j] for j in part], width), strict=True):
                    out[i] = ids
        return out

    def _run(self, words: Sequence[Sequence[int]], width: int) -> list[list[int]]:
        count = len(words)
        sizes = np.fromiter(map(len, words), np.int64, count)
        symbols = np.full((count, width + 1), -1, np.int64)  # the last column ends every word
        symbols[:, :width][np.arange(width) < sizes[:, None]] = np.concatenate([np.asarray(w, np.int64) for w in words])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))

        def leaf(row: np.ndarray, place: np.ndarray) -> np.ndarray:
            rank = self._rank(symbols[row, place], symbols[row, after[row, place]])
            return np.where(rank == _NONE, _NONE, rank * width + place)  # ties go to the left

        tree = np.full((count, 2 * width), _NONE, np.int64)
        rows, places = np.nonzero(symbols[:, :width] >= 0)
        tree[rows, width + places] = leaf(rows, places)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        active = np.flatnonzero(tree[:, 1] != _NONE)
        while len(active):
            best = tree[active, 1]
            place = best % width
            gone = after[active, place]
            follower = after[active, gone]
            symbols[active, place] = self.merged[best // width]
            symbols[active, gone] = -1
            after[active, place] = follower
            before[active, follower] = place
            left = before[active, place]
            has_left = left >= 0
            tree[active, width + gone] = _NONE
            tree[active, width + place] = leaf(active, place)
            tree[active[has_left], width + left[has_left]] = leaf(active[has_left], left[has_left])
            row = np.concatenate([active, active, active[has_left]])
            node = np.concatenate([gone, place, left[has_left]]) + width
            while node[0] > 1:
                node = node // 2
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            active = active[tree[active, 1] != _NONE]
        kept = symbols[:, :width] >= 0
        ids, ends = symbols[:, :width][kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class BytePairCoder:
    """Encoder and decoder for a BPE vocabulary file that drops white space between words."""

    LIMIT = 700_000

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.trees = MergeTrees([(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or r"(?!)")
        self.text_of = {i: t for t, i in (self.vocabulary | self.special).items()}
        # The cutting rules of the vocabulary file: normal form, letter case, word pattern, byte alphabet.
        self.rules = Tokenizer.from_file(path)
        self._bytes = byte_characters()
        self._forget()
        self.plain_words = False
        probes = [w + m for w in PROBES for m in ("", *MARKS, "%%%", "!!")]
        general = [self._units(p) for p in probes]
        self.plain_words = True
        self.plain_words = general == [self._units(p) for p in probes]

    def _forget(self) -> None:
        self.known: dict[str, tuple[int, str, str]] = {"": (0, "", "")}
        self.merged: dict[str, list[int]] = {}

    def _units(self, piece: str) -> list[str | int]:
        """The words of a piece in the byte alphabet; special tokens as their ids.

        Latin words and the marks after them skip the general cutting rules if the
        vocabulary file treats both as words of their own.
        """
        if self.plain_words:
            word = piece.rstrip(MARKS)
            if word.isalpha():
                marks = [piece[len(word) :]] if len(word) < len(piece) else []
                if word.isascii():
                    return [word.lower(), *marks]
                if max(word) <= "\xff":
                    return [word.lower().encode().decode("latin-1").translate(self._bytes), *marks]
        units: list[str | int] = []
        for part in self._special.split(piece):
            if part in self.special:
                units.append(self.special[part])
            elif part:
                normal = self.rules.normalizer.normalize_str(part) if self.rules.normalizer else part
                units += [u for u, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
        return units

    def encode_pieces(self, pieces: Sequence[str]) -> list[list[int]]:
        """Ids of pieces of text that white space separates."""
        units = [self._units(p) for p in pieces]
        merged = self.merged
        distinct = list({u for us in units for u in us if isinstance(u, str) and u not in merged})
        merged.update(zip(distinct, self.trees.apply([self._symbols(u) for u in distinct]), strict=True))
        return [[i for u in us for i in ([u] if isinstance(u, int) else merged[u])] for us in units]

    def _symbols(self, unit: str) -> list[int]:
        found = [self.vocabulary.get(c) for c in unit[:-1]] + [self.vocabulary.get(unit[-1] + self.suffix)]
        return [i for i in found if i is not None]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return [i for ids in self.encode_pieces(text.replace("\n", " ").split(" ")) for i in ids]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, special tokens included."""
        tokens = [self.text_of[i] for i in ids]
        return self.rules.decoder.decode(tokens) if self.rules.decoder else " ".join(tokens)

    def digests(self, texts: Sequence[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of ids, SHA-256 of the ids in decimal and of the decoded text."""
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > self.LIMIT:
            self._forget()
        new = [p for p in set().union(*pieces) if p not in self.known]
        for piece, ids in zip(new, self.encode_pieces(new), strict=True):
            self.known[piece] = (len(ids), " ".join(map(str, ids)), self.decode(ids) if ids else "")
        for words in pieces:
            found = [f for w in words if (f := self.known[w])[0]]
            yield (
                sum(f[0] for f in found),
                hashlib.sha256(" ".join([f[1] for f in found]).encode()).hexdigest(),
                hashlib.sha256(" ".join([f[2] for f in found]).encode()).hexdigest(),
            )


_CODERS: dict[str, BytePairCoder] = {}


def coder(path: str) -> BytePairCoder:
    """The process's coder for a vocabulary file."""
    if path not in _CODERS:
        _CODERS[path] = BytePairCoder(path)
    return _CODERS[path]


def encoded_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every document; columns ``doc_id`` and ``ids``.

    Null and empty texts have no ids; equal texts have equal ids.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = pa.array([own.encode(t) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return on_arrow(docs.select("doc_id", text_or_empty().alias("text")), work, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every document and return checksums of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one blank) and
    ``decoded_sha256``. A null text counts as empty: no ids and an empty decoded text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                counts, ids, decoded = zip(*own.digests(part.column(1).to_pylist()), strict=True)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return on_arrow(texts, work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the ids and of the decoded text of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
