"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

Every word with one letter taken out or replaced is looked up in Bloom filters of the
vocabulary, one for each word length, which all tasks hold. Only what the filters let through
is shuffled, to an exact join with the vocabulary that removes their false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, runs_of_key, stored, text_or_empty

_LOWER = {c: c + 32 for c in range(65, 91)}
#: Different words that a task counts before it passes them on.
_COUNTED = 500_000
#: Words whose filters are broadcast at a time; a filter takes four bytes for each.
_FILTERED = 12_000_000
#: Words of this length or more share the last filter.
_LONGEST = 64
#: 64-bit blocks of a filter at least, and in one row while it is being built.
_BLOCKS_LEAST, _BLOCKS_ROW = 64, 8_192
#: Edited words that are looked up at a time.
_PROBES = 100_000
_STEP = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _weights(length: int) -> np.ndarray:
    """One factor for each place of a word: a word's hash is the sum of its letters times these."""
    return _mix(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, with their code points as rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        room = max(1, 4_000_000 // length)
        for at in range(0, len(places), room):
            own = places[at : at + room]
            text = "".join(words[i] for i in own.tolist())
            yield own, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(own), length)


class Filters:
    """Where each length's Bloom filter lies, and which bits of which block a word sets.

    A word sets four bits of one 64-bit block. With more words than may be broadcast at a
    time, the filters come in ``rounds``, each with the words of some hashes.
    """

    def __init__(self, words_by_length: dict[int, int]):
        self.rounds = max(1, -(-sum(words_by_length.values()) // _FILTERED))
        self.blocks = np.zeros(_LONGEST + 1, np.uint64)
        for length, count in words_by_length.items():
            self.blocks[length] = max(_BLOCKS_LEAST, count // (2 * self.rounds))
        self.starts = np.cumsum(self.blocks) - self.blocks
        self.size = int(self.blocks.sum())

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Round, block and bits of words of one length, given their hashes."""
        shard = min(length, _LONGEST)
        mixed = _mix(hashes + np.uint64(length))
        turn = (mixed & np.uint64(0xFF)) * np.uint64(self.rounds) >> np.uint64(8) if self.rounds > 1 else np.zeros_like(mixed)
        block = self.starts[shard] + ((mixed >> np.uint64(32)) * self.blocks[shard] >> np.uint64(32))
        bits = np.zeros_like(mixed)
        for shift in (8, 14, 20, 26):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return turn, block, bits


def _filter_rows(filters: Filters, turn: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for _, codes in _by_length(batch.column(0).to_pylist()):
                    turns, block, bits = filters.places(codes.astype(np.uint64) @ _weights(codes.shape[1]), codes.shape[1])
                    block, bits = block[turns == turn].view(np.int64), bits[turns == turn].view(np.int64)
                    columns = [pa.array(block // _BLOCKS_ROW), pa.array(block % _BLOCKS_ROW), pa.array(bits)]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "bits"])

    return work


def _joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in runs_of_key(batches, ["part"]):
        blocks = np.zeros(_BLOCKS_ROW, np.int64)
        blocks[part["block"].to_numpy()] = part["bits"].to_numpy()
        yield pa.RecordBatch.from_arrays([part["part"].combine_chunks()[:1], pa.array([blocks.tobytes()])], names=["part", "blocks"])


def build_filter(vocabulary: DataFrame, filters: Filters, turn: int) -> np.ndarray:
    """The blocks of all filters of one round, at most four bytes for each of its words and some for each length."""
    set_bits = on_arrow(vocabulary.select("word"), _filter_rows(filters, turn), "part long, block long, bits long")
    blocks = set_bits.groupBy("part", "block").agg(F.expr("bit_or(bits)").alias("bits"))
    parts = on_arrow(blocks.repartition("part").sortWithinPartitions("part"), _joined_parts, "part long, blocks binary")
    found = np.zeros(-(-filters.size // _BLOCKS_ROW) * _BLOCKS_ROW, np.uint64)
    for row in parts.collect():
        found[row.part * _BLOCKS_ROW :][:_BLOCKS_ROW] = np.frombuffer(row.blocks, np.uint64)
    return found


def edited_words(codes: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All words with a letter taken out, or replaced by a later one of ``letters``.

    Yields word, place, letter (0: taken out) and hash of the result. Any two words that
    differ by one letter are met once, from one of the two: a letter put in is one taken out
    of the other, and of equal letters in a row only the first is taken out.
    """
    count, length = codes.shape
    weights = _weights(length)
    wide = codes.astype(np.uint64)
    own = wide * weights
    whole = own.sum(1, dtype=np.uint64)
    if length > 1:
        moved = np.zeros_like(own)
        moved[:, 1:] = wide[:, 1:] * weights[:-1]
        hashes = np.cumsum(own, 1, dtype=np.uint64) - own + moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
        first = np.ones(codes.shape, bool)
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        word, place = np.nonzero(first)
        yield word, place, np.zeros(len(word), np.uint32), hashes[word, place]
    room = max(1, _PROBES // max(1, len(letters)))
    flat = codes.reshape(-1)
    for at in range(0, count * length, room):
        spots = np.arange(at, min(at + room, count * length))
        spot, letter = np.nonzero(letters[None, :] > flat[spots, None])
        word, place = np.divmod(spots[spot], length)
        hashes = whole[word] + (letters[letter].astype(np.uint64) - wide[word, place]) * weights[place]
        yield word, place, letters[letter], hashes


def _candidates(filters: Filters, turn: int, blocks: Broadcast, letters: np.ndarray):
    """Edited words that the filters of a round let through, each with the word that it was made from."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = blocks.value
        with np.errstate(over="ignore"):
            for batch in batches:
                words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for own, codes in _by_length(words):
                    for word, place, letter, hashes in edited_words(codes, letters):
                        length = codes.shape[1] - (len(letter) > 0 and letter[0] == 0)
                        if not (len(word) and filters.blocks[min(length, _LONGEST)]):
                            continue
                        turns, block, bits = filters.places(hashes, length)
                        found = np.flatnonzero((held[block] & bits == bits) & (turns == turn))
                        source = own[word[found]]
                        near = [
                            words[w][:p] + (chr(c) if c else "") + words[w][p + 1 :]
                            for w, p, c in zip(source.tolist(), place[found].tolist(), letter[found].tolist(), strict=True)
                        ]
                        columns = [batch.column(0).take(pa.array(source)), pa.array(counts[source]), pa.array(near, pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "near"])

    return work


def _word_counts(pattern: str, least: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"(?:{pattern}){{{least},}}")
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.lower() if w.isascii() else w.translate(_LOWER) for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for text in batch.column(0).slice(at, 200).to_pylist():
                    counts.update(runs.findall(text))
                if len(counts) > _COUNTED:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    return work


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: set[str] = set()
    for batch in batches:
        found.update(*batch.column(0).to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["letter"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (word, n) that differ by one letter put in, taken out or replaced.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair once.
    """
    spark = vocabulary.sparkSession
    shard = F.least(F.length("word"), F.lit(_LONGEST)).alias("shard")
    filters = Filters({r.shard: r["count"] for r in vocabulary.groupBy(shard).count().collect()})
    # An alphabet, of whatever language, is short.
    found = on_arrow(vocabulary.select("word"), _letters, "letter string").distinct().collect()
    letters = np.array(sorted(ord(r.letter) for r in found), np.uint32)
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = None
    for turn in range(filters.rounds):
        blocks = spark.sparkContext.broadcast(build_filter(vocabulary, filters, turn))
        candidates = on_arrow(vocabulary.select("word", "n"), _candidates(filters, turn, blocks, letters), "word string, n long, near string")
        own = stored(candidates.join(exact, "near").select("word", "n", "near", "near_n"), "near-words")
        blocks.destroy()
        pairs = own if pairs is None else pairs.unionByName(own)
    return pairs


def spelling_variants(
    docs: DataFrame, letter: str = "[A-Za-zÀ-ÿ]", least_length: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """Words of all texts with the more usual spelling that each is probably a variant of.

    A word is a longest possible run of characters that match ``letter``, A to Z in lower
    case, with ``least_length`` characters or more and ``least_count`` occurrences in all.
    Two words are near if one letter put in, taken out or replaced makes one the other.
    Returns for each word: ``word``; its count ``n``; ``n_near``, how many words are near;
    ``form``, the most frequent of these (ties: first in code-point order) if it occurs at
    least ``times`` as often, else null, and its count ``form_n``; ``root``, the last word that
    is reached from form to form, or the word itself. Null and empty texts have no words; rows
    that repeat count each time; other columns are ignored. No words: no rows.
    """
    if times < 2:
        raise ValueError("Forms must occur at least twice as often, or they could lead in circles.")
    texts = docs.select(text_or_empty().alias("text"))
    counts = on_arrow(texts, _word_counts(letter, least_length), "word string, n long")
    counted = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    vocabulary = stored(counted, "vocabulary")

    sides = [F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(c).alias("near_n")) for a, b, c in (("word", "near", "near_n"), ("near", "word", "n"))]
    both = near_words(vocabulary).select(F.explode(F.array(*sides)).alias("side")).select("side.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= times * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n"),
    )
    words = stored(words, "spelling-forms")

    # Counts grow at least ``times``-fold from form to form, so the way to the root is short.
    forms = words.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    ways = forms.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while True:
        further = ways.join(forms, "root", "left")
        moved = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        ways = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
