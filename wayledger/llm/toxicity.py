"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of its character n-gram vectors and its own, so a misspelling
that the labels never showed still lies near the words it resembles. The vectors and the
softmax are trained together in numpy. A text is read in short stretches of words and
scores as its worst stretch, so one abusive sentence counts in a long text as in a short one.
Training begins with all stretches of a text and narrows down to the worst ones, since early on
nobody knows which those are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table, text_or_empty

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5)
STRETCH = 8
#: Labelled documents that one fit reads at most.
FIT_DOCUMENTS = 4_000
EPOCHS = 60
LEAST_TEXTS = 5
STEP_LENGTHS = (1.0, 0.02, 0.1)
#: How sharply the last step of a fit prefers a text's worst stretches; the first ones hardly do.
SHARPNESS = 10.0
_MARKS = ".,;:!?\"'()[]{}*#$%&-_"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _subwords(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    marked = [f"<{w.strip(_MARKS)}>" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(marked)), sizes)
    owners, hashed = [], []
    with np.errstate(over="ignore"):
        for n in GRAMS:
            if len(codes) >= n:
                rolled = np.full(len(codes) - n + 1, n, np.uint64)
                for i in range(n):
                    rolled = (rolled ^ codes[i : len(codes) - n + 1 + i]) * _MIX
                    rolled ^= rolled >> np.uint64(31)
                inside = owner[: len(rolled)] == owner[n - 1 :]
                owners.append(owner[: len(rolled)][inside])
                hashed.append(rolled[inside])
        place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
        letters = (codes + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(3)) * _MIX
        letters = (letters ^ (letters >> np.uint64(29))) * _MIX
        whole = np.add.reduceat(letters, ends - sizes) if len(marked) else letters
    owners.append(np.arange(len(marked)))
    hashed.append(whole)
    owners, hashed = np.concatenate(owners), np.concatenate(hashed)
    order = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[order], np.arange(len(marked)))
    return (hashed[order] >> np.uint64(40)).astype(np.int64) % BUCKETS, starts


def subwords(words: Sequence[str], step: int = 40_000) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams and of the whole word, word after word, and where each word's begin."""
    parts = [_subwords(words[i : i + step]) for i in range(0, len(words), step)]
    offsets = np.cumsum([0, *(len(b) for b, _ in parts)])
    return np.concatenate([b.astype(np.int32) for b, _ in parts]), np.concatenate([s + o for (_, s), o in zip(parts, offsets, strict=False)])


class WordCodes(dict):
    """Word to number; ``new`` lists the words met since it was last emptied."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code

    def stream(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all words, where each stretch begins, and each text's first stretch."""
        words = [t.lower().split() or [""] for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter((self[w] for ws in words for w in ws), np.int64, int(sizes.sum()))
        stretches = -(-sizes // STRETCH)
        first = np.cumsum(stretches) - stretches
        within = np.arange(int(stretches.sum())) - np.repeat(first, stretches)
        return codes, np.repeat(np.cumsum(sizes) - sizes, stretches) + within * STRETCH, first


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


@dataclass
class ToxicityModel:
    """``weights`` is each bucket's vector times the difference of the two softmax columns."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str], codes: WordCodes, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic class for each text, and the word values known by now."""
        words, starts, first = codes.stream(texts)
        if codes.new:
            buckets, begin = subwords(codes.new)
            known = np.concatenate([known, _means(self.weights[buckets], begin)])
            codes.new = []
        worst = np.maximum.reduceat(_means(known[words], starts), first)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30))), known


class LabelledTexts:
    """Labelled texts as numbers: the stretches of each text, their words, and the subwords of each word."""

    def __init__(self, texts: Sequence[str], labels: Sequence[int]) -> None:
        codes = WordCodes()
        self.wanted = np.asarray(labels, np.float64)
        self.words, self.starts, self.first = codes.stream(texts)
        self.sizes = np.diff(np.append(self.starts, len(self.words)))
        self.buckets, self.begin = subwords(codes.new)
        self.amount = np.diff(np.append(self.begin, len(self.buckets)))
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(self.first, len(self.starts))))

    def common_buckets(self, least: int) -> np.ndarray:
        """Which buckets hold subwords of at least ``least`` texts."""
        n = len(self.begin)
        in_text = np.unique(np.repeat(self.text_of, self.sizes) * n + self.words) % n
        return np.bincount(self.buckets, np.repeat(np.bincount(in_text, minlength=n), self.amount), BUCKETS) >= least

    def slopes(self, params: Sequence[np.ndarray], sharp: float) -> tuple[list[np.ndarray], np.ndarray]:
        """Slopes of the mean log loss by subword vectors, softmax and bias, and each stretch's share.

        A text's value is the mean of its stretches' values, weighted by those shares: equal ones
        at ``sharp`` 0, all on the worst stretch at infinity. The slopes take the shares as given.
        """
        vectors, softmax, bias = params
        side = softmax[:, 1] - softmax[:, 0]
        value = _means(_means((vectors @ side)[self.buckets], self.begin)[self.words], self.starts)
        share = np.exp(np.maximum(sharp * (value - np.maximum.reduceat(value, self.first)[self.text_of]), -50))
        share /= np.add.reduceat(share, self.first)[self.text_of]
        pooled = np.add.reduceat(share * value, self.first)
        likely = 1 / (1 + np.exp(-np.clip(pooled + bias[1] - bias[0], -30, 30)))
        pull = (likely - self.wanted) / len(self.wanted)
        on_word = np.bincount(self.words, np.repeat(pull[self.text_of] * share / self.sizes, self.sizes), len(self.begin))
        on_bucket = np.bincount(self.buckets, np.repeat(on_word / self.amount, self.amount), BUCKETS)
        on_side = vectors.T @ on_bucket
        return [np.outer(on_bucket, side), np.stack([-on_side, on_side], 1), np.array([-pull.sum(), pull.sum()])], share


def fit(texts: Sequence[str], labels: Sequence[int], epochs: int = EPOCHS) -> ToxicityModel:
    """Train subword vectors and softmax together by full-batch steps with momentum.

    With only one class among the labels (or no labels) there is nothing to tell apart:
    every text then scores close to that class (0 without labels).
    """
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 12.0 if len(labels) and labels[0] else -12.0)
    known = LabelledTexts(texts, labels)
    # Only subwords that several texts hold can tell classes apart; the others keep zero vectors.
    common = known.common_buckets(LEAST_TEXTS)[:, None]
    rng = np.random.default_rng(7)
    params = [
        np.where(common, rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), 0),  # subword vectors
        rng.normal(0, 1, (DIMENSIONS, 2)),  # softmax
        np.array([0.0, -2.0]),
    ]
    steps = [np.zeros_like(p) for p in params]
    for turn in range(epochs):
        slopes, _ = known.slopes(params, SHARPNESS * (turn + 1) / epochs)
        slopes[0] *= common
        # Steps of one length for each group of weights: what many texts agree on moves most.
        for param, slope, step, length in zip(params, slopes, steps, STEP_LENGTHS, strict=True):
            step *= 0.9
            step -= length * slope / (np.sqrt((slope * slope).sum()) + 1e-12)
            param += step
    vectors, softmax, bias = params
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def held_out() -> Column:
    """One fifth of the documents, by checksum of the id, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents outside the held-out fifth, spread evenly by id hash.

    One task fits the model; only its weights, two megabytes, go to the driver.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            marks += batch.column(1).to_pylist()
        model = fit(texts, marks)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most `most` rows of two numbers: safe to broadcast.
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).repartition(1).sortWithinPartitions("doc_id")
    fitted = on_arrow(rows.select("text", "toxic"), work, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(bytes(fitted.weights)), fitted.bias) if fitted else fit([], [])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every document.

    Only the text is read. Null and empty texts score as a text without words; equal texts
    score alike; other columns pass through, earlier columns of those two names are replaced.
    """
    others = [c for c in docs.columns if c not in ("score", "predicted")]
    schema = ", ".join(f"`{c.replace('`', '``')}` {docs.schema[c].dataType.simpleString()}" for c in others)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, known = WordCodes(), np.zeros(0)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(part.num_columns - 1).to_pylist()
                scores, known = model.scores(texts, codes, known)
                columns = [*part.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "score", "predicted"])
                if len(codes) > 1_000_000:
                    codes, known = WordCodes(), np.zeros(0)

    rows = docs.select(*[F.col(f"`{c}`") for c in others], text_or_empty().alias("_text"))
    return on_arrow(rows, work, schema + ", score double, predicted int")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
