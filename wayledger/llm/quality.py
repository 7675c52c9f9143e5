"""Quality rules: how much of a text lies in passages that the text itself repeats.

Rolling hashes of several n-gram lengths run over the hashed words of many documents at
once; the characters of every word inside a duplicated n-gram, and of every line that
repeats an earlier one, are added up per document and held against limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import HashOf, on_arrow, read_table, text_or_empty

#: Share of a text's characters that may lie in duplicated n-grams, by n-gram length.
COVERAGE_LIMITS = {6: 0.30, 10: 0.25, 16: 0.20}
#: Share of a text's characters that may lie in lines repeating an earlier line.
LINE_LIMIT = 0.30
WINDOW = 8
LEAST_WORDS = 20
REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Words handled at once; a longer text is handled alone.
_BLOCK_WORDS = 400_000

_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = (
    ", ".join(f"{c} long" for c in _LONGS)
    + ", base_failed boolean, kept boolean, "
    + ", ".join(f"repeated_{n}_share double" for n in COVERAGE_LIMITS)
    + ", dup_line_share double"
)


def _code_points(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def repeated_words(words: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more in their own document."""
    covered = np.zeros(len(words), bool)
    count = len(words) - n + 1
    if count < 2:
        return covered
    with np.errstate(over="ignore"):
        rolled = words[:count].copy()
        for i in range(1, n):
            rolled = rolled * _STEP + words[i : i + count]
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _STEP + doc[:count].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(doc[:count] == doc[n - 1 :])  # n-grams inside one document
    values = rolled[at]
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + n, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[bytes], hashes: HashOf) -> dict[str, np.ndarray]:
    """The measures of a block of texts, one entry for each text."""
    split = [t.split() for t in texts]  # on blank, tab, line and page breaks only
    sizes = np.fromiter(map(len, split), np.int64, len(texts))
    total = int(sizes.sum())
    words = np.fromiter((hashes[w] for ws in split for w in ws), np.uint64, total)
    chars = np.fromiter((len(w) if w.isascii() else len(w.decode()) for ws in split for w in ws), np.int64, total)
    doc = np.repeat(np.arange(len(texts)), sizes)

    def add(weights: np.ndarray) -> np.ndarray:
        return np.bincount(doc, weights, len(texts)).astype(np.int64)

    found = {"n_words": sizes, "word_chars": add(chars)}
    found["n_symbols"] = np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64)
    dup_lines, dup_chars = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        lines = text.split(b"\n")
        if len(set(lines)) < len(lines):
            seen = set()
            for line in lines:
                if line in seen and (own := line.split()):
                    dup_lines[i] += 1
                    dup_chars[i] += sum(map(_code_points, own))
                seen.add(line)
    found["n_dup_lines"] = dup_lines
    found["n_repeat_words"] = add(repeated_words(words, doc, WINDOW))
    found["base_failed"] = (sizes < LEAST_WORDS) | (100 * found["n_repeat_words"] > REPEAT_PERCENT * sizes)
    least = np.maximum(found["word_chars"], 1)
    shares = {f"repeated_{n}_share": (add(chars * repeated_words(words, doc, n)) / least, limit) for n, limit in COVERAGE_LIMITS.items()}
    shares["dup_line_share"] = (dup_chars / least, LINE_LIMIT)
    found["kept"] = ~found["base_failed"]
    for name, (share, limit) in shares.items():
        found["kept"] &= share <= limit
        found[name] = share
    return found


def _blocks(texts: list[bytes]) -> Iterator[slice]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > 6 * _BLOCK_WORDS:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    yield slice(start, len(texts))


def with_quality(docs: DataFrame) -> DataFrame:
    """Add the measures and verdicts of the quality rules to every document.

    Words are runs of characters other than blank, tab, line and page breaks. A document
    fails the base rule with under 20 words, or with over 30 percent of its words inside
    8-word windows that it holds twice; ``kept`` also asks that the characters covered by
    repeated n-grams and lines stay within the limits. A null text counts as empty and
    fails; repeated rows get equal verdicts; other columns pass through, a column named
    like a measure is replaced. No documents: no rows.
    """
    names = [f.strip().split()[0] for f in RESULT.split(",")]
    others = [c for c in docs.columns if c not in names]
    fields = [docs.schema[c] for c in others]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields) + ", " + RESULT

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = HashOf()
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for part in _blocks(texts):
                if rows := texts[part]:
                    found = measure(rows, hashes)
                    own = [batch.column(i).slice(part.start, len(rows)) for i in range(batch.num_columns - 1)]
                    yield pa.RecordBatch.from_arrays(own + [pa.array(found[n]) for n in names], names=others + names)

    rows = docs.select(*[F.col(f"`{c}`") for c in others], text_or_empty().cast("binary").alias("_text"))
    return on_arrow(rows, work, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and keep-or-reject verdict of the quality rules for every document."""
    return with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
