"""Exact Jaccard join of documents on their sets of word n-grams.

The join is a sparse matrix product: documents by n-grams, times its transpose, gives the
number of n-grams that two documents share. The matrix is cut into blocks of documents that
can hold a link at all, so that the product runs in many small tasks:

* Documents with equal sets form a class, and one member stands for all.
* Two sets of similarity *t*, the smaller of size *a*, differ in at most *a(1-t)/t* n-grams.
  With the n-grams dealt to more slices than that by their hash, such sets agree on some whole
  slices. Each set leaves out its least telling slices, those of few and common n-grams, and
  still agrees with similar sets on one. Documents that do, directly or through others, form
  a block.
* In a block, the product adds up the overlap counts: n-grams that many of its documents
  hold as a dense product, rare ones pair by pair. Pairs whose sizes alone rule out the
  similarity are discarded, all others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayledger.llm.common import HashOf, document_key, on_arrow, read_table, runs_of_key, stored, text_or_empty, with_keys_of
from wayledger.llm.components import component_roots

#: N-grams and documents in one side of a block product at most.
_BLOCK_GRAMS = 1_500_000
_BLOCK_DOCS = 2_000
_GROWTH = 1.25
#: Times that a set is dealt to twice the slices. Only n-grams whose hashes begin alike, which hardly occur, need the last.
_TURNS = 8
#: N-grams are counted in this many cells by their hash, so the counts are rough.
_CELLS = 2**20
#: Pieces in which the counts are added up.
_PIECES = 256
#: Slice signatures that a task thins out at a time.
_THINNED = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def ngram_set(text: bytes, n: int, hashes: HashOf) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; all words as one if there are fewer than n."""
    found = text.lower().split()
    words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if not len(words):
        return words
    size = min(n, len(words))
    count = len(words) - size + 1
    with np.errstate(over="ignore"):
        grams = np.full(count, size, np.uint64)
        for i in range(size):
            grams = _mix(grams * _STEP + words[i : i + count])
    return np.unique(grams)


def _level(size: int) -> int:
    """Number of the size range that holds ``size``."""
    level, top = 0, 1
    while size > top:
        level, top = level + 1, max(top + 1, int(top * _GROWTH))
    return level


def _top(level: int) -> int:
    top = 1
    for _ in range(level):
        top = max(top + 1, int(top * _GROWTH))
    return top


def slice_signatures(grams: np.ndarray, percent: int, commonness: np.ndarray) -> np.ndarray:
    """Hashes of the telling slices of a sorted n-gram set; sets of the asked similarity share one at least.

    A set takes part in its own size range, and in the lower one that a similar smaller set
    may lie in. In a range with sets up to size a, sets differ in d = a(1-t)/t n-grams at
    most, and with d + 1 + e slices they agree on e + 1. So each set can leave out its e
    least telling slices: the best of those that they agree on stays in both. Least telling are
    slices without n-grams, then those whose rarest n-gram is the most common (``commonness``
    tells for each cell), then those with the fewest. A set with more than e slices without
    n-grams is dealt to more slices as well, until few enough are empty: it then shares a
    filled slice with similar sets that stopped before it, and with those that went on. Sets
    that share no n-gram share nothing.
    """
    found = []
    rarity = 255 - commonness[grams & np.uint64(_CELLS - 1)].astype(np.int64)
    with np.errstate(over="ignore"):
        for level in range(_level(max(1, -(-len(grams) * percent // 100))), _level(len(grams)) + 1):
            differing = _top(level) * (100 - percent) // percent
            spare = 1 + differing * 6 // 10 if differing else 0
            mixed = _mix(grams + np.uint64(level))
            for turn in range(_TURNS):
                slices = differing + 1 + spare
                place = ((grams >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
                first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                filled, sums = place[first], np.add.reduceat(mixed, first)
                left_out = spare - (slices - len(filled))
                if left_out > 0:
                    size = np.diff(np.append(first, len(grams)))
                    telling = np.lexsort((sums, size, np.maximum.reduceat(rarity, first)))[left_out:]
                    filled, sums = filled[telling], sums[telling]
                elif left_out < 0 and turn == _TURNS - 1:
                    empty = np.setdiff1d(np.arange(slices, dtype=np.uint64), filled)
                    filled, sums = np.append(filled, empty), np.append(sums, np.zeros(len(empty), np.uint64))
                found.append(_mix(sums + _mix(filled * np.uint64(4096) + np.uint64(level + 1))))
                if left_out >= 0:
                    break
                spare += slices
    return np.concatenate(found)


def _mark(grams: np.ndarray) -> int:
    """A 64-bit hash of a whole n-gram set."""
    return int(grams.sum(dtype=np.uint64).astype(np.int64))


def _sets(n: int):
    """Size and hashes of each set, then the task's n-gram counts, on a scale of logarithms."""
    names = ["_id", "_th", "n", "s1", "s2", "piece", "counts"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, cells = HashOf(), np.zeros(_CELLS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, one, two, found = [], [], [], []
                for text in part.column(2).to_pylist():
                    grams = ngram_set(text, n, hashes)
                    sizes.append(len(grams))
                    one.append(_mark(grams))
                    two.append(_mark(_mix(grams ^ _STEP)))
                    found.append(grams & np.uint64(_CELLS - 1))
                cells += np.bincount(np.concatenate(found).view(np.int64), minlength=_CELLS)
                columns = [part.column(0), part.column(1), *(pa.array(c, pa.int64()) for c in (sizes, one, two))]
                columns += [pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        counts = np.minimum(255, np.round(8 * np.log2(1 + cells))).astype(np.uint8).reshape(_PIECES, -1)
        columns = [*(pa.nulls(_PIECES, pa.int64()) for _ in range(5)), pa.array(range(_PIECES), pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([c.tobytes() for c in counts], pa.binary())], names=names)

    return work


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            totals[piece] = totals.get(piece, 0) + 2 ** (np.frombuffer(counts, np.uint8) / 8) - 1
    columns = [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, names=["piece", "counts"])


def commonness(counts: DataFrame) -> np.ndarray:
    """For each cell how much more often than chance its n-grams occur, 0 to 255, from the counts of all tasks."""
    cells = np.zeros((_PIECES, _CELLS // _PIECES))
    for row in on_arrow(counts.repartition("piece"), _added, "piece int, counts binary").collect():
        cells[row.piece] = np.frombuffer(row.counts)
    chance = cells.mean()
    return np.minimum(255, 2 * np.log2(1 + np.maximum(0, cells - chance - 3 * chance**0.5))).astype(np.uint8).reshape(-1)


def thinned(slices: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that link the same marks through common slices, with each given slice in one row only.

    The least mark of a slice stands for all. Another mark is linked with it by a slice made
    for the two, once however many slices they share: near copies share most of theirs.
    """
    order = np.lexsort((marks, slices))
    slices, marks = slices[order], marks[order]
    is_first = np.append(True, slices[1:] != slices[:-1])[: len(slices)]
    least = marks[is_first][np.cumsum(is_first) - 1]
    other = marks != least
    pairs = np.unique(np.stack([marks[other], least[other]], axis=1), axis=0)
    own = _mix(_mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
    return np.concatenate([slices[is_first], own, own]), np.concatenate([marks[is_first], pairs[:, 0], pairs[:, 1]])


def _slices(n: int, percent: int, common: np.ndarray):
    """Slice signatures of the sets, thinned out before they are shuffled.

    However many documents share a slice, it comes from a task in a few rows at most.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = HashOf(), set()
        marks, found, held = [], [], 0

        def linked() -> pa.RecordBatch:
            repeated = np.repeat(np.array(marks, np.int64), [len(f) for f in found])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in thinned(np.concatenate(found), repeated)], names=["slice", "mark"])

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for text in batch.column(0).slice(at, 200).to_pylist():
                    grams = ngram_set(text, n, hashes)
                    mark = _mark(grams)
                    own = (mark, len(grams), *grams[:1].tolist())
                    if len(grams) and own not in seen:
                        seen.add(own)
                        marks.append(mark)
                        found.append(slice_signatures(grams, percent, common).view(np.int64))
                        held += len(found[-1])
                    if held >= _THINNED:
                        yield linked()
                        marks, found, held = [], [], 0
                        seen.clear()
        if found:
            yield linked()

    return work


def overlap_counts(grams: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Shared n-grams of all pairs of ``docs`` documents: the incidence matrix times its transpose."""
    order = np.argsort(grams, kind="stable")
    grams, doc = grams[order], doc[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    held = np.diff(np.append(starts, len(grams)))
    counts = np.zeros((docs, docs), np.float32)
    frequent = np.flatnonzero(held > max(8, docs // 12))
    for at in range(0, len(frequent), 2048):
        columns = frequent[at : at + 2048]
        part = np.zeros((docs, len(columns)), np.float32)
        sizes = held[columns]
        rows = np.arange(int(sizes.sum())) + np.repeat(starts[columns] - np.cumsum(sizes) + sizes, sizes)
        part[doc[rows], np.repeat(np.arange(len(columns)), sizes)] = 1
        counts += part @ part.T
    for size in np.unique(held[(held > 1) & (held <= max(8, docs // 12))]):
        columns = starts[held == size]
        left, right = np.triu_indices(size, 1)
        step = max(1, 2_000_000 // len(left))
        for at in range(0, len(columns), step):
            members = doc[columns[at : at + step, None] + np.arange(size)]
            pairs = members[:, left].astype(np.int64) * docs + members[:, right]
            flat, times = np.unique(pairs, return_counts=True)
            a, b = flat // docs, flat % docs
            counts[a, b] += times
            counts[b, a] += times
    return counts


def _links(n: int, percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = HashOf()
        for block in runs_of_key(batches, ["root", "one", "two"]):
            nodes, places = np.unique(block["node"].to_numpy(), return_index=True)  # a row may have come twice
            sets = [ngram_set(t, n, hashes) for t in block["text"].take(pa.array(places)).to_pylist()]
            sizes, grams = np.array([len(s) for s in sets]), np.concatenate(sets)
            counts = overlap_counts(grams, np.repeat(np.arange(len(nodes)), sizes), len(nodes))
            # By size alone, the smaller set must have t times the size of the larger one.
            able = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
            linked = able & (100 * counts.astype(np.int64) >= percent * (np.add.outer(sizes, sizes) - counts.astype(np.int64)))
            np.fill_diagonal(linked, False)
            # A component of the block needs one link for each document after its first.
            group = np.full(len(nodes), -1)
            for i in np.flatnonzero(linked.any(1)):
                if group[i] < 0:
                    reached = np.zeros(len(nodes), bool)
                    front = np.array([i])
                    while len(front):
                        reached[front] = True
                        front = np.flatnonzero(linked[front].any(0) & ~reached)
                    group[reached] = i
            rest = np.flatnonzero((group >= 0) & (group != np.arange(len(nodes))))
            if len(rest):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(nodes[group[rest]])], names=["a", "b"])

    return work


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are linked by a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A to Z) runs of characters other than blank, tab, line and page
    breaks; a text with fewer than ``n`` words has all of them as its one n-gram. Returns one
    row per document: ``_id`` and ``_th`` (see ``document_key``), ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable by links, and ``group``, a number that
    only the documents so reached share, null and repeated ids or not. Null texts, empty texts
    and texts without words have 0 n-grams, link with nothing and have no ``group``; rows
    equal in id and text get equal results. Other columns are ignored. No documents: no rows.
    """
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    columns = "_id long, _th long, n long, s1 long, s2 long, piece int, counts binary"
    sets_and_counts = stored(on_arrow(texts, _sets(n), columns), "ngram-sets")
    sets = sets_and_counts.where("piece is null").drop("piece", "counts")
    common = commonness(sets_and_counts.where("piece is not null").select("piece", "counts"))
    first = F.min(F.struct("_id", "_th")).alias("first")
    classes = sets.where("n > 0").groupBy("n", "s1", "s2").agg(first).select("n", "s1", "s2", "first._id", "first._th")
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "ngram-classes")

    # The signatures, larger than the texts, are made on the way into their one shuffle and
    # name a set by s1 alone: should two classes have it in common, they share a block. A
    # slice has a few rows from each task, not one for each document that holds it.
    slices = on_arrow(texts.select("text"), _slices(n, percent, common), "slice long, mark long")
    agreeing = Window.partitionBy("slice")
    edges = slices.select(F.col("mark").alias("a"), F.min("mark").over(agreeing).alias("b")).where("a <> b")
    blocks = component_roots(edges).withColumnRenamed("node", "s1")
    blocks = stored(classes.join(blocks, "s1").select("node", "root", "n", "_id", "_th"), "ngram-blocks")

    cuts = blocks.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n") / _BLOCK_GRAMS), F.ceil(F.count("*") / _BLOCK_DOCS)).cast("int").alias("cuts")
    )
    wanted = blocks.drop("n").join(cuts, "root")
    # Most documents are in no block, and their texts stay where they are.
    chosen = with_keys_of(texts, wanted, ["_id", "_th"]).join(wanted, ["_id", "_th"])
    # A block too large for one task is cut, and every two of its parts meet once. The texts
    # travel, not their n-grams, which take several times the room.
    own = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other")
    dealt = chosen.select("node", "root", "text", own.alias("own"), other).select(
        "node", "root", "text", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )
    ordered = dealt.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two", "node")
    links = on_arrow(ordered, _links(n, percent), "a long, b long")

    groups = component_roots(links)
    named = classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("_id").alias("component_id"))
    named = named.join(least, "root").select("n", "s1", "s2", "component_id", F.col("root").alias("group"))
    rows = sets.join(named, ["n", "s1", "s2"], "left")
    return rows.select("_id", "_th", F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"), "group")


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the number of its 3-word shingles and its group of documents at 90 percent similarity."""
    docs = read_table(spark, data_dir, "documents")
    found = similar_documents(docs, n=3, percent=90)
    names = [F.when(F.col(c) != -(2**63), F.col(c)).alias(a) for c, a in (("_id", "doc_id"), ("component_id", "component_id"))]
    return found.select(names[0], "n_shingles", names[1])
