"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact whole numbers, computed for several candidates at a time: their components
are biased to be positive and packed into separate fields of one wide integer, so that one
multiplication for each component of an anchor serves all of them. Anchors and candidates
meet in blocks, of which each task handles one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayledger.llm.common import on_arrow, runs_of_key, stored

#: Anchors and candidates of a block at most, about.
_BLOCK = 65_536
#: Candidates of a block at least, so that small tables are spread over tasks as well.
_SMALL = 2_048
#: Anchors, and candidates, that are scored at a time.
_TILE_ANCHORS, _TILE_ROWS = 256, 4_096
#: Bits of a whole number that floating-point units multiply and add exactly.
_EXACT_BITS = 53
_LEAST = np.iinfo(np.int64).min


class Packing:
    """Fields for the scores of vectors with ``length`` components of at most ``bound`` in size.

    Two or more fields of usual vectors fit into the 53 bits that floating-point units handle
    exactly. Numbers too large for that are packed into Python's unbounded integers.
    """

    def __init__(self, length: int, bound: int):
        self.bound = max(1, bound)
        largest = max(1, length) * 2 * self.bound * self.bound
        self.width = largest.bit_length() + 1
        fits = self.width <= _EXACT_BITS
        self.fields = _EXACT_BITS // self.width if fits else 4
        self.dtype, self.whole = (np.float64, np.int64) if fits else (object, object)

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Candidates (rows, components) to packed columns (components, packed rows)."""
        packed = -(-len(rows) // self.fields)
        total = np.zeros((packed, rows.shape[1]), self.dtype)
        for field in range(self.fields):
            part = rows[field * packed : (field + 1) * packed]
            total[: len(part)] += (part + self.bound) * 2 ** (self.width * field)
        return total.T

    def scores(self, anchors: np.ndarray, packed: np.ndarray, count: int) -> np.ndarray:
        """Inner products of all anchors with the first ``count`` packed candidates, held within 64 bits."""
        half = 2 ** (self.width - 1)
        raised = sum(half << (self.width * field) for field in range(self.fields))
        products = (anchors @ packed).astype(self.whole) + raised
        bias = (anchors.sum(1).astype(self.whole) * self.bound + half)[:, None]
        fields = [(products >> (self.width * f) & (2 * half - 1)) - bias for f in range(self.fields)]
        found = np.concatenate(fields, axis=1)
        if self.whole is object:
            found = np.clip(found, _LEAST + 1, np.iinfo(np.int64).max)
        # The last field of an uneven number of candidates has room left at its end.
        return found[:, :count].astype(np.int64)


def _vectors(column: pa.ChunkedArray, length: int, scale: int, dtype: type) -> np.ndarray:
    """Rows of whole components, ``floor(scale * x)``; missing ones at the end are 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    places = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(sizes), length))
    rows[np.repeat(np.arange(len(sizes)), sizes), places] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    if dtype is object:
        return np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)
    return rows


def best_in_range(tiles: Iterator[tuple[np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray, k: int):
    """The ``k`` best scores within each range, ties by smaller id: (anchor, slot, score, id).

    ``tiles`` gives scores (anchors, rows) and ids, in the order of the ids. ``low`` and
    ``high`` (anchors, slots) are the ranges; a range with ``low > high`` finds nothing. Once a
    range has its ``k`` rows, only better ones are looked at.
    """
    slots = low.shape[1]
    floor = low.copy()
    held = [np.zeros(0, np.int64)] * 3
    for scores, ids in tiles:
        found = [held]
        for slot in range(slots):
            a, r = np.nonzero((scores >= floor[:, slot, None]) & (scores <= high[:, slot, None]))
            found.append([a * slots + slot, scores[a, r], ids[r]])
        query, score, row = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])[: len(query)])
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        last = rank == k - 1
        floor.reshape(-1)[query[last]] = score[last] + 1
        held = [c[rank < k] for c in (query, score, row)]
    return held[0] // slots, held[0] % slots, held[1], held[2]


def _search(packing: Packing, length: int, scale: int, k: int, same_label: bool):
    """For each anchor of a block and each of its ranges the best candidates of the block."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs_of_key(batches, ["part", "one", "two"]):
            is_anchor = block["lows"].is_valid()
            anchors, rows = block.filter(is_anchor), block.filter(pc.invert(is_anchor))
            if not (len(anchors) and len(rows)):
                continue
            row_ids, row_labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors = _vectors(rows["vector"], length, scale, packing.dtype)
            # Tiles grow, so that few candidates are kept before there is a floor.
            edges = np.unique(np.minimum([0, 128, 512, 2048, *range(_TILE_ROWS, len(rows) + _TILE_ROWS, _TILE_ROWS)], len(rows)))
            spans = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
            packed = [packing.pack(vectors[a:b]) for a, b in spans]
            for at in range(0, len(anchors), _TILE_ANCHORS):
                own = anchors.slice(at, _TILE_ANCHORS)
                ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
                own_vectors = _vectors(own["vector"], length, scale, packing.dtype)
                low, high = (np.array(own[c].to_pylist(), np.int64) for c in ("lows", "highs"))

                def tiles(ids=ids, labels=labels, own_vectors=own_vectors):
                    for (a, b), columns in zip(spans, packed, strict=True):
                        scores = packing.scores(own_vectors, columns, b - a)
                        same = labels[:, None] == row_labels[a:b]
                        out = ~same | (ids[:, None] == row_ids[a:b]) if same_label else same
                        scores[out] = _LEAST
                        yield scores, row_ids[a:b]

                anchor, slot, score, row = best_in_range(tiles(), low, high, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(row), pa.array(score)],
                    names=["anchor_id", "slot", "id", "score"],
                )

    return work


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & finite


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Rows of another label whose score is a given share of that of an anchor's positive.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` chooses the anchors
    among them. A score is the inner product with the anchor, each component taken as
    ``floor(scale * x)``. An anchor's positives are the ``positives`` best other rows of its
    label. For each, the ``negatives`` best rows of other labels are returned whose score is
    at least ``low_percent`` and at most ``high_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    Ties go to the smaller ``vec_id``.

    Rows with a null id, label or vector, or a null or infinite component, take no part.
    Components that a shorter vector lacks count as 0. Rows that repeat an id each count as a
    candidate, never for an anchor of that id; an anchor's id counts once, with its least
    label and vector. Scores beyond 64 bits are held at their ends. Other columns are ignored.
    No rows, no anchors or no second label: no result.
    """
    usable = rows.where(_usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    table = usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"),
        is_anchor.alias("anchor"),
    )
    size = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    facts = table.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(size)).first()
    count, anchor_count, length, largest = (x or 0 for x in facts)
    packing = Packing(length, int(scale * largest) + 1)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-count // _BLOCK), min(2 * tasks, -(-count // _SMALL)), 1)
    anchor_blocks = max(1, -(-anchor_count // _BLOCK))
    anchors = table.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")

    def searched(ranges: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``ranges``: anchors with ``lows`` and ``highs``. Positives are looked for among the rows of a label only."""
        part = (F.col("label") if same_label else F.lit(0).cast("long")).alias("part")
        block = F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int").alias("one")
        every_row_block = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("two")
        every_anchor_block = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("one")
        own_block = F.pmod(F.xxhash64("id", "vector"), F.lit(row_blocks)).cast("int").alias("two")
        none = F.lit(None).cast("array<long>")
        left = ranges.select(part, "id", "label", "vector", "lows", "highs", block, every_row_block)
        right = table.select(part, "id", "label", "vector", none.alias("lows"), none.alias("highs"), own_block, every_anchor_block)
        met = left.unionByName(right).repartition("part", "one", "two").sortWithinPartitions("part", "one", "two", "id")
        found = on_arrow(met, _search(packing, length, scale, k, same_label), "anchor_id long, slot int, id long, score long")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = [F.array(F.lit(x).cast("long")).alias(n) for x, n in ((_LEAST + 1, "lows"), (-(_LEAST + 1), "highs"))]
    best = searched(anchors.select("*", *everything), positives, same_label=True)
    # At most a few positives for each anchor come together here.
    listed = F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")
    chosen = stored(best.groupBy("anchor_id").agg(listed), "positives")

    def share(percent: int, rounded: str) -> Column:
        exact = f"transform(positives, p -> cast({rounded}(cast(p.score as decimal(25, 0)) * {percent} / 100) as long))"
        return F.expr(f"concat({exact}, array_repeat({'1L' if rounded == 'ceil' else '0L'}, {positives} - size(positives)))")

    ranges = anchors.join(chosen, anchors["id"] == chosen["anchor_id"]).select(
        "id", "label", "vector", share(low_percent, "ceil").alias("lows"), share(high_percent, "floor").alias("highs")
    )
    negative = searched(ranges, negatives, same_label=False)
    named = chosen.select("anchor_id", F.explode("positives").alias("p")).select(
        "anchor_id", (F.col("p.rank") - 1).alias("slot"), F.col("p.id").alias("positive_id"), F.col("p.score").alias("positive_score")
    )
    return negative.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
