"""Removes runs of lines that repeat earlier ones, found in a suffix array of line ids.

Each document is a sequence of line ids. The suffix array is built by prefix doubling: a
suffix's rank by its first *2h* lines comes from sorting the pairs (rank of its first *h*
lines, rank of the next *h*). Suffixes that share their prefix with no other are alone in the
array and leave it, so the table shrinks with every doubling.

An interval of the array whose suffixes have *n* lines in common is a run of *n* lines that
occurs once per suffix. Two ranks name it: that of its first and that of its last *2^k*
lines. For each line the shortest runs of at least ``least_words`` words that begin or end
there are looked up; the union of those that occur earlier is the union of all maximal
repeated runs, and their lines are removed. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayledger.llm.common import document_key, read_table, stored, text_or_empty

LEAST_WORDS = 50
_DOC = ["_id", "_th"]
_BLANKS = " \t\r\x0b\f"


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Lines that hold a word: place among them, place in the text, id, and the runs that start or end there.

    ``first`` and ``last`` bound, for a line, the shortest run that ends with it and the
    shortest that begins after it with at least ``least_words`` words (null: none).
    """
    split = F.split(text_or_empty(), "\n")
    numbered = F.transform(split, lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(_BLANKS)).alias("line")))
    # An entry without words opens each document, so that a run can begin with its first line.
    opening = F.array(F.struct(F.lit(-1).alias("at"), F.lit("").alias("line")))
    entries = F.concat(opening, F.filter(numbered, lambda e: e["line"] != ""))
    words = F.when(F.col("e.line") == "", 0).otherwise(F.size(F.split("e.line", f"[{_BLANKS}]+")))
    rows = docs.select(*document_key(), F.posexplode(entries).alias("seq", "e")).select(
        *_DOC,
        (F.col("seq") - 1).alias("seq"),
        F.col("e.at").alias("at"),
        F.xxhash64("e.line").alias("h1"),
        F.xxhash64(F.lit(1), F.col("e.line")).alias("h2"),
        words.alias("words"),
    )
    in_order = Window.partitionBy(*_DOC).orderBy("seq")
    # A row that came twice gave every line twice.
    rows = rows.withColumn("before", F.lag("seq").over(in_order)).where("before is null or before <> seq")
    rows = rows.withColumn("total", F.sum("words").over(in_order))
    far = Window.unboundedPreceding
    ends_here = Window.partitionBy(*_DOC).orderBy("total").rangeBetween(far, -least_words)
    starts_after = Window.partitionBy(*_DOC).orderBy(F.col("total").desc()).rangeBetween(far, -least_words)
    return rows.select(
        *_DOC, "seq", "at", "h1", "h2",
        (F.max("seq").over(ends_here) + 1).alias("first"),
        F.min("seq").over(starts_after).alias("last"),
    )


def _ranked(names: DataFrame, by: list[str], job: str) -> DataFrame:
    """Ranks of the distinct ``by`` values that occur more than once, rising in sorted order.

    The number of a row in a sorted, range-partitioned table rises with the order; gaps
    between partitions do no harm. Stored, so that a rank never changes.
    """
    repeated = names.groupBy(*by).count().where("count > 1").drop("count")
    ordered = repeated.repartitionByRange(*by).sortWithinPartitions(*by)
    return stored(ordered.withColumn("rank", F.monotonically_increasing_id()), job)


def _repeats(runs: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """Runs of 2^k to 2^(k+1) - 1 lines that occur earlier as well."""
    own = runs.where((F.col("size") >= 1 << k) & (F.col("size") < 2 << k))
    head = ranks.withColumnRenamed("rank", "head").withColumnRenamed("seq", "start")
    tail = ranks.select(*_DOC, (F.col("seq") + (1 << k)).alias("end"), F.col("rank").alias("tail"))
    # For runs of exactly 2^k lines both ranks are one.
    placed = own.join(head, [*_DOC, "start"])
    placed = placed.join(tail, [*_DOC, "end"]) if k else placed.withColumn("tail", F.col("head"))
    interval = ["size", "head", "tail"]
    place = F.struct("_id", "_th", "start")
    first = placed.groupBy(*interval).agg(F.min(place).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    return placed.join(first, interval).where(place > F.col("original")).select(*_DOC, "start", "end")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document the places of its lines that lie in a repeated run and are not its first copy.

    Columns: ``_id``, ``_th`` (see ``document_key``), ``gone`` (line numbers from 0, ascending).
    """
    lines = stored(_lines(docs, least_words), "document-lines")
    real = lines.where("seq >= 0")
    ranks = real.join(_ranked(real, ["h1", "h2"], "line-ranks"), ["h1", "h2"]).select(*_DOC, "seq", "rank")
    ranks = stored(ranks, "suffix-ranks")
    following = lines.select(*_DOC, (F.col("seq") + 1).alias("start"), (F.col("last") + 1).alias("end"))
    ending = real.select(*_DOC, (F.col("first")).alias("start"), (F.col("seq") + 1).alias("end"))
    runs = following.unionByName(ending).dropna().distinct()
    # A run repeats only if its first and its last line do.
    edge = ranks.select(*_DOC, F.col("seq").alias("start"))
    runs = runs.join(edge, [*_DOC, "start"], "left_semi")
    runs = runs.join(edge.select(*_DOC, (F.col("start") + 1).alias("end")), [*_DOC, "end"], "left_semi")
    runs = stored(runs.withColumn("size", F.col("end") - F.col("start")), "line-runs")
    longest = runs.agg(F.max("size")).first()[0] or 0

    found, k = _repeats(runs, ranks, 0), 0
    while 2 << k <= longest:
        span = Window.partitionBy(*_DOC).orderBy("seq").rangeBetween(1 << k, 1 << k)
        pairs = ranks.withColumnRenamed("rank", "r1").withColumn("r2", F.max("r1").over(span)).where("r2 is not null")
        pairs = stored(pairs, "suffix-pairs")
        ranks = pairs.join(_ranked(pairs, ["r1", "r2"], "run-ranks"), ["r1", "r2"]).select(*_DOC, "seq", "rank")
        ranks, k = stored(ranks, "suffix-ranks"), k + 1
        found = found.unionByName(_repeats(runs, ranks, k))
    gone = found.select(*_DOC, F.explode(F.sequence("start", F.col("end") - 1)).alias("seq")).distinct()
    return gone.join(lines.select(*_DOC, "seq", "at"), [*_DOC, "seq"]).groupBy(*_DOC).agg(F.array_sort(F.collect_list("at")).alias("gone"))


def _without(lines: Column, gone: Column) -> Column:
    """The stretches of ``lines`` between the removed ones."""
    bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    stretch = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.slice(lines, F.element_at(bounds, i) + 2, F.element_at(bounds, i + 1) - F.element_at(bounds, i) - 1),
    )
    return F.flatten(stretch)


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove from every text the runs of lines, ``least_words`` words or longer, that occur earlier.

    Earlier means in a document with a smaller ``doc_id`` (then by text), or further up in
    the same text; the first copy of a run stays, wherever it is. Lines compare without
    the blanks around them, and lines without words neither break nor lengthen a run.
    A run that overlaps its own first copy counts as a copy.

    Returns the columns of ``docs`` with the shorter ``text``, plus ``lines_removed`` (a
    column of that name is replaced). Null texts stay null; texts without repeats stay as
    they are; a copy of a whole document becomes empty. Rows equal in ``doc_id`` and text
    are one document and come back once. No documents: no rows.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    keyed = docs.select(*[F.col(f"`{c}`") for c in names], *document_key())
    joined = keyed.join(repeated_lines(docs, least_words), _DOC, "left").dropDuplicates(_DOC)
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(_without(F.split("text", "\n"), F.col("gone")), "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in names]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("lines_removed"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of 50 words or more that an earlier line run already holds."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
