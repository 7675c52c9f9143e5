"""Turns a raw document corpus into packed training sequences.

Each stage takes the documents that the stage before it kept and is stored before the next
one starts, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import document_key, read_table, stored
from wayledger.llm.line_dedup import drop_repeated_lines
from wayledger.llm.ngram_join import similar_documents
from wayledger.llm.packing import pack_documents
from wayledger.llm.quality import with_quality
from wayledger.llm.token_ids import tokenizer_file
from wayledger.llm.toxicity import fit_on_labels, with_toxicity


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return with_quality(docs).where("kept").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on the toxicity labels does not call toxic."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds already, and documents of which nothing else is left."""
    cleaned = drop_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Documents without words resemble nothing and are all kept.
    """
    groups = similar_documents(docs, n=5, percent=80)
    alone = F.when(F.col("group").isNull(), F.struct("_id", "_th")).alias("alone")
    kept = groups.groupBy("group", alone).agg(F.min(F.struct("_id", "_th")).alias("k"))
    chosen = kept.select("k._id", "k._th")
    own = docs.select("*", *document_key())
    return own.join(chosen, ["_id", "_th"], "left_semi").dropDuplicates(["_id", "_th"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages; return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
