"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return documents with their own columns; the last one returns their places in
training sequences.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.decontaminate import contamination
from roomsense.llm.line_runs import without_repeated_lines
from roomsense.llm.near_duplicates import near_duplicate_groups
from roomsense.llm.packing import document_pieces, pack
from roomsense.llm.quality import accepted_documents, fit_quality
from roomsense.llm.tables import read_table
from roomsense.sources.sinks import stage


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality trees accept."""
    return accepted_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without line runs that came before; a document of which nothing is left goes."""
    cleaned = without_repeated_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t\\\\r\\\\n]'")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(docs.columns)


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not give benchmark passages away."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stage(document_pieces(docs, tokenizer), "document-pieces"))


STAGES = [
    ("quality", good_quality),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, keeping each one's result as a table in between."""
    first, *rest = STAGES
    start = first[1](spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return reduce(lambda docs, step: step[1](spark, stage(docs, "stage-documents"), sf_dir), rest, start)
