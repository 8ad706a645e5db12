"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes what the one before it kept and returns the columns of ``documents``, the last one the packed pieces.
Stages work on whole tables and write nothing of their own that a later stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.line_templates import drop_recurring_lines
from bourse.llm.near_duplicates import keep_one_of_each
from bourse.llm.packing import pack
from bourse.llm.quality import keep_good, learned_model
from bourse.llm.suffix_match import remove_contaminated
from bourse.llm.tables import kept, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, taught by the labels table, doesn't reject."""
    return keep_good(docs, learned_model(spark, sf_dir))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, without the lines that many of them share; n_chars follows the text."""
    cleaned = drop_recurring_lines(docs, "dropped_lines").drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of one length."""
    return pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each stage returns is written out and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
