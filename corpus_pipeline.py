"""From stored documents to token ids for training a language model.

Every stage takes the documents that the one before kept.  ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import byte_bpe, decontaminate, line_templates, near_duplicates, quality
from barsmith.llm.common import stored, tokenizer_file
from barsmith.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break the quality rules."""
    return quality.good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes recurring lines out of the texts and counts their characters anew."""
    found = line_templates.without_recurring_lines(docs.drop("n_chars"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text and the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    columns = "n_tokens long, ids array<int>, decoded string"
    return byte_bpe.encode_texts(docs, "text", ranks, ["doc_id", "lang", "source"], columns)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that every stage keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
