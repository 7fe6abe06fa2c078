"""Build training sequences from raw documents: language filtering, exact and near deduplication, packing.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last only filters rows, preserving the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from promolens.llm import language
from promolens.llm.exact_dedup import drop_exact_duplicates
from promolens.llm.jobs import pack_documents, read_table
from promolens.llm.near_dedup import drop_near_duplicates
from promolens.session import write_through


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents; drop texts that are null, have no letters or match none."""
    return language.filter_by_language_score(docs, language.train_filters(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all rows with a null id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences, one row per chunk with its ids. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), name)
    return docs
