"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four only filter rows and preserve the input schema, regardless of column names. The first
stage drops null and empty texts, and the third drops duplicate rows. A null id is treated like any
other id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm.decontamination import drop_contaminated
from kickstand.llm.language_id import filter_by_language, train_language_model
from kickstand.llm.near_duplicates import SimHashConfig, drop_near_duplicates
from kickstand.llm.quality_rules import drop_low_quality
from kickstand.llm.queries import pack_for_training
from kickstand.llm.tables import read_table
from kickstand.runtime import materialize, repartition_small_input


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labeled rows and drop texts mostly in unknown languages.

    Texts that are null or have no letters are dropped. If no row is labeled, all others are kept.
    """
    docs = repartition_small_input(docs)
    return filter_by_language(docs, train_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return drop_low_quality(repartition_small_input(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(
        repartition_small_input(docs), SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, one row per chunk. A null text yields only the EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
