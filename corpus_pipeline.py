"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyshelf.llm.jaccard_join import drop_near_duplicates
from tallyshelf.llm.quality import filter_by_quality, learn_quality_rules
from tallyshelf.llm.queries import pack_for_training, read_table
from tallyshelf.llm.secret_scan import BlobLedger
from tallyshelf.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rules or the rules learned from the labels."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute ``n_chars``."""
    return (
        BlobLedger(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the packed sequence segments with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to scratch storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs
