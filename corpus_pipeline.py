"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the table directory. All
but the last preserve the `documents` schema. Nulls, empty texts, duplicate rows and extra columns
are handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tablewarden.llm.classifier import filter_by_quality
from tablewarden.llm.corpus import store, get_unique_column_name
from tablewarden.llm.jaccard import drop_near_duplicates
from tablewarden.llm.jobs import fit_mixture, training_token_count
from tablewarden.llm.mixing import classify_topic, sample_mixture
from tablewarden.llm.packing import pack_documents
from tablewarden.llm.secrets import redact_secrets
from tablewarden.sources.scratch import release_materialized
from tablewarden.sources.store import TableStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including those with no words."""
    return filter_by_quality(docs, TableStore(spark, sf_dir).read("labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every part of each credential and recompute `n_chars` where the text changed."""
    hash_col = get_unique_column_name(docs, "text_hash")
    masked_df = redact_secrets(docs.withColumn(hash_col, xxhash64("text")))
    is_changed = xxhash64("text") != col(hash_col)
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(hash_col)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions."""
    _, rates = fit_mixture(docs)
    return sample_mixture(docs, rates, topic=classify_topic())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents that contain words into training sequences, with one row per chunk."""
    return pack_documents(docs, training_token_count())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = TableStore(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous_df)
    return docs
