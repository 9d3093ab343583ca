"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, redaction, mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve the input columns, and all handle empty tables, nulls in any column and texts of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from ratewright.llm import jobs
from ratewright.llm.mixing import sample_mixture
from ratewright.llm.pii.model import default_span_model
from ratewright.llm.pii.redaction import redact
from ratewright.llm.simhash import drop_near_duplicates
from ratewright.llm.tables import read_table
from ratewright.sources.scratch import materialize, release_scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null and empty texts get the same score."""
    return jobs.train_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with their entity type names and recompute ``n_chars``. Null texts stay null."""
    return redact(docs, default_span_model(spark)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain, language and source weights.

    A null language or source is treated as its own group, and duplicate rows are processed together.
    """
    packed = docs.select("doc_id", "text", "lang", "source", struct("*").alias("row"))
    return sample_mixture(packed, jobs.MIXTURE).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text. A null text has no tokens."""
    return jobs.tokenize(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(docs)
        docs = result
    return docs
