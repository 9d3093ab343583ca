"""Jobs that run each operator with its production settings over a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from ratewright.llm.bpe import BpeTokenizer, token_count
from ratewright.llm.chat import audit_conversations, format_turns
from ratewright.llm.collocations import collocations
from ratewright.llm.edit_classes import cluster_near_duplicates
from ratewright.llm.frames import to_utf8
from ratewright.llm.mixing import Mixture, sample_mixture, word_count
from ratewright.llm.packing import Capacity, assemble_sequences, pack_sequences
from ratewright.llm.pieces import tokenize_into_pieces
from ratewright.llm.pii.candidates import KINDS
from ratewright.llm.pii.model import default_span_model
from ratewright.llm.pii.redaction import find_personal_data
from ratewright.llm.popcount_grid import GROUPS_PER_GRID
from ratewright.llm.quality import QualityModel, fit_quality_model
from ratewright.llm.search import quantize, top_inner_products
from ratewright.llm.sharding import assign_shards
from ratewright.llm.simhash import near_duplicate_groups
from ratewright.llm.spelling import count_words, group_spellings, word_occurrences
from ratewright.llm.tables import read_table
from ratewright.llm.url_filter import ALLOW, BLOCK, DAMPING, Rule, classify_urls
from ratewright.sources.scratch import materialize

SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
# Tokenizer used for sequence packing, and the end-of-document token id appended to each document.
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_CAPACITY = Capacity(tokens=1024)
# One in QUALITY_FOLDS documents is held out when training the quality classifier.
QUALITY_FOLDS = 5
# Vectors are quantized to VECTOR_SCALE steps per unit, and one in QUERY_STRIDE is used as a query.
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

MIXTURE = Mixture(
    domains={
        **{f"src{number}": "web" for number in range(0, 8)},
        **{f"src{number}": "reference" for number in range(8, 14)},
        **{f"src{number}": "books" for number in range(14, 20)},
    },
    domain_weights={"web": 0.45, "reference": 0.3, "books": 0.25, "other": 0.1},
    lang_weights={"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the spans flagged as ``certain``."""
    kinds = array(*map(lit, KINDS))

    def serialize_spans(spans: Column) -> Column:
        keyed_spans = transform(
            spans,
            lambda span: struct(
                array_position(kinds, span["kind"]), span.alias("span")
            ),
        )
        sorted_spans = sort_array(keyed_spans)["span"]
        return array_join(
            transform(
                sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_df = find_personal_data(
        read_table(spark, data_dir, "documents"), default_span_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii_df.select(
        "doc_id",
        *(
            count_spans(certain_spans, kind)
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by bytes and co-locating identical texts."""
    passthrough_cols = ["doc_id", crc32(to_utf8()).alias("text_crc32")]
    return assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, passthrough_cols
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents to read in each epoch so that the corpus matches the target mixture weights."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id",
        MIXTURE.domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(materialize(token_counts), MIXTURE, tokens=col("n_tokens"))


def simhash_groups(
    spark: SparkSession, data_dir: str, *, groups_per_grid: int = GROUPS_PER_GRID
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group.

    Above a billion documents, setting ``groups_per_grid`` to 4 or 5 gives the same result faster.
    """
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), groups_per_grid=groups_per_grid
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed ``token_ids``, its token count, and digests of the ids and the decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = BpeTokenizer(
        docs.sparkSession, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    )
    return docs.select("doc_id", tokenizer.round_trip().alias("coded")).select(
        "doc_id",
        token_count("coded.token_ids").alias("n_tokens"),
        sha2("coded.token_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both results."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds: str | None = None,
    damping: float = DAMPING,
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to the link graph.

    Trust and distrust propagate from hosts that the rules mostly allow or block, and from the hosts in ``seeds``: the
    path of a Parquet table with columns ``host`` and ``verdict`` (``allow`` or ``block``).
    """
    seeds_df = None if seeds is None else spark.read.parquet(seeds)
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, seeds=seeds_df, damping=damping
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS == 0


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding held-out documents."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_classifier(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", VECTOR_SCALE)
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then hash the turns and the loss text parsed back from the result."""
    return audit_conversations(
        format_turns(read_table(spark, data_dir, "conversations"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by edit distance."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most strongly associated bigrams and trigrams in each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def _load_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT, SEQUENCE_CAPACITY.longest_piece
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = _load_document_pieces(spark, data_dir, tokenizer_dir)
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_CAPACITY,
    )


def training_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return the sequences' token ids."""
    return assemble_sequences(
        pack_sequences(
            _load_document_pieces(spark, data_dir, tokenizer_dir), SEQUENCE_CAPACITY
        )
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling that it is likely a variant of."""
    return group_spellings(
        count_words(word_occurrences(read_table(spark, data_dir, "documents")))
    )
