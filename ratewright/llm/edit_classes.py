"""Corpus-wide near-duplicate clustering: LSH banding generates candidate pairs, and edit distance verifies them.

Verification is the expensive step, so candidates are generated in rounds, each limited to texts that earlier rounds
left in different clusters. A text is first compared with a single candidate and then with one representative per
bucket, which merges a large group of duplicates without enumerating its pairs. The final round checks every remaining
pair that could still merge two clusters, unless a lower bound on the distance rules it out, so using rounds costs no
recall. That round is quadratic in the number of texts in a bucket that narrowly miss the near-duplicate threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    first,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from ratewright.llm.components import connected_components, label_components
from ratewright.llm.edit_embedding import EditEmbedding, outline
from ratewright.llm.edit_tiles import verify_candidate_pairs
from ratewright.llm.frames import text_of, to_utf8
from ratewright.operators.joins import skew_aware_join, prefilter_by_keys
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize, release_scratch_tables

_DIGEST_BYTES = 16


def cluster_near_duplicates(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the minimum id in its transitive near-duplicate cluster.

    Every edge is verified. Identical texts, including null and empty ones, always share a cluster. Other near
    duplicates are found if they share an LSH band, which is more likely with fewer edits and more bands. Texts are
    never truncated. Rows are clustered by text even if their ids are duplicated or null, and a cluster with only null
    ids has a null ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    hashed_docs = docs.select("doc_id", text_of().alias("text"))
    hashed_docs = hashed_docs.withColumn(
        "digest", substring(unhex(sha2(to_utf8(), 256)), 1, _DIGEST_BYTES)
    )
    agg_exprs = [
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("text").alias("text"),
    ]
    deduplicated = (
        hashed_docs.groupBy("digest").agg(*agg_exprs).withColumn("outline", outline())
    )
    # The generated ids depend on the partition layout, so materialize them before they are used downstream.
    texts = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    node_buckets = materialize(
        texts.select("node", explode(embedding.fingerprint()["bands"]).alias("bucket"))
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1"))
    prefiltered = prefilter_by_keys(node_buckets, buckets, "bucket")
    members = materialize(
        skew_aware_join(
            prefiltered, buckets, "bucket", "inner", count="size", identity=["node"]
        )
    )
    release_scratch_tables(node_buckets, buckets)

    initial_pairs = (
        members.groupBy("node")
        .agg(max_by("leader", struct("size", "leader")))
        .toDF("a", "b")
    )
    roots = connected_components(
        verify_candidate_pairs(initial_pairs, texts, embedding)
    )
    for generate_candidates in (_pair_with_representatives, _get_cross_cluster_pairs):
        multi_cluster_members = _get_multi_cluster_buckets(members, roots)
        edges = verify_candidate_pairs(
            generate_candidates(multi_cluster_members), texts, embedding
        )
        roots = connected_components(union_all(roots.toDF("a", "b"), edges))
        release_scratch_tables(multi_cluster_members, edges)

    clusters = label_components(texts.drop("text", "outline"), roots)
    release_scratch_tables(texts, members)
    clustered_docs = skew_aware_join(
        hashed_docs.drop("text"), clusters, "digest", "inner", count="copies"
    )
    return clustered_docs.selectExpr("doc_id", "component_id AS class_id")


def _get_multi_cluster_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, with their ``root`` and the bucket's ``largest`` cluster."""
    with_roots = materialize(
        skew_aware_join(members, roots, "node").selectExpr(
            "bucket", "node", "coalesce(root, node) AS root"
        )
    )
    cluster_sizes = with_roots.groupBy("bucket", "root").agg(
        count("*").alias("size"), F.min("node").alias("delegate")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        expr("max(struct(size, root, delegate)) AS largest"), count("*").alias("n")
    )
    bucket_stats = materialize(bucket_stats.filter("n > 1"))
    multi_cluster_members = materialize(
        skew_aware_join(with_roots, bucket_stats, "bucket", "inner", identity=["node"])
    )
    release_scratch_tables(with_roots, bucket_stats)
    return multi_cluster_members


def _pair_with_representatives(contested: DataFrame) -> DataFrame:
    """Pair each text outside its bucket's largest cluster with that cluster's representative."""
    return contested.filter("root != largest.root").selectExpr(
        "node AS a", "largest.delegate AS b"
    )


def _get_cross_cluster_pairs(contested: DataFrame) -> DataFrame:
    """Return all cross-cluster pairs in each bucket. At least one node of each is outside the largest cluster."""
    minority_members = contested.filter("root != largest.root").selectExpr(
        "bucket", "node AS other_id", "root AS other_root"
    )
    # The join has a high fan-out. Partitioning by node also lets one task deduplicate a pair found in several buckets.
    repartitioned = contested.repartition(get_shuffle_partitions(contested), "node")
    joined = skew_aware_join(
        repartitioned,
        materialize(minority_members),
        "bucket",
        "inner",
        unique=False,
        origin=contested,
        identity=["node"],
    )
    pairs = joined.filter(
        "root != other_root AND (root = largest.root OR node > other_id)"
    )
    return pairs.selectExpr("node AS a", "other_id AS b")
