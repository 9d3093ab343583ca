"""Train/test split of per-genre rating rows that avoids exploding all ratings again at every step."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from ratewright.functions.catalogue import genre_list
from ratewright.functions.draws import RandomOrder
from ratewright.functions.vectors import get_element
from ratewright.operators.features import explode_genres
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sampling import band_number, is_sampled, compute_rating_bands
from ratewright.operators.sizing import fits_broadcast
from ratewright.operators.splits import TEST_SHARE, KnownKeys, train_test_split
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize_partitions

_GENRE_ROW_COUNT = "coalesce(array_size(genre_list), 1)"


def split_genre_rows(
    ratings: DataFrame,
    validation: DataFrame,
    movies: DataFrame,
    order: RandomOrder,
    share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Run ``train_test_split`` on both sets' per-genre rows. ``order`` distinguishes a rating's rows by ``genre_pos``.

    A catalogue small enough to broadcast is simply joined in every pass. A larger one is joined once: the rating bands
    are computed from counts weighted by each item's number of genres, and the joined ratings are partitioned by whether
    none, some or all of their genre rows could be sampled. Only the last two partitions are scanned for the sampling
    cutoff, and only the last can remove a user or an item from the training set.
    """
    genres = movies.select("item_id", genre_list().alias("genre_list"))
    validation_rows = explode_genres(skew_aware_join(validation, genres, "item_id"))
    if fits_broadcast(genres):
        return train_test_split(
            explode_genres(skew_aware_join(ratings, genres, "item_id")),
            order,
            share,
            validation_rows,
        )

    counts = ratings.groupingSets(
        [["user_id"], ["item_id"], ["item_id", "rating"]],
        "user_id",
        "item_id",
        "rating",
    )
    counts = counts.agg(
        expr("grouping(item_id) + grouping(rating) AS level"), count("*").alias("_rows")
    )
    by_rating, items, users = materialize_partitions(counts, "level", range(3))
    rated_keys = KnownKeys(
        users.select("user_id", "_rows"), items.select("item_id", "_rows")
    )
    weighted = skew_aware_join(
        by_rating, genres, "item_id", origin=items, count="_rows", identity=["rating"]
    )
    bands = compute_rating_bands(weighted, weight=f"_rows * {_GENRE_ROW_COUNT}")

    joined = skew_aware_join(
        ratings, genres, "item_id", origin=items, count="_rows"
    ).withColumn("band", band_number(bands))
    joined = joined.withColumn(
        "_limit",
        get_element([0, *(band.highest_draw(share) for band in bands)], "band"),
    )
    eligibility_args = (
        f"sequence(1, {_GENRE_ROW_COUNT}), genre_pos -> {order.fraction} < _limit"
    )
    eligibility = expr(
        f"int(exists({eligibility_args})) + int(forall({eligibility_args}))"
    )
    ineligible, partly_eligible, fully_eligible = materialize_partitions(
        joined.withColumn("kind", eligibility).drop("_limit"), "kind", range(3)
    )

    candidates = union_all(partly_eligible, fully_eligible)
    quotas = {band.number: (band.quota(share), band.size) for band in bands}
    in_sample = is_sampled(explode_genres(candidates), "band", quotas, order)
    last_pos = f"array_max(transform(sequence(1, {_GENRE_ROW_COUNT}), genre_pos -> ({order.fraction}, genre_pos AS pos))).pos"
    train_keys = rated_keys.without(
        fully_eligible.withColumn("genre_pos", expr(last_pos)).filter(in_sample)
    )

    test_candidates = explode_genres(
        train_keys.assign(candidates, "test", "dropped", alike=True)
    )
    return union_all(
        explode_genres(ineligible).withColumn("split", lit("train")),
        test_candidates.withColumn(
            "split", when(in_sample, col("split")).otherwise("train")
        ),
        train_keys.assign(validation_rows, "validation", "dropped", origin=validation),
    ).drop("band")
