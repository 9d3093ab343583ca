"""Split ratings into training and evaluation sets, so that every evaluated user and item appears in training."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, grouping, lit, when

from ratewright.functions.draws import RandomOrder
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sampling import with_stratified_sample
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize, materialize_partitions

VALIDATION_SHARE = Fraction(1, 10)
TEST_SHARE = Fraction(1, 5)


@dataclass(frozen=True)
class KnownKeys:
    """The distinct users and distinct items of a training set, each with its row count in ``_rows``."""

    users: DataFrame
    items: DataFrame

    @staticmethod
    def of(train_df: DataFrame) -> "KnownKeys":
        """Count the rows per user and per item in a single pass."""
        counts = train_df.groupingSets([["user_id"], ["item_id"]], "user_id", "item_id")
        counts = counts.agg(
            grouping("user_id").alias("of_item"), count("*").alias("_rows")
        )
        users_df, items_df = materialize_partitions(counts, "of_item", [0, 1])
        return KnownKeys(users_df.drop("item_id"), items_df.drop("user_id"))

    def without(self, removed_df: DataFrame) -> "KnownKeys":
        """Return the keys that remain after removing the rows of ``removed_df`` from the training set."""

        def subtract_counts(
            counts_df: DataFrame, removed_counts_df: DataFrame, key: str
        ) -> DataFrame:
            joined_df = counts_df.join(
                removed_counts_df.withColumnRenamed("_rows", "lost"), key, "left"
            )
            return materialize(
                joined_df.selectExpr(key, "_rows - coalesce(lost, 0) AS _rows").filter(
                    "_rows > 0"
                )
            )

        removed_keys = KnownKeys.of(removed_df)
        return KnownKeys(
            subtract_counts(self.users, removed_keys.users, "user_id"),
            subtract_counts(self.items, removed_keys.items, "item_id"),
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose user and item are both known."""
        known_item_df = skew_aware_join(df, self.items, "item_id", "left_semi")
        return skew_aware_join(
            known_item_df, self.users, "user_id", "left_semi", origin=df
        )

    def flag(
        self, df: DataFrame, origin: DataFrame | None = None, alike: bool = False
    ) -> DataFrame:
        """Add the ``user_known`` and ``item_known`` flags, which are false for a null id.

        Set ``alike`` if ``df`` is sampled from the same table as the training set, to detect its hot keys from the
        training counts.
        """
        origin = df if origin is None else origin
        for entity, counts_df in {"user": self.users, "item": self.items}.items():
            known_df = counts_df.selectExpr(f"{entity}_id", f"true AS {entity}_known")
            skew_options = (
                {"origin": counts_df, "count": "_rows"} if alike else {"origin": origin}
            )
            df = skew_aware_join(df, known_df, f"{entity}_id", **skew_options)
        return df.fillna(False, ["user_known", "item_known"])

    def assign(
        self,
        df: DataFrame,
        known_label: str,
        otherwise: str,
        origin: DataFrame | None = None,
        alike: bool = False,
    ) -> DataFrame:
        """Add ``split``, set to ``known_label`` if both the user and the item are known, else to ``otherwise``."""
        split_label = when(expr("user_known AND item_known"), known_label).otherwise(
            otherwise
        )
        return (
            self.flag(df, origin, alike)
            .withColumn("split", split_label)
            .drop("user_known", "item_known")
        )


def holdout_split(
    df: DataFrame,
    random_order: RandomOrder,
    fraction: Fraction = VALIDATION_SHARE,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Add ``band``, ``drawn`` and ``split``, which is ``validation`` for a stratified sample and ``dev`` for the rest.

    A sampled row whose user or item appears in no unsampled row is reassigned to ``dev``, so no row is lost. If a
    ``catalogue`` with one row per item is given, it is joined in, reusing the split's item counts to detect skew.
    """
    df = with_stratified_sample(df, fraction, random_order)
    unsampled_df = df.filter("NOT drawn")
    known_keys = KnownKeys.of(unsampled_df)
    sampled_df = known_keys.assign(
        df.filter("drawn"), "validation", otherwise="dev", alike=True
    )
    split_df = union_all(unsampled_df.withColumn("split", lit("dev")), sampled_df)
    return (
        split_df
        if catalogue is None
        else skew_aware_join(
            split_df, catalogue, "item_id", origin=known_keys.items, count="_rows"
        )
    )


def train_test_split(
    df: DataFrame,
    random_order: RandomOrder,
    fraction: Fraction = TEST_SHARE,
    validation_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``, which is ``test`` for a stratified sample and ``train`` for the rest.

    Rows of ``validation_df`` are appended with the label ``validation``. Test and validation rows whose user or
    item is missing from the training set are labelled ``dropped``.

    Where possible, split ratings before exploding their genres. Otherwise copies of the same rating leak across
    the split, and the test error is underestimated.
    """
    df = with_stratified_sample(df, fraction, random_order)
    train_df = df.filter("NOT drawn")
    known_keys = KnownKeys.of(train_df)
    test_df = known_keys.assign(df.filter("drawn"), "test", "dropped", alike=True)
    split_dfs = [train_df.withColumn("split", lit("train")), test_df]
    if validation_df is not None:
        split_dfs.append(known_keys.assign(validation_df, "validation", "dropped"))
    return union_all(*split_dfs).drop("band", "drawn")
