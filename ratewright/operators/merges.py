"""Upsert changes into the stored ratings and catalogue.

Each stored row records the change that produced it. A merge then reduces to taking the maximum per key, so it is
idempotent and independent of the order in which changes arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, struct, xxhash64

from ratewright.functions.catalogue import release_year
from ratewright.functions.ratings import is_valid_rating
from ratewright.sources.keyed import KeyedTable
from ratewright.sources.store import Commit, Store

_OUTCOME = "CASE WHEN NOT is_change THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome"


def _deduplicate_by_precedence(
    df: DataFrame, key: list[str], precedence: list[str]
) -> DataFrame:
    """Keep the highest row per key by ``precedence`` (nulls lowest), and flag keys that were in the initial load."""
    payload = [
        name for name in df.columns if name not in (*key, *precedence, "was_stored")
    ]
    # The maximum of a struct uses a sort-based aggregate. A leading hash resolves most comparisons on the sort prefix.
    deduplicated = df.groupBy(xxhash64(*key), *key).agg(
        F.max(struct(*precedence, *payload)).alias("winner"),
        bool_or("was_stored").alias("was_stored"),
    )
    return deduplicated.select(*key, "winner.*", "was_stored")


class CurrentRatings:
    """The latest rating per user and item. Ties prefer feed events over history, then the higher ID."""

    _KEY = ["user_id", "item_id"]

    def __init__(self, store: Store):
        self._table = KeyedTable(store, "current_ratings", self._KEY)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table with the latest ratings in ``history``, unless it already exists."""
        if not self._table.exists():
            self._table.merge(
                self._candidates(history, "rating_id", is_change=False), self._resolve
            )

    def merge(self, events: DataFrame) -> None:
        """Upsert a batch of feed events."""
        self._table.merge(
            self._candidates(events, "event_id", is_change=True), self._resolve
        )

    def read(self) -> DataFrame:
        """Return the current ratings, each with an ``outcome`` of kept, updated or inserted."""
        return self._table.read().selectExpr(*self._KEY, "rating", "rated_at", _OUTCOME)

    def _candidates(self, df: DataFrame, id_column: str, is_change: bool) -> DataFrame:
        lineage = [
            f"{is_change} AS is_change",
            f"{id_column} AS source_id",
            f"{not is_change} AS was_stored",
        ]
        return df.filter(is_valid_rating()).selectExpr(
            *self._KEY, "rating", "rated_at", *lineage
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return _deduplicate_by_precedence(
            df, self._KEY, ["rated_at", "is_change", "source_id"]
        )


class CurrentCatalogue:
    """The catalogue with the latest update applied to each item. Ties prefer the higher update ID.

    A withdrawn item is kept as a tombstone, so that a late-arriving older update can't restore it.
    """

    def __init__(self, store: Store):
        self._table = KeyedTable(store, "catalogue", ["item_id"])

    def start_from(self, movies: DataFrame) -> None:
        """Initialize the table from ``movies``, unless it already exists."""
        if not self._table.exists():
            null_change_columns = [
                "CAST(NULL AS timestamp_ntz) AS changed_at",
                "bigint(NULL) AS update_id",
            ]
            initial_rows = movies.selectExpr(
                "*", *null_change_columns, "false AS withdrawn"
            )
            self._table.merge(
                self._candidates(initial_rows, is_change=False), lambda df: df
            )

    def merge(self, updates: DataFrame, commit: Commit | None = None) -> None:
        """Apply a batch of inserts, corrections and withdrawals, as part of ``commit`` if one is given."""
        self._table.merge(
            self._candidates(updates, is_change=True), self._resolve, commit
        )

    def read(self) -> DataFrame:
        """Return the items that are not withdrawn, each with an ``outcome`` of kept, updated or inserted."""
        active_items = self._table.read().filter("NOT withdrawn")
        return active_items.selectExpr(
            "item_id", "title", "genres", "release_year", _OUTCOME
        )

    def _candidates(self, df: DataFrame, is_change: bool) -> DataFrame:
        derived = {
            "release_year": release_year(),
            "is_change": lit(is_change),
            "was_stored": lit(not is_change),
        }
        return df.select(
            "item_id", "changed_at", "update_id", "withdrawn", "title", "genres"
        ).withColumns(derived)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return _deduplicate_by_precedence(df, ["item_id"], ["changed_at", "update_id"])
