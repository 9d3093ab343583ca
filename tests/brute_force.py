"""Brute-force pandas reference implementation of the effect model."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from ratewright.plans.common_sql import valid_ratings_sql, explode_genres_sql
from tests.comparing import query_pandas


def load_ratings_pdf(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    """Load the valid rows of a ratings table as a pandas DataFrame."""
    return query_pandas(
        data_dir,
        f"SELECT rating_id, user_id, item_id, rating FROM {valid_ratings_sql(table)}",
    )


def load_genre_ratings_pdf(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    """Load valid ratings exploded by genre. Null genres and years become sentinels so that groupby keeps them."""
    key_exprs = "coalesce('genre ' || genre, 'none') AS genre, coalesce(release_year, -1) AS release_year"
    return query_pandas(
        data_dir,
        f"SELECT user_id, item_id, rating, {key_exprs} FROM {explode_genres_sql(valid_ratings_sql(table))}",
    )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


class Effects:
    """Effect model with all effects initialized to 0. One :meth:`sweep` gives the single-pass sequential fit."""

    def __init__(self, train: pd.DataFrame, keys: Sequence[str], penalty: float):
        self.train, self.penalty = train, penalty
        self.mu = train.rating.mean()
        self.effects = {key: pd.Series(dtype=float) for key in keys}

    def predict(self, pdf: pd.DataFrame, without: str | None = None) -> pd.Series:
        terms = (
            pdf[key].map(effect).fillna(0)
            for key, effect in self.effects.items()
            if key != without
        )
        return self.mu + sum(terms)

    def best_effect(self, key: str) -> pd.Series:
        grouped_residuals = (
            self.train.rating - self.predict(self.train, without=key)
        ).groupby(self.train[key])
        return grouped_residuals.sum() / (grouped_residuals.size() + self.penalty)

    def sweep(self) -> "Effects":
        for key in self.effects:
            self.effects[key] = self.best_effect(key)
        return self

    def scorable(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[
            pdf.user_id.isin(self.train.user_id) & pdf.item_id.isin(self.train.item_id)
        ]

    def rmse(self, pdf: pd.DataFrame) -> float:
        pdf = self.scorable(pdf)
        return root_mean_square(pdf.rating - self.predict(pdf))
