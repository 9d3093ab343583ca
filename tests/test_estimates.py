"""Tests that approximate jobs stay within their error bounds and that LOESS matches a reference fit."""

import math
from decimal import Decimal, localcontext

import numpy as np
import pytest

from ratewright.models.effects import ITEM_AND_USER, PENALTY
from ratewright.operators.local_fit import student_t_critical_value
from ratewright.operators.loess import fit_loess_by_series
from ratewright.operators.sketches import (
    estimate_distinct,
    estimate_heavy_hitters,
    estimate_profile,
)
from ratewright.plans import evaluation, exploration, profiling
from ratewright.plans.common_sql import (
    id_effect_prediction_ctes,
    join_movies_sql,
    valid_ratings_sql,
    explode_genres_sql,
)
from tests.brute_force import Effects, load_ratings_pdf
from tests.comparing import assert_same_rows, query_rows

# Disable coalescing so that sketches are merged across many partitions, including empty ones.
pytestmark = pytest.mark.usefixtures("no_coalescing")


def assert_near_quantile(
    estimate: float, values, probability: float, rank_tolerance: float
) -> None:
    values = np.array(values)
    assert (values < estimate - 1e-9).sum() <= (probability + rank_tolerance) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - rank_tolerance) * len(
        values
    ) - 1


def assert_heavy_hitters(actual, counts: dict[int, int], k: int) -> None:
    tolerance = math.ceil(0.0005 * sum(counts.values()))
    actual = sorted(actual)
    assert [rank for rank, _, _ in actual] == list(range(1, min(k, len(counts)) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(abs(estimate - counts[key]) <= tolerance for _, key, estimate in actual)
    omitted = counts.keys() - {key for _, key, _ in actual}
    assert all(
        counts[key] + 2 * tolerance >= max(map(counts.get, omitted), default=0)
        for _, key, _ in actual
    )


def test_distinct_counts_per_genre(spark, any_dir):
    counts_sql = "count(DISTINCT user_id), count(DISTINCT item_id)"
    sql = f"SELECT 'genre', genre, {counts_sql} FROM {explode_genres_sql('ratings')} GROUP BY genre"
    sql += f" UNION ALL SELECT 'all', NULL, {counts_sql} FROM ratings"
    exact = {row[:2]: row[2:] for row in query_rows(any_dir, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in profiling.approx_distinct_counts(spark, any_dir).collect()
    }
    assert estimates == {
        group: pytest.approx(counts, rel=0.05, abs=2) for group, counts in exact.items()
    }


def test_distinct_count_at_high_cardinality(spark):
    assert estimate_distinct(spark.range(2_000_000), [], {"n": "id"}).first()[
        0
    ] == pytest.approx(2e6, rel=0.05)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_quartiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exprs = {
        "user_id": "user_id",
        "item_id": "item_id",
        "rating": "rating",
        "rated_at": "epoch(rated_at)",
    }
    summary = {
        row.column_name: row
        for row in profiling.approx_profile_summary(spark, data_dir).collect()
    }
    assert summary.keys() == exprs.keys()
    for name, row in summary.items():
        values = np.ravel(
            query_rows(
                data_dir,
                f"SELECT {exprs[name]}::DOUBLE AS x FROM ratings WHERE NOT isnan(x)",
            )
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean(), rel=1e-12)
        for estimate, probability in [
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ]:
            assert_near_quantile(estimate, values, probability, 0.001)


def test_quartiles_of_many_merged_sketches(spark):
    row = estimate_profile(spark.range(2_000_000, numPartitions=3)).first()
    assert (row.q1, row.median, row.q3) == pytest.approx(
        (500_000, 1_000_000, 1_500_000), abs=1000
    )


def test_heavy_hitter_users_and_items(spark, any_dir):
    actual = profiling.approx_heavy_keys(spark, any_dir).collect()
    for term in ("user", "item"):
        counts = dict(
            query_rows(any_dir, f"SELECT {term}_id, count(*) FROM ratings GROUP BY ALL")
        )
        assert_heavy_hitters(
            [row[1:] for row in actual if row.term == term], counts, 20
        )


@pytest.mark.parametrize(
    "key", ["if(id % 3 = 0, 0, id)", "if(id % 2 = 0, bigint(sqrt(id % 2500)), id)"]
)
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, key):
    df = spark.range(300_000).selectExpr(f"{key} AS key")
    counts = dict(df.groupBy("key").count().toPandas().itertuples(index=False))
    assert_heavy_hitters(estimate_heavy_hitters(df, "key", 20).collect(), counts, 20)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_error_quantiles_per_decade(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scoring_ctes = id_effect_prediction_ctes(
        join_movies_sql(valid_ratings_sql("audit_ratings"))
    )
    errors_sql = "SELECT release_year // 10 * 10, list(abs(rating - prediction)) FROM scored GROUP BY ALL"
    errors = dict(query_rows(data_dir, f"WITH {scoring_ctes} {errors_sql}"))
    result = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(decade, len(values)) for decade, values in errors.items()],
    )
    for decade, _, *estimates in result:
        for estimate, probability in zip(estimates, [0.5, 0.9, 0.99], strict=True):
            assert_near_quantile(estimate, errors[decade], probability, 0.005)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_bootstrap_interval_matches_normal_approximation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = Effects(load_ratings_pdf(data_dir), ITEM_AND_USER, PENALTY).sweep()
    pdf = model.scorable(load_ratings_pdf(data_dir, "audit_ratings"))
    rmse = model.rmse(pdf)
    margin = (
        0.98
        * ((pdf.rating - model.predict(pdf)) ** 2).std()
        / rmse
        / math.sqrt(len(pdf))
    )

    result = evaluation.rmse_confidence_interval(spark, data_dir).first()
    assert result[:2] == pytest.approx((len(pdf), rmse), rel=1e-12)
    assert result[2:] == pytest.approx((rmse - margin, rmse + margin), abs=margin / 4)
    assert_same_rows(evaluation.rmse_confidence_interval(spark, data_dir), [result])


def test_empty_input_returns_null_estimates(spark, empty_dir):
    assert_same_rows(
        evaluation.rmse_confidence_interval(spark, empty_dir), [(0, None, None, None)]
    )
    assert_same_rows(
        profiling.approx_profile_summary(spark, empty_dir).drop("column_name"),
        [(0, *[None] * 6)] * 4,
    )
    assert evaluation.approx_error_quantiles(spark, empty_dir).isEmpty()


def reference_loess_coefficients(x: np.ndarray, x0: float) -> np.ndarray:
    """Return each point's coefficient in the weighted least-squares quadratic at ``x0``, using 60-digit precision."""
    with localcontext(prec=60):
        offsets = np.array([Decimal(value) - Decimal(x0) for value in x])
        weights = (
            np.maximum(
                1 - (abs(offsets) / sorted(abs(offsets))[len(x) * 3 // 4 - 1]) ** 3, 0
            )
            ** 3
        )
        s0, s1, s2, s3, s4 = (
            sum(math.prod([weights, *[offsets] * power])) for power in range(5)
        )
        a = s2 * s4 - s3 * s3
        b = s2 * s3 - s1 * s4
        c = s1 * s3 - s2 * s2
        return (
            weights * (a + offsets * (b + offsets * c)) / (a * s0 + b * s1 + c * s2)
        ).astype(float)


def load_yearly_series(data_dir: str, source_sql: str, label_expr: str) -> list[tuple]:
    means_sql = f"SELECT {label_expr} AS label, release_year AS x, avg(rating) AS y FROM {source_sql} WHERE x NOT NULL GROUP BY ALL"
    series = query_rows(
        data_dir,
        f"SELECT label, list([x, y]) FROM ({means_sql}) GROUP BY label HAVING count(*) >= 8",
    )
    return [(label, *np.array(points).T) for label, points in series]


# Two-sided 95% critical values of Student's t-distribution, from published statistical tables.
@pytest.mark.parametrize(
    ("freedom", "limit"),
    [
        (1, 12.706204736),
        (2, 4.302652730),
        (5, 2.570581836),
        (30, 2.042272456),
        (10_000, 1.960201240),
    ],
)
def test_student_t_critical_values(freedom, limit):
    assert student_t_critical_value(0.95, freedom) == pytest.approx(limit, abs=1e-9)


def test_loess_trend_and_confidence_band_match_reference(spark, any_dir):
    expected = []
    for _, x, y in load_yearly_series(
        any_dir, join_movies_sql(valid_ratings_sql("ratings")), "'all'"
    ):
        residual_matrix = np.eye(len(x)) - [
            reference_loess_coefficients(x, x0) for x0 in x
        ]
        gram = residual_matrix.T @ residual_matrix
        t_critical = student_t_critical_value(
            0.95, np.trace(gram) ** 2 / np.trace(gram @ gram)
        )
        for pos, x0 in enumerate(np.linspace(x.min(), x.max(), 80), 1):
            coefficients = reference_loess_coefficients(x, x0)
            fit = coefficients @ y
            se = math.sqrt(y @ gram @ y / np.trace(gram) * coefficients @ coefficients)
            expected.append(
                (pos, x0, fit, se, fit - t_critical * se, fit + t_critical * se)
            )
    assert_same_rows(exploration.rating_trend_loess(spark, any_dir), expected)


def test_loess_trend_per_genre_matches_reference(spark, any_dir):
    expected = [
        (genre, pos, len(x), x0, reference_loess_coefficients(x, x0) @ y)
        for genre, x, y in load_yearly_series(
            any_dir, explode_genres_sql(valid_ratings_sql("ratings")), "genre"
        )
        for pos, x0 in enumerate(np.linspace(x.min(), x.max(), 80), 1)
    ]
    assert_same_rows(exploration.genre_trend_loess(spark, any_dir), expected)


def test_loess_reproduces_quadratic_and_skips_short_series(spark):
    points_df = spark.range(15).selectExpr(
        "if(id < 8, NULL, 'short') AS name", "if(id = 0, 42, 1990 + id) AS year"
    )
    curve_df = fit_loess_by_series(
        points_df.selectExpr("*", "pow(year / 1000, 2) AS y"), "year", "y", by=["name"]
    )
    expected = [
        (None, pos, 8, x0, (x0 / 1000) ** 2)
        for pos, x0 in enumerate(np.linspace(42, 1997, 80), 1)
    ]
    assert_same_rows(curve_df, expected, tolerance=1e-8)
