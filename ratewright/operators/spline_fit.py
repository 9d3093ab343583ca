"""Fit a penalised natural cubic spline (Wood, 2017) from the sufficient statistics of each knot interval.

Within an interval, the spline is a combination of four basis functions: two linear ones, weighted by its values at
the two knots, and two cubic ones that vanish at both knots, weighted by its second derivatives there.
"""

import numpy as np
import pyarrow as pa

N_SHAPES = 4
# GCV scores within this tolerance of the minimum count as ties, and the smoothest tied fit is chosen.
SCORE_TOLERANCE = 1e-12
FIT_TYPE = pa.struct(
    {
        "lam": pa.float64(),
        "edf": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "covariances": pa.list_(pa.float64()),
    }
)


def _basis_and_penalty_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two linear maps of the spline's values at the knots.

    The first gives the basis function weights in each interval. The second gives a vector whose squared norm is
    the integral of the squared second derivative, with the knots scaled to [0, 1].
    """
    widths = np.diff(knots) / (knots[-1] - knots[0])
    identity = np.eye(len(knots))
    second_diffs = np.diff(np.diff(identity, axis=0) / widths[:, None], axis=0)
    tridiagonal = (
        np.diag(widths[:-1] + widths[1:]) / 3
        + (np.diag(widths[1:-1], 1) + np.diag(widths[1:-1], -1)) / 6
    )
    second_derivs = np.pad(np.linalg.solve(tridiagonal, second_diffs), [(1, 1), (0, 0)])
    scale = widths[:, None] ** 2 / 6
    basis_maps = np.stack(
        [
            identity[:-1],
            identity[1:],
            scale * second_derivs[:-1],
            scale * second_derivs[1:],
        ],
        axis=1,
    )
    return basis_maps, np.linalg.solve(np.linalg.cholesky(tridiagonal), second_diffs)


def fit_spline(
    knots: list[float], intervals: list[dict], penalties: list[float]
) -> dict:
    """Return the fit whose penalty ``lam`` minimises the generalised cross-validation (GCV) score.

    Each interval holds its index (``stretch``), its point count (``n``), and the sums of the squared responses
    (``squares``), of the pairwise basis function products (``products``) and of the basis functions times the
    response (``targets``). The result includes each interval's basis function weights and their covariances.
    """
    basis_maps, penalty_factor = _basis_and_penalty_matrices(np.array(knots))
    n, sum_squares = (
        sum(interval[name] for interval in intervals) for name in ("n", "squares")
    )
    gram = sum(
        basis_maps[interval["stretch"]].T
        @ interval["products"]
        @ basis_maps[interval["stretch"]]
        for interval in intervals
    )
    rhs = sum(
        interval["targets"] @ basis_maps[interval["stretch"]] for interval in intervals
    )

    # In this basis the design matrix is orthonormal and the penalty is diagonal, so a fit only shrinks coefficients.
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    _, singular_values, rotation = np.linalg.svd(penalty_factor @ whitening)
    basis = whitening @ rotation.T
    coefficients = rhs @ basis
    penalties = np.sort(penalties)
    shrinkage = 1 / (1 + np.outer(penalties, np.pad(singular_values**2, (0, 2))))
    rss = (
        max(sum_squares - coefficients @ coefficients, 0)
        + (1 - shrinkage) ** 2 @ coefficients**2
    )
    edf = shrinkage.sum(axis=1)
    gcv_scores = n * rss / (n - edf) ** 2
    best_idx = np.flatnonzero(gcv_scores <= gcv_scores.min() + SCORE_TOLERANCE)[-1]

    local_basis = basis_maps @ basis
    covariances = (
        rss[best_idx]
        / (n - edf[best_idx])
        * (local_basis * shrinkage[best_idx])
        @ local_basis.mT
    )
    weights = local_basis @ (shrinkage[best_idx] * coefficients)
    return {
        "lam": penalties[best_idx],
        "edf": edf[best_idx],
        "weights": weights.ravel(),
        "covariances": covariances.ravel(),
    }
