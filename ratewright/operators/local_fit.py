"""Executor-side LOESS routines (Cleveland and Devlin, 1988) for short series and for blocks of long series."""

import numpy as np
import pyarrow as pa

# The fraction of the points used by each local fit, and the number of evenly spaced fits per curve.
SPAN = 0.75
CURVE_POINTS = 80
CONFIDENCE = 0.95


def _local_fit_coefficients(x: np.ndarray, x0: float) -> np.ndarray:
    """Return the coefficient of each observation in the local quadratic fit at ``x0``."""
    kth = int(SPAN * len(x)) - 1
    offsets = (x - x0) / np.partition(np.abs(x - x0), kth)[kth]
    sqrt_weights = np.clip(1 - np.abs(offsets) ** 3, 0, None) ** 1.5
    # Use QR around the weighted mean. In a gap in the data, e.g. from a mistyped year, normal equations or a basis
    # centred on ``x0`` would lose significant precision.
    centre = np.average(x, weights=sqrt_weights)
    orthogonal, triangular = np.linalg.qr(
        np.vander(x - centre, 3) * sqrt_weights[:, None]
    )
    return sqrt_weights * (
        orthogonal @ np.linalg.solve(triangular.T, np.vander([x0 - centre], 3)[0])
    )


def _smoother_matrix(x: np.ndarray, eval_points: np.ndarray) -> np.ndarray:
    return np.array([_local_fit_coefficients(x, x0) for x0 in eval_points])


def student_t_critical_value(confidence: float, dof: float) -> float:
    """Return the two-sided critical value of Student's t-distribution with ``dof`` degrees of freedom."""
    nodes, weights = np.polynomial.legendre.leggauss(256)

    def integrate_density(angle: float) -> float:
        # With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle)^(dof - 1).
        return angle * (weights @ np.cos((nodes + 1) * angle / 2) ** (dof - 1))

    low, high = 0.0, np.pi / 2
    target_mass = confidence * integrate_density(high)
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if integrate_density(middle) < target_mass else (low, middle)
        )
    return float(np.sqrt(dof) * np.tan(middle))


def fit_loess_curve(x: np.ndarray, y: np.ndarray, band: bool) -> dict[str, np.ndarray]:
    """Fit a LOESS curve to points with distinct ``x``, optionally with its standard error and confidence band."""
    grid = np.linspace(x.min(), x.max(), CURVE_POINTS)
    smoother = _smoother_matrix(x, grid)
    fit = smoother @ y
    if not band:
        return {"x": grid, "fit": fit}
    residual_matrix = np.eye(len(x)) - _smoother_matrix(x, x)
    gram = residual_matrix.T @ residual_matrix
    variance = np.square(residual_matrix @ y).sum() / np.trace(gram)
    se = np.sqrt(variance * np.square(smoother).sum(axis=1))
    margin = se * student_t_critical_value(
        CONFIDENCE, np.trace(gram) ** 2 / np.square(gram).sum()
    )
    return {
        "x": grid,
        "fit": fit,
        "se": se,
        "band_low": fit - margin,
        "band_high": fit + margin,
    }


def solve_moments(weights: pa.Array, targets: pa.Array, squared: pa.Array) -> pa.Array:
    """Solve the local fits from the sums of the weights, weighted values and squared weights, times powers of u.

    For an observation at offset u, measured in bandwidths, its factor in ``fit`` is its weight times the quadratic
    in u given by ``coefficients``. ``squares`` is the sum of squares of those factors.
    """
    n = len(weights)
    weights, targets, squared = (
        sums.flatten().to_numpy().reshape(n, -1) for sums in (weights, targets, squared)
    )
    powers = np.add.outer(range(3), range(3))
    coefficients = np.linalg.pinv(weights[:, powers], hermitian=True)[:, 0]
    columns = [
        pa.ListArray.from_arrays(np.arange(n + 1) * 3, coefficients.ravel()),
        np.einsum("pi,pi->p", coefficients, targets),
        np.einsum("pi,pij,pj->p", coefficients, squared[:, powers], coefficients),
    ]
    return pa.StructArray.from_arrays(columns, ["coefficients", "fit", "squares"])


def _residual_matrix_entries(rows: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return a block of the residual matrix I - L. Each input row holds a point's x, bandwidth and coefficients."""
    x0, bandwidth, constant, linear, quadratic = rows.T[:, :, None]
    offsets = (x - x0) / bandwidth
    cbrt_weight = np.maximum(1 - np.abs(offsets * offsets * offsets), 0)
    return (x == x0) - cbrt_weight * cbrt_weight * cbrt_weight * (
        constant + offsets * (linear + offsets * quadratic)
    )


def tile_squares(blocks: pa.Table) -> pa.Table:
    """Return the sum of squared inner products between two blocks of ``rows`` of the residual matrix.

    The inner products are accumulated over the column blocks in ``x``. Off-diagonal tiles count twice, by symmetry.
    """
    pair = [np.array(rows) for rows in blocks["rows"].drop_null().to_pylist()]
    low = max(min(rows[:, 0] - rows[:, 1]) for rows in pair)
    high = min(max(rows[:, 0] + rows[:, 1]) for rows in pair)
    products = np.zeros((len(pair[0]), len(pair[-1])))
    for x in (x_list.values.to_numpy() for x_list in blocks["x"]):
        if x[-1] > low and x[0] < high:
            products += (
                _residual_matrix_entries(pair[0], x)
                @ _residual_matrix_entries(pair[-1], x).T
            )
    return pa.table({"squares": [len(pair) * np.square(products).sum()]})
