"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

Split two vectors into the same segments, each with length L, mean m and standard deviation s. Then
``sum(L * ((m - m')^2 + (s - s')^2))`` is a lower bound on their squared distance, which tightens as the segments get
shorter. A vector's statistics have the same norm as the vector, so the distance bound also bounds the score: the
inner product of the statistics is at least that of the vectors.

Candidates with similar statistics are clustered into a cell, whose centre and radius give an upper bound on their
scores. Each query gets an initial score threshold (``bar``) from a small sample and is routed only to the cells whose
bound meets it. Within a cell, each task searches one candidate block for one query block. It prunes pairs against the
query's current k-th best score, from coarse to fine resolution, and computes exact scores only for the remaining pairs.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from ratewright.functions.vectors import get_element
from ratewright.operators.ranking import first_k_per_group
from ratewright.session import share
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Lengths of consecutive segments, repeated as a pattern along the vector.
Resolution = Sequence[int]
# Ordered from coarse to fine.
RESOLUTIONS = ((16,), (4,), (2,))
# Target candidates per cell and maximum number of cells. Past the maximum, cells grow and are split into more blocks.
CELL_CANDIDATES, MOST_CELLS = 2048, 1024
# Target number of vector components per block, which bounds task memory regardless of dimensionality.
BLOCK_COMPONENTS = 2**21
# Batch sizes that limit how many pairs a task evaluates at once.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 1024
# When more than this fraction of pairs remains, a dense matrix product is faster than gathering individual pairs.
_DENSE_SHARE = 0.02
# Statistics are stored as float32 and scaled so that their products cannot overflow for any integer input.
_SCALE = 2.0**-32
# Assumed maximum rounding error in cell bounds and initial thresholds, relative to the product of the norms.
_ROUNDING = 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vector: str | Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, so an
    empty vector scores 0. Duplicate candidates are ranked separately, and queries with the same id share one ranking.
    Scores are clamped to the ``bigint`` range. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1: {k}")
    query_cells, candidate_cells, width = route_to_cells(
        queries, candidates, k, resolutions, block_components
    )

    def count_blocks_per_cell(rows: DataFrame) -> Column:
        sizes = dict(rows.groupBy("cell").count().collect())
        block_counts = (
            sizes.get(cell, 0) * width / block_components
            for cell in range(max(sizes, default=0) + 1)
        )
        return ceil(get_element(block_counts, "cell"))

    def group_by_tile(
        rows: DataFrame, own_col: str, n_own: Column, other_col: str, n_other: Column
    ) -> GroupedData:
        bucketed = rows.filter(n_other > 0).withColumn(
            own_col, pmod(F.hash("vec_id"), n_own)
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), n_other - 1))
        )
        return replicated.groupBy("cell", "query_block", "block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, resolutions)

    n_query_blocks = count_blocks_per_cell(query_cells)
    n_candidate_blocks = count_blocks_per_cell(candidate_cells)
    tile_results = (
        group_by_tile(
            query_cells, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidate_cells,
                "block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = first_k_per_group(
        tile_results, [desc("score"), "vec_id"], k, by=["query_id"], name="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def route_to_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    resolutions: Sequence[Resolution],
    block_components: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Assign candidates to cells and route each query to every cell that could meet its score threshold.

    Returns the queries with their threshold (``bar``) and one row per ``cell``, the candidates with their ``cell``,
    and the maximum vector length. The sample is at most one block and affects only how much is pruned.
    """
    (queries, query_stats), (candidates, candidate_stats) = map(
        _filter_valid_vectors, (queries, candidates)
    )
    width = max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    sample = candidates.orderBy(xxhash64("vec_id")).limit(
        min(MOST_CELLS, math.ceil(block_components / width))
    )
    index = _CellIndex(
        _Block(sample.toArrow(), width, resolutions),
        math.ceil(candidate_stats["n"] / CELL_CANDIDATES),
    )
    initial_index = share(candidates.sparkSession, index)

    @arrow_udf("cell int, distance double, norm double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return initial_index.value.place(_as_matrix(vectors, width))

    assigned = materialize(
        candidates.withColumn("at", assign_cell("vector")).select(
            *candidates.columns, "at.*"
        )
    )
    for cell, radius, norm in (
        assigned.groupBy("cell").max("distance", "norm").collect()
    ):
        index.radii[cell], index.norms[cell] = radius, norm
    final_index = share(candidates.sparkSession, index)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_AT_ONCE):
                yield final_index.value.route(
                    _Block(batch.slice(start, _QUERIES_AT_ONCE), width, resolutions), k
                )

    routed = materialize(
        queries.mapInArrow(
            route, "vec_id bigint, vector array<bigint>, bar double, cell array<int>"
        )
    )
    release_scratch_tables(queries, candidates)
    return (
        routed.withColumn("cell", explode("cell")),
        assigned.drop("distance", "norm"),
        width,
    )


def _filter_valid_vectors(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return the rows with no null id, vector or component, plus their count and maximum vector length."""
    valid_df = rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    valid_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return materialize_with_metrics(
        valid_df, n=count("*"), width=F.max(F.size("vector"))
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def segment_statistics(vectors: np.ndarray, resolution: Resolution) -> np.ndarray:
    """Return each vector's per-segment means and standard deviations, scaled by the square root of the segment length.

    The standard deviation is omitted for single-component segments.
    """
    period = sum(resolution)
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % period)))
    periods = padded.reshape(len(vectors), padded.shape[1] // period, period)
    statistics = []
    for length, segments in zip(
        resolution, np.split(periods, np.cumsum(resolution)[:-1], axis=2), strict=True
    ):
        statistics.append(segments.mean(axis=2) * math.sqrt(length))
        if length > 1:
            statistics.append(segments.std(axis=2) * math.sqrt(length))
    return np.hstack(statistics)


class _Block:
    """Vectors sorted by id, with their norms, per-resolution statistics and, for queries, score thresholds."""

    def __init__(
        self,
        table: pa.Table | pa.RecordBatch,
        width: int,
        resolutions: Sequence[Resolution],
    ):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.bars = (
            table["bar"].to_numpy()
            if "bar" in table.schema.names
            else np.full(len(table), -np.inf)
        )
        self.vectors = _as_matrix(table["vector"], width)
        self.finest = resolutions[-1]
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.levels = [
            np.float32(segment_statistics(self.vectors, resolution) * _SCALE)
            for resolution in resolutions
        ]


class _CellIndex:
    """A candidate sample and the cells centred on a subset of it, each with a radius and a maximum norm."""

    def __init__(self, sample: _Block, n_cells: int):
        self._sample = sample
        centre_indices = np.linspace(
            0, len(sample.ids), min(n_cells, len(sample.ids)), endpoint=False, dtype=int
        )
        self._centres = segment_statistics(
            sample.vectors[centre_indices], sample.finest
        )
        self.radii, self.norms = np.zeros((2, len(centre_indices)))

    def place(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's nearest cell, its distance to that cell's centre, and its norm."""
        statistics = segment_statistics(vectors, self._sample.finest)
        cell = (
            np.square(self._centres).sum(axis=1) - 2 * statistics @ self._centres.T
        ).argmin(axis=1)
        distance_and_norm = np.linalg.norm(
            [statistics - self._centres[cell], statistics], axis=2
        )
        return pa.StructArray.from_arrays(
            [cell.astype(np.int32), *distance_and_norm], ["cell", "distance", "norm"]
        )

    def route(self, queries: _Block, k: int) -> pa.RecordBatch:
        """Give each query a threshold just below its k-th best sample score and list the cells that could meet it."""
        scores = queries.vectors.astype(float) @ self._sample.vectors.T
        scores[queries.ids[:, None] == self._sample.ids] = -np.inf
        bar = np.sort(np.pad(scores, [(0, 0), (k, 0)], constant_values=-np.inf))[:, -k]
        bar = np.minimum(bar, _LONG.max) - _ROUNDING * queries.norms * self.norms.max(
            initial=0
        )
        # Scores are clamped to the int64 range, so all scores at or below the minimum tie.
        bar[bar <= _LONG.min] = -np.inf

        centre_scores = (
            segment_statistics(queries.vectors, queries.finest) @ self._centres.T
        )
        bounds = np.minimum(
            centre_scores + np.outer(queries.norms, self.radii),
            np.outer(queries.norms, self.norms),
        )
        cells = pa.array(
            list(map(np.flatnonzero, bounds >= bar[:, None])), pa.list_(pa.int32())
        )
        return pa.record_batch(
            {
                "vec_id": queries.ids,
                "vector": list(queries.vectors),
                "bar": bar,
                "cell": cells,
            }
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, resolutions: Sequence[Resolution]
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        block = _Block(candidates, width, resolutions)
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            results.append(
                _search_top_k(
                    _Block(queries.slice(start, _QUERIES_AT_ONCE), width, resolutions),
                    block,
                    k,
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _doubling_slices(size: int, first: int) -> Iterator[slice]:
    """Yield slices that double in length up to a cap, so small early batches set a pruning threshold for the rest."""
    start = 0
    while start < size:
        end = start + min(max(start, first), _CANDIDATES_AT_ONCE)
        yield slice(start, end)
        start = end


def _search_top_k(queries: _Block, candidates: _Block, k: int) -> np.ndarray:
    """Return the query ids, candidate ids and scores of each query's top ``k`` pairs."""
    top_k = np.empty((3, 0), np.int64)
    bar = queries.bars.copy()
    for batch in _doubling_slices(len(candidates.ids), 4 * k):
        query, candidate = _prune_pairs(queries, candidates, batch, bar)
        scores = _exact_scores(queries, query, candidates, candidate)
        top_k = np.hstack(
            [
                top_k,
                np.stack([query, candidates.ids[candidate], scores])[
                    :, scores >= bar[query]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        # Candidates are sorted by id, so later ones lose ties and must strictly exceed the k-th best score.
        bar[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1.0
        top_k = top_k[:, rank < k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _prune_pairs(
    queries: _Block, candidates: _Block, batch: slice, bar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs in ``batch`` whose bound meets the threshold at every resolution."""
    # Lower the threshold by the float32 error, relative to the norms' product, so rounding never prunes a valid pair.
    tolerance = (queries.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    bar = np.float32(
        (bar - tolerance * queries.norms * candidates.norms[batch].max()) * _SCALE**2
    )
    mask = queries.ids[:, None] != candidates.ids[batch]
    for query_stats, cand_stats in zip(queries.levels, candidates.levels, strict=True):
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            mask &= query_stats @ cand_stats[batch].T >= bar[:, None]
        else:
            query, candidate = _mask_to_pairs(mask)
            mask[query, candidate] = (
                np.einsum("ij,ij->i", query_stats[query], cand_stats[batch][candidate])
                >= bar[query]
            )
    query, candidate = _mask_to_pairs(mask)
    return query, candidate + batch.start


def _mask_to_pairs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _exact_scores(
    queries: _Block, query: np.ndarray, candidates: _Block, candidate: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    for start in range(0, len(query), _CANDIDATES_AT_ONCE):
        batch = slice(start, start + _CANDIDATES_AT_ONCE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.vectors[query[batch]],
            candidates.vectors[candidate[batch]],
        )
    for pair in np.flatnonzero(
        queries.norms[query] * candidates.norms[candidate] > _LONG.max / 2
    ):
        unclamped = queries.vectors[query[pair]].astype(object) @ candidates.vectors[
            candidate[pair]
        ].astype(object)
        scores[pair] = min(max(unclamped, _LONG.min), _LONG.max)
    return scores
