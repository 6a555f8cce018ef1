"""Exact top-k search by no-random-access aggregation (Fagin, Lotem and Naor 2003).

Rows and queries are partitioned into tiles of bounded size, and each task processes one tile of
each. For every block of rows, it scans sorted lists, one per dimension and sign, in descending
order. The scanned entries give lower and upper bounds on every score, and a query terminates early
once no other row can enter its top k. The exact scores found so far raise the pruning threshold,
so later blocks terminate sooner. The per-tile results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hertzline.session import materialize

BLOCK_ROWS = 4096
TILE_COMPONENTS = 1 << 21

# Scan depths, as fractions of each list, at which the stopping condition is checked. At one half,
# a dimension's two lists together cover every row.
_DEPTHS = (1 / 16, 3 / 8, 7 / 16, 1 / 2)
_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(
    embeddings: DataFrame, scale: int, vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    quantized = F.transform(components, lambda x: F.floor(scale * x))
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_rows.select(F.col("vec_id").cast("long"), quantized.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the top k rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize_embeddings``. The score is the exact
    integer inner product, clamped to fit a long; shorter vectors are zero-padded. Ties go to the
    smaller id. Rows with the query's own id are excluded, and all remaining rows are returned if
    there are fewer than k. Duplicate rows are ranked separately. Queries are deduplicated by id,
    keeping the lexicographically greatest vector.

    Each task holds about ``tile_components`` values per input (at least one block) and sorts
    ``block_rows`` rows at a time. Larger tiles reduce shuffle; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries"
    )

    def compute_tile_count(df: DataFrame, target_tiles: int) -> int:
        count, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
        tile_rows = max(tile_components // (width or 1), block_rows)
        return max(
            math.ceil(count / tile_rows),
            min(target_tiles, math.ceil(count / block_rows)),
            1,
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_query_tiles = compute_tile_count(queries, target_tiles=1)
    n_row_tiles = compute_tile_count(
        rows, target_tiles=math.ceil(parallelism / n_query_tiles)
    )

    def hash_to_tile(n_tiles: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_tiles)).cast("int")

    def explode_tiles(n_tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))

    def group_by_tiles(
        df: DataFrame, query_tile: Column, row_tile: Column
    ) -> GroupedData:
        tile_cols = query_tile.alias("query_tile"), row_tile.alias("row_tile")
        return df.select("vec_id", "vector", *tile_cols).groupBy(
            "query_tile", "row_tile"
        )

    def search(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, row_table, k, block_rows)

    tile_results = (
        group_by_tiles(queries, hash_to_tile(n_query_tiles), explode_tiles(n_row_tiles))
        .cogroup(
            group_by_tiles(
                _limit_duplicates(rows, k),
                explode_tiles(n_query_tiles),
                hash_to_tile(n_row_tiles),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tile_results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _limit_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most k copies of each row, since duplicates share a tile and only k can be returned."""
    counts = rows.groupBy("vec_id", "vector").count()
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    return counts.select("vec_id", "vector", copy_number)


class SortedLists:
    """Descending lists of a block's components and their negations, with the current scan state.

    Including the negations lets every score be written as a sum with non-negative weights. A
    dimension's two lists are in opposite row order, so an entry scanned in one is known in both,
    and an unscanned entry is bounded by the next value in each list.
    """

    def __init__(self, vectors: np.ndarray):
        ascending = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, ascending, axis=1).astype(float)
        self._rows = np.vstack([ascending[:, ::-1], ascending])
        self._values = np.vstack([values[:, ::-1], -values])
        self._seen = np.full(self._values.shape, math.nan)
        self.depth = 0
        self.read_to(0)

    def read_to(self, depth: int) -> None:
        """Scan every list up to ``depth``, tightening the ``at_least`` and ``at_most`` bounds."""
        entries = np.s_[:, self.depth : depth]
        np.put_along_axis(
            self._seen, self._rows[entries], self._values[entries], axis=1
        )
        known = np.fmax(self._seen, _mirror_signs(self._seen))
        next_values = self._values[:, [min(depth, self._values.shape[1] - 1)]]
        self.depth, self.at_most = depth, np.where(np.isnan(known), next_values, known)
        self.at_least = _mirror_signs(self.at_most)


def _mirror_signs(list_values: np.ndarray) -> np.ndarray:
    """Swap each list's values with those of its opposite-sign list and negate them."""
    return -np.roll(list_values, len(list_values) // 2, axis=0)


def find_top_k_candidates(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -math.inf,
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield the query index, top-k candidate row indices and scan depth for each query.

    More than k candidates are returned only on ties for rank k. ``min_scores`` gives, per query, a
    score already reached by k rows outside this block; rows that cannot reach it are pruned.
    """
    lists = SortedLists(rows)
    pending = np.arange(len(queries))
    k = min(k, len(rows))
    weights = np.maximum(np.hstack([queries.astype(float), -queries.astype(float)]), 0)
    tolerances = _rounding_error_bounds(queries, rows)
    min_scores = np.broadcast_to(min_scores, len(queries))
    for depth in sorted({math.ceil(fraction * len(rows)) for fraction in _DEPTHS}):
        lists.read_to(depth)
        unresolved = []
        for start in range(0, len(pending), _QUERY_BATCH_SIZE):
            batch = pending[start : start + _QUERY_BATCH_SIZE]
            lower = weights[batch] @ lists.at_least
            upper = weights[batch] @ lists.at_most
            is_self_match = query_ids[batch, None] == row_ids
            lower[is_self_match] = -math.inf
            lower.partition(-k, axis=1)
            threshold = np.maximum(lower[:, -k], min_scores[batch]) - tolerances[batch]
            is_candidate = (upper >= threshold[:, None]) & ~is_self_match
            is_resolved = (is_candidate.sum(axis=1) <= k) | (2 * depth >= len(rows))
            for query_idx, candidate_mask in zip(
                batch[is_resolved], is_candidate[is_resolved]
            ):
                yield query_idx, np.flatnonzero(candidate_mask), depth
            unresolved.extend(batch[~is_resolved])
        if not unresolved:
            return
        pending = np.array(unresolved)


def _rounding_error_bounds(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bound the combined error of two score bounds per query. Doubles are exact below 2**53."""
    magnitudes = np.abs(queries.astype(float)) @ np.abs(rows.astype(float)).max(axis=0)
    return np.where(
        magnitudes < 2.0**53, 0, magnitudes * (queries.shape[1] + 2) * 2.0**-50
    )


def _search_tile(
    query_table: pa.Table, row_table: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = np.empty((3, 0), np.int64)
    if len(query_table) and len(row_table):
        row_table = row_table.sort_by("vec_id")
        query_ids = query_table["vec_id"].to_numpy()
        row_ids = row_table["vec_id"].to_numpy()
        queries, rows = _to_padded_matrices(query_table["vector"], row_table["vector"])
        top_k = _TopKBuffer(queries, query_ids, k)
        for start in range(0, len(rows), block_rows):
            top_k.challenge(
                rows[start : start + block_rows], row_ids[start : start + block_rows]
            )
        results = top_k.listed()
    return pa.table(list(results), ["query_id", "vec_id", "score"])


class _TopKBuffer:
    """The running top-k row ids and scores for each query. Blocks must arrive in id order."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self._queries = queries
        self._query_ids = query_ids
        self._k = k
        self._best = [np.empty((2, 0), np.int64)] * len(queries)
        self._bars = np.full(len(queries), -math.inf)

    def challenge(self, rows: np.ndarray, row_ids: np.ndarray) -> None:
        """Compute exact scores for a block's candidates and merge them into the top k."""
        may_overflow = _rounding_error_bounds(self._queries, rows) > 0
        candidates = find_top_k_candidates(
            self._queries, self._query_ids, rows, row_ids, self._k, self._bars
        )
        for query_idx, row_indices, _ in candidates:
            exact = rows[row_indices] @ self._queries[query_idx].astype(
                object if may_overflow[query_idx] else np.int64
            )
            scores = np.clip(exact, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
            merged = np.hstack([self._best[query_idx], [row_ids[row_indices], scores]])
            top_k = self._best[query_idx] = merged[
                :, np.argsort(-merged[1], kind="stable")[: self._k]
            ]
            if top_k.shape[1] == self._k:
                # Step down because converting a large score to a double may round it up.
                self._bars[query_idx] = math.nextafter(top_k[1, -1], -math.inf)

    def listed(self) -> np.ndarray:
        """Return the results as a (3, n) array of query ids, row ids and scores."""
        query_ids = self._query_ids.repeat([top_k.shape[1] for top_k in self._best])
        return np.vstack([query_ids, np.hstack(self._best)])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of equal width."""
    columns = [column.combine_chunks() for column in columns]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *map(np.max, lengths))
    for column, row_lengths in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten()
        yield matrix
