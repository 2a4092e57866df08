"""Approximate maximum inner product search, using an IVF index with adaptive dimension sampling.

Vectors are augmented with one coordinate that maps them onto a sphere, where the largest inner product is the smallest
distance. They are randomly rotated, clustered into inverted lists and stored in column blocks. After the rotation any
subset of coordinates is an unbiased sample of a distance, so the search accumulates one block at a time and prunes a
candidate as soon as its partial distance is implausible for a neighbour (Gao and Long, "High-Dimensional Approximate
Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023). The remaining candidates
are scored exactly.

Vectors whose norm is far below the maximum would all map to nearly the same point, so each band of similar norms has
its own sphere. Bands are searched in descending norm order, each only for the queries whose results it could improve.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    desc,
    explode,
    floor,
    from_json,
    lit,
    log,
    percentile,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from taktline.llm.arrays import pack_binary, unpack_binary
from taktline.plans.scratch import Scratch

# Maximum number of inverted lists, and the number of vectors sampled per list to fit the centroids.
MAX_LISTS = 4096
SAMPLE_PER_LIST = 40

# Number of queries searched exactly to calibrate how many lists to probe.
CALIBRATION_QUERIES = 200

# A list and the queries that probe it are split into parts of about this many rows; a task joins one part of each.
PART_ROWS = 4096

# Exclusive upper bound on the ratio of the largest to the smallest norm within a band.
_BAND_RATIO = 4

_TILE_NUMBERS = 2**21
_CLUSTERING_STEPS = 10

# Tolerance for rounding error in single-precision distances between unit vectors.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class SearchSpace:
    """The transform onto the rotated unit sphere used for searching, and the list centroids on that sphere."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the sphere: scale by the maximum norm, augment to unit length and rotate."""
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return (np.column_stack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Map queries onto the sphere: normalize (only direction matters) and rotate, with a zero extra coordinate."""
        return (queries / _norms(queries)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )

    def distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to the equivalent squared distance on the sphere."""
        return 2 - 2 * scores / _norms(queries) / self.longest

    def lists_by_nearness(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-self.aim(queries) @ self.centres.T, axis=1, kind="stable")


@dataclass(frozen=True)
class IvfIndex:
    """An inverted file index. ``cells`` holds all vectors, one list part per row; ``sizes`` counts vectors per list."""

    space: SearchSpace
    cells: DataFrame
    sizes: np.ndarray
    block_width: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    significance: float = 1e-3,
    max_lists: int = MAX_LISTS,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all other vectors if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1,
    ties broken by smaller id), ``vec_id`` and ``score``, the inner product of the original vectors in double precision.
    A query never matches its own id. Enough lists are probed to cover a fraction ``recall`` of the true neighbours, and
    each pruning test drops a true neighbour with probability at most ``significance``. Every vector is indexed, unless
    its norm is too small for it to be any query's neighbour. Only the list centroids are fitted on a sample, of at most
    ``SAMPLE_PER_LIST * max_lists`` vectors per band.

    Rows are dropped if their id is null, or their vector is null, empty, zero or contains a null or non-finite value.
    Duplicate ids keep the lexicographically smallest vector. Vectors with fewer dimensions are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = vectors.sparkSession
    metric_exprs = {
        "rows": F.count("*"),
        "width": F.max(F.size("vector")),
        "longest": F.max("norm"),
    }
    with Scratch(spark) as scratch:
        vectors, vector_stats = scratch.stage_measured(
            _select_valid_vectors(vectors), **metric_exprs
        )
        queries, query_stats = scratch.stage_measured(
            _select_valid_vectors(queries), **metric_exprs
        )
        if not vector_stats["rows"] or not query_stats["rows"]:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        n_dims = max(vector_stats["width"], query_stats["width"])
        padded = concat(
            "vector", array_repeat(lit(0.0), n_dims - F.size("vector"))
        ).alias("vector")
        vectors, queries = vectors.select("id", padded, "norm"), queries.select(
            "id", padded, "norm"
        )
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_dims + 1, n_dims + 1))
        )

        band_col = floor(
            log(float(_BAND_RATIO), vector_stats["longest"] / col("norm"))
        ).alias("band")
        bands = sorted(
            vectors.groupBy(band_col).agg(F.count("*"), F.max("norm")).collect()
        )
        results, active_queries = None, queries
        for band, n_rows, max_norm in bands:
            if results is not None:
                results = scratch.stage(results)
                is_done = col("bound") > col("norm") * max_norm * (1 + _ROUNDING)
                active_queries = (
                    active_queries.join(_kth_best_scores(results, k), "id", "left")
                    .filter(~is_done.eqNullSafe(True))
                    .drop("bound")
                )
                active_queries, query_stats = scratch.stage_measured(
                    active_queries, rows=F.count("*")
                )
                if not query_stats["rows"]:
                    break
            band_vectors = vectors.filter(band_col == band).drop("norm")
            index = _build_index(
                band_vectors,
                n_rows,
                SearchSpace(max_norm, rotation),
                max_lists,
                scratch,
            )
            n_probes = _probes_for(
                recall,
                index,
                _sample_by_hash(
                    active_queries, query_stats["rows"], CALIBRATION_QUERIES
                ),
                k,
            )
            routed = scratch.stage(
                _assign_probe_lists(active_queries.drop("norm"), index, n_probes, k)
            )

            # Search the nearest lists first to get a lower bound per query, so the other scans can prune early.
            near_hits = _search_lists(
                index,
                routed.withColumn("bound", lit(-math.inf)),
                "near",
                k,
                significance,
            )
            near_hits = scratch.stage(
                _top_k_per_query(
                    (
                        near_hits
                        if results is None
                        else near_hits.unionByName(results.drop("rank"))
                    ),
                    k,
                )
            )
            far_hits = _search_lists(
                index,
                routed.join(_kth_best_scores(near_hits, k), "id"),
                "far",
                k,
                significance,
            )
            results = _top_k_per_query(near_hits.drop("rank").unionByName(far_hits), k)
        return Scratch(spark).stage(results)


def scan_list(
    points: np.ndarray, radii: np.ndarray, blocks: list[np.ndarray], limits: np.ndarray
):
    """Return the query indices, row indices and squared distances of the pairs that pass every pruning test.

    After block ``b``, a pair is pruned if its partial distance exceeds ``limits[b]`` times its query's radius.
    """
    offset = blocks[0].shape[1]
    query_block = points[:, :offset]
    distances = (
        (query_block**2).sum(axis=1)[:, None]
        + (blocks[0] ** 2).sum(axis=1)
        - 2 * query_block @ blocks[0].T
    )
    query_idx, row_idx = np.nonzero(
        distances <= (radii * limits[0] + _ROUNDING)[:, None]
    )
    distances = distances[query_idx, row_idx]
    for block, limit in zip(blocks[1:], limits[1:]):
        diff = points[:, offset : offset + block.shape[1]].take(query_idx, axis=0)
        diff -= block.take(row_idx, axis=0)
        distances += np.einsum("ij,ij->i", diff, diff)
        keep_idx = np.flatnonzero(
            distances <= (radii * limit + _ROUNDING).take(query_idx)
        )
        query_idx = query_idx.take(keep_idx)
        row_idx = row_idx.take(keep_idx)
        distances = distances.take(keep_idx)
        offset += block.shape[1]
    return query_idx, row_idx, distances


def compute_pruning_thresholds(widths: list[int], significance: float) -> np.ndarray:
    """Return, per block, the cumulative fraction of a squared distance exceeded with probability ``significance``.

    The fraction in the first ``d`` of ``n`` randomly rotated coordinates follows Beta(d / 2, (n - d) / 2).
    """
    edges = np.linspace(0, 1, 2001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    thresholds = []
    for n_dims in np.cumsum(widths)[:-1]:
        log_pdf = (n_dims / 2 - 1) * np.log(midpoints) + (
            (sum(widths) - n_dims) / 2 - 1
        ) * np.log1p(-midpoints)
        tail_mass = np.cumsum(np.exp(log_pdf - log_pdf.max())[::-1])[::-1]
        thresholds.append(
            edges[np.count_nonzero(tail_mass >= significance * tail_mass[0])]
        )
    return np.array([*thresholds, 1.0])


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # A null or non-finite component makes the norm null, NaN or infinite.
    with_norm = vectors.withColumn(
        "norm", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    )
    valid = with_norm.filter(
        col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )
    return (
        valid.groupBy("id")
        .agg(F.min(struct("vector", "norm")).alias("chosen"))
        .select("id", "chosen.*")
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _sample_by_hash(rows: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Deterministically sample at most ``size`` rows by a hash of their id."""
    sample_key = shiftrightunsigned(xxhash64("id"), 11) / float(2**53)
    return (
        rows.filter(sample_key <= 1.5 * size / n_rows)
        .orderBy(sample_key, "id")
        .limit(size)
        .toArrow()
    )


def _build_index(
    vectors: DataFrame,
    n_rows: int,
    space: SearchSpace,
    max_lists: int,
    scratch: Scratch,
) -> IvfIndex:
    """Fit the centroids on a bounded sample, then assign every vector to the list of its nearest centroid."""
    n_lists = min(math.isqrt(n_rows), max_lists)
    sample = space.place(
        _to_matrix(_sample_by_hash(vectors, n_rows, n_lists * SAMPLE_PER_LIST))
    )
    space = replace(space, centres=_fit_spherical_kmeans(sample, n_lists))
    block_width = max(16, len(space.rotation) // 16)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "list",
                pa.array(
                    _nearest_centroids(space.place(_to_matrix(batch)), space.centres)
                ),
            )

    def pack_cell(key: tuple, rows: pa.Table) -> pa.Table:
        originals = _to_matrix(rows)
        blocks = np.hsplit(
            space.place(originals), np.cumsum(_block_widths(space, block_width))[:-1]
        )
        arrays = {
            "ids": rows["id"].to_numpy(),
            "originals": originals,
            "blocks": np.concatenate(blocks, axis=None),
        }
        binary_cols = {
            name: pack_binary(values.ravel(), [0, values.size])
            for name, values in arrays.items()
        }
        return pa.table({"list": [key[0]], "part": [key[1]], **binary_cols})

    assigned = scratch.stage(
        vectors.mapInArrow(assign_lists, "id long, vector array<double>, list long")
    )
    counts = dict(assigned.groupBy("list").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(len(space.centres))])
    parts = assigned.withColumn(
        "part", pmod(xxhash64("id"), _num_list_parts(sizes))
    ).groupBy("list", "part")
    cells = parts.applyInArrow(
        pack_cell, "list long, part long, ids binary, originals binary, blocks binary"
    )
    return IvfIndex(space, scratch.stage(cells), sizes, block_width)


def _num_list_parts(sizes: np.ndarray) -> Column:
    """Return the number of parts that the rows of each ``list`` are split into."""
    return from_json(lit(str((-(-sizes // PART_ROWS)).tolist())), "array<long>")[
        col("list")
    ]


def _block_widths(space: SearchSpace, block_width: int) -> list[int]:
    coordinates = range(len(space.rotation))
    return [
        len(block)
        for block in np.array_split(
            coordinates, max(1, len(coordinates) // block_width)
        )
    ]


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    tiles = np.array_split(points, 1 + len(points) * len(centres) // _TILE_NUMBERS)
    return np.concatenate([(tile @ centres.T).argmax(axis=1) for tile in tiles])


def _fit_spherical_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first points of a randomly ordered sample."""
    centroids = np.unique(points[:n_lists], axis=0)
    for _ in range(_CLUSTERING_STEPS):
        # Start from a small multiple of the previous centroid so that an empty cluster keeps its position.
        sums = centroids * 1e-3
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = sums / _norms(sums)[:, None]
    return centroids


def _top_k_indices(query_idx: np.ndarray, k: int, *keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``k`` pairs of each query, sorted ascending by ``keys``."""
    order = np.lexsort((*keys[::-1], query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_cols = [name for name in scored.columns if name != "query_id"]
    return scored.select("query_id", rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )


def _kth_best_scores(top_k: DataFrame, k: int) -> DataFrame:
    """Return the k-th best score as ``bound`` for each query ``id`` that has ``k`` neighbours."""
    return top_k.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("bound")
    )


def _probes_for(recall: float, index: IvfIndex, sample: pa.Table, k: int) -> int:
    """Estimate how many lists to probe to reach ``recall``, using an exact search for a sample of queries."""
    queries = _to_matrix(sample)
    query_ids = sample["id"].to_numpy()
    probe_ranks = (
        np.argsort(index.space.lists_by_nearness(queries), axis=1).astype(np.int32) + 1
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in (
            batch.slice(row_idx, 1)
            for batch in batches
            for row_idx in range(len(batch))
        ):
            ids, originals = _unpack_cell(cell)
            scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ originals.T)
            top_idx = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :k]
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(top_idx.shape[1]),
                    "vec_id": ids[top_idx].ravel(),
                    "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                    "probe": probe_ranks[:, cell["list"][0].as_py()].repeat(
                        top_idx.shape[1]
                    ),
                }
            )

    cells = index.cells.select("list", "ids", "originals")
    ground_truth = _top_k_per_query(
        cells.mapInArrow(
            search_brute_force, "query_id long, vec_id long, score double, probe int"
        ),
        k,
    )
    return math.ceil(ground_truth.agg(percentile("probe", float(recall))).first()[0])


def _unpack_cell(cell: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, _ = unpack_binary(cell["ids"], np.int64)
    return ids, unpack_binary(cell["originals"], np.float64)[0].reshape(len(ids), -1)


def _assign_probe_lists(
    queries: DataFrame, index: IvfIndex, n_probes: int, k: int
) -> DataFrame:
    """Add the lists that each query probes: ``near``, which together hold over ``k`` vectors, and ``far``, the rest."""
    space, sizes = index.space, index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_rows = max(1, _TILE_NUMBERS // len(sizes))
        for tile in (
            batch.slice(start, tile_rows)
            for batch in batches
            for start in range(0, len(batch), tile_rows)
        ):
            probe_orders = space.lists_by_nearness(_to_matrix(tile))
            n_near = np.maximum(
                (sizes[probe_orders].cumsum(axis=1) <= k).sum(axis=1) + 1,
                n_probes // 16,
            )
            near_lists = pa.array(
                [order[:n] for order, n in zip(probe_orders, n_near)],
                pa.list_(pa.int64()),
            )
            far_lists = pa.array(
                [order[n:n_probes] for order, n in zip(probe_orders, n_near)],
                pa.list_(pa.int64()),
            )
            yield tile.append_column("near", near_lists).append_column("far", far_lists)

    return queries.mapInArrow(
        route_queries,
        "id long, vector array<double>, near array<long>, far array<long>",
    )


def _search_lists(
    index: IvfIndex, queries: DataFrame, lists_col: str, k: int, significance: float
) -> DataFrame:
    """Return the top ``k`` vectors that reach a query's ``bound`` from each part of each list in ``lists_col``."""
    space = replace(index.space, centres=None)
    widths = _block_widths(index.space, index.block_width)
    limits = compute_pruning_thresholds(widths, significance)
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_cell(cell: pa.Table, cell_queries: pa.Table) -> pa.Table:
        if not len(cell):
            return schema.empty_table()
        ids, originals = _unpack_cell(cell)
        flat_blocks = np.split(
            unpack_binary(cell["blocks"], np.float32)[0],
            len(ids) * np.cumsum(widths)[:-1],
        )
        blocks = [block.reshape(len(ids), -1) for block in flat_blocks]
        results = []
        for tile in cell_queries.to_batches(max(1, _TILE_NUMBERS // originals.size)):
            vectors = _to_matrix(tile)
            query_ids = tile["id"].to_numpy()
            bounds = tile["bound"].to_numpy()
            query_idx, row_idx, distances = scan_list(
                space.aim(vectors), space.distance(vectors, bounds), blocks, limits
            )
            # Take k + 1 because a query may match itself. Also rescore candidates that tie within float32 tolerance.
            nearest_idx = _top_k_indices(query_idx, k + 1, distances)
            cutoffs = np.zeros(len(tile))
            np.maximum.at(cutoffs, query_idx[nearest_idx], distances[nearest_idx])
            rescore_mask = (distances <= cutoffs[query_idx] + _ROUNDING) & (
                query_ids[query_idx] != ids[row_idx]
            )
            query_idx = query_idx[rescore_mask]
            row_idx = row_idx[rescore_mask]
            scores = (vectors[query_idx] * originals[row_idx]).sum(axis=1)
            top_idx = _top_k_indices(query_idx, k, -scores, ids[row_idx])
            results.append(
                pa.record_batch(
                    [
                        query_ids[query_idx[top_idx]],
                        ids[row_idx[top_idx]],
                        scores[top_idx],
                    ],
                    schema,
                )
            )
        return pa.Table.from_batches(results, schema)

    probes = queries.select("id", "vector", "bound", explode(lists_col).alias("list"))
    counts = dict(probes.groupBy("list").count().collect())
    queries_per_list = np.array(
        [counts.get(list_id, 0) for list_id in range(len(index.sizes))]
    )
    probes = probes.withColumn(
        "turn", pmod(xxhash64("id"), _num_list_parts(queries_per_list))
    )
    probes = probes.withColumn("part", _explode_range(_num_list_parts(index.sizes)))
    cells = index.cells.withColumn(
        "turn", _explode_range(_num_list_parts(queries_per_list))
    )
    group_keys = ["list", "part", "turn"]
    cogrouped = cells.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))
