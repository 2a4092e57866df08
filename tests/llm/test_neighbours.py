"""Test the adaptive nearest-neighbour scan against a brute-force inner product matrix."""

import math

import numpy as np
import pyarrow as pa

from taktline.llm import neighbours
from taktline.llm.neighbours import (
    compute_pruning_thresholds,
    nearest_neighbours,
    scan_list,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_colliding_columns


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_recall_with_varying_norms_and_heavily_duplicated_vector(session, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((3000, 48)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = table(session, range(3000), vectors)
    actual = (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"), 10)
        .orderBy("query_id", "rank")
        .toPandas()
    )

    scores = np.array(
        [(vectors.astype(float) * query).sum(axis=1) for query in vectors[::20]]
    )
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    actual_ids = actual.vec_id.to_numpy().reshape(150, 10)
    assert (
        np.mean(
            [
                np.isin(retrieved, expected)
                for retrieved, expected in zip(actual_ids, expected_ids)
            ]
        )
        >= 0.9
    )
    assert np.allclose(
        actual.score, np.take_along_axis(scores, actual_ids, axis=1).ravel(), rtol=1e-12
    )
    assert actual_ids[0].tolist() == list(range(3, 33, 3))


def test_edge_cases_with_fewer_than_k_candidates(session):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [2, -1]),
        (2, [3, 3]),
        (3, [-1]),
    ]
    invalid_rows = [
        (4, None),
        (5, [0, 0]),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [math.inf, 1]),
        (9, []),
        (None, [9, 9]),
    ]
    vectors_df = with_colliding_columns(
        table(session, *zip(*valid_rows, *invalid_rows))
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3"), 5
    )
    assert_same_rows(actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_empty_or_query_only_table_returns_no_neighbours(session):
    for vectors_df in (table(session, [], []), table(session, [0], [[1.0]])):
        actual = nearest_neighbours(vectors_df, vectors_df, 3)
        assert actual.collect() == [] and actual.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


def test_scan_prunes_distant_points_early_and_rarely_prunes_near_points():
    directions = (
        np.random.default_rng(0).standard_normal((20_000, 64)).astype(np.float32)
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    thresholds = compute_pruning_thresholds([16] * 4, 1e-3)
    origin = np.zeros((1, 64), np.float32)

    def compute_pass_rate(distance: float, n_blocks: int) -> float:
        return (
            len(
                scan_list(
                    origin,
                    np.ones(1),
                    np.hsplit(directions * distance, 4)[:n_blocks],
                    thresholds,
                )[0]
            )
            / 20_000
        )

    assert compute_pass_rate(1.0, n_blocks=4) > 1 - 4e-3
    assert compute_pass_rate(1.5, n_blocks=2) < 0.05


def test_large_norm_outlier_does_not_degrade_recall_or_inflate_probe_count(
    session, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 32)).repeat(
        50, axis=0
    ) + 0.2 * rng.standard_normal((1500, 32))
    probe_counts = []
    original_probes_for = neighbours._probes_for
    monkeypatch.setattr(
        neighbours,
        "_probes_for",
        lambda *args: probe_counts.append(original_probes_for(*args))
        or probe_counts[-1],
    )
    nearest_neighbours(
        table(session, range(1500), vectors),
        table(session, range(0, 1500, 20), vectors[::20]),
        10,
    )
    baseline_probes = probe_counts.pop()

    vectors[1] *= 10_000
    vectors[2] /= 10_000
    vectors_df = table(session, range(1500), vectors)
    actual = nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"), 10)
    scores = vectors @ vectors.T - np.diag([np.inf] * 1500)
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert len(
        expected_pairs & set(actual.select("query_id", "vec_id").collect())
    ) >= 0.9 * len(expected_pairs)
    assert len(probe_counts) == 2 and sum(probe_counts) <= 2 * baseline_probes
