import math

import numpy as np
import pyarrow as pa
import pytest

from landtally.llm import semantic_dedup
from landtally.llm.semantic_dedup import find_near_duplicate_vectors
from tests.llm.corpus import find_component_ids


def run_dedup(spark, rows, **options):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))) or [[], []], schema=schema)
    )
    result_df = find_near_duplicate_vectors(
        df.selectExpr("*", "1 AS kept", "2 AS fingerprint"), **options
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    return sorted(map(tuple, result_df.collect()), key=str)


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return sorted(
        (
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ),
        key=str,
    )


def rotate_to_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = random_unit_vectors(rng, 4000)
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(rng, base[:3000], 0.950001),
            rotate_to_cosine(rng, base[3000:], 0.949999),
        ]
    )
    rows_by_id = {
        row[0]: row for row in run_dedup(spark, list(enumerate(vectors.tolist())))
    }
    assert len(rows_by_id) == 8000
    assert np.mean([rows_by_id[4000 + n][2] == n for n in range(3000)]) >= 0.98
    assert all(rows_by_id[n][1:] == (0, n, True) for n in range(7000, 8000))


def make_cone_vectors(count):
    """Generate vectors in a narrow cone, so the distance between matches is large relative to the index cells."""
    orthogonal = np.random.default_rng(3).normal(size=(count, 20))
    orthogonal *= math.sqrt(0.2) / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.hstack([np.full((count, 1), math.sqrt(0.8)), orthogonal])


@pytest.mark.parametrize("count", [12_000, 40_000])
def test_recall_on_cone_vectors_holds_across_dataset_sizes(spark, count):
    vectors = make_cone_vectors(count)
    expected_matches = (
        sum(
            np.count_nonzero(batch @ vectors.T >= 0.95)
            for batch in np.split(vectors, 2000)
        )
        - count
    )
    assert (
        0.98 * expected_matches
        <= sum(row[1] for row in run_dedup(spark, list(enumerate(vectors.tolist()))))
        <= expected_matches
    )


def test_exact_mode_matches_brute_force(spark):
    vectors = make_cone_vectors(4000)
    vectors = np.vstack(
        [
            vectors,
            rotate_to_cosine(
                np.random.default_rng(4), np.tile(vectors[0], (300, 1)), 0.997
            ),
        ]
    )
    assert run_dedup(
        spark, list(enumerate(vectors.tolist())), recall=1
    ) == brute_force_dedup(vectors)


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (3, [19.0, -5.0, -3.0, -2.0, -1.000001]),
    ]
    assert run_dedup(spark, rows) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize("block_rows", [40, 2048])
def test_skewed_cells_count_each_match_once(spark, as_if_huge, block_rows):
    rng = np.random.default_rng(2)
    base = random_unit_vectors(rng, 300)
    cluster = rotate_to_cosine(rng, np.tile(base[0], (200, 1)), 0.975)
    vectors = np.vstack(
        [base, cluster, cluster[:30], np.tile(base[1], (100, 1)), 3 * base[1:9]]
    )
    assert run_dedup(
        spark, list(enumerate(vectors.tolist())), block_rows=block_rows
    ) == brute_force_dedup(vectors)


def test_large_dense_cluster_keeps_all_matches_without_self_comparison(
    spark, monkeypatch
):
    grouped_inputs = []
    original_map_groups = semantic_dedup.map_groups
    monkeypatch.setattr(
        semantic_dedup,
        "map_groups",
        lambda groups, *args: grouped_inputs.append(groups)
        or original_map_groups(groups, *args),
    )
    rng = np.random.default_rng(3)
    base = random_unit_vectors(rng, 2000)
    cluster, boundary = (
        rotate_to_cosine(rng, np.tile(base[0], (size, 1)), cosine)
        for size, cosine in ((1000, 0.995), (30, 0.955))
    )
    vectors = np.vstack([base, cluster, boundary])
    assert run_dedup(
        spark, list(enumerate(vectors.tolist())), block_rows=100
    ) == brute_force_dedup(vectors)
    block_pairs_df = grouped_inputs[0].count()
    assert (
        block_pairs_df.where("low <= -10").count() > 0
        and block_pairs_df.where("high < 0").isEmpty()
    )


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of nodes in each index cell. The list is populated when the operator runs."""
    sizes = []
    original_compare = semantic_dedup._links_between_blocks

    def record_sizes(indexed_df, *args):
        sizes.extend(
            size
            for _, size in indexed_df.selectExpr("explode(cells) AS cell")
            .groupBy("cell")
            .count()
            .collect()
        )
        return original_compare(indexed_df, *args)

    monkeypatch.setattr(semantic_dedup, "_links_between_blocks", record_sizes)
    return sizes


def test_splits_oversized_cells_recursively_and_maintains_recall(spark, cell_sizes):
    vectors = np.random.default_rng(5).normal(size=(8000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = np.concatenate(
        [
            (batch @ vectors.T >= 0.9999).sum(axis=1) - 1
            for batch in np.split(vectors, 80)
        ]
    )
    options = {
        "threshold": 0.9999,
        "probes": 2,
        "fanout": 20,
        "cell_rows": 60,
        "sample_per_cell": 4,
        "recall": 0.99,
    }
    actual_counts = np.array(
        [
            row[1]
            for row in sorted(
                run_dedup(spark, list(enumerate(vectors.tolist())), **options)
            )
        ]
    )
    assert len(cell_sizes) > 20**2 and max(cell_sizes) <= 60
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.98 * expected_counts.sum() > 1000


def test_split_cell_preserves_dense_core_without_double_counting(
    spark, as_if_huge, cell_sizes
):
    rng = np.random.default_rng(6)
    base = random_unit_vectors(rng, 2500)
    cluster = rotate_to_cosine(rng, np.tile(base[0], (1500, 1)), 0.995)
    vectors = np.vstack([base, cluster, rotate_to_cosine(rng, base[1:600], 0.9999)])
    actual = run_dedup(
        spark,
        list(enumerate(vectors.tolist())),
        fanout=32,
        cell_rows=200,
        sample_per_cell=8,
    )
    assert len(cell_sizes) > 32 and actual == brute_force_dedup(vectors)


def test_does_not_split_cells_when_matches_would_be_lost(spark, cell_sizes):
    rng = np.random.default_rng(7)
    vectors = rotate_to_cosine(
        rng, np.tile(random_unit_vectors(rng, 1), (600, 1)), 0.975
    )
    assert run_dedup(
        spark, list(enumerate(vectors.tolist())), fanout=16, cell_rows=100
    ) == brute_force_dedup(vectors)
    assert max(cell_sizes) == 600


def test_handles_edge_case_vectors(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    matched_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    expected = [(n, 0, n, True) for n in range(len(unmatched_vectors))] + [
        (n, 3, 20, n == 20) for n, _ in matched_rows
    ]
    actual = run_dedup(
        spark, [*enumerate(unmatched_vectors), *matched_rows, (None, [1.0, 1.0])]
    )
    assert actual == sorted([*expected, (None, 0, None, False)], key=str)
    assert run_dedup(spark, []) == []
