import numpy as np
import pyarrow as pa
import pytest

from cardflow.llm import queries
from cardflow.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from cardflow.llm.top_k import top_inner_products
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    read_stored_rows,
    with_conflicting_columns,
    write_dataset,
)


def make_clustered_vectors(seed: int, count: int) -> np.ndarray:
    centers = np.random.default_rng(0).normal(0, 1000, (30, 8))
    rng = np.random.default_rng(seed)
    return (rng.choice(centers, count) + rng.normal(0, 30, (count, 8))).astype(np.int64)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(1500), make_clustered_vectors(1, 1500), leaf_size=8
    )
    assert sorted(tree.ids) == list(range(1500))
    for node, (center, radius) in enumerate(zip(tree.centers, tree.radius)):
        covered_points = tree.points[tree.first[node] : tree.end[node]]
        assert np.linalg.norm(covered_points - center, axis=1).max() == pytest.approx(
            radius
        )
        if len(children := tree.children([node])):
            centers = tree.centers[children]
            distances = np.linalg.norm(centers[:, None] - centers, axis=2)
            assert (centers[0] == center).all()
            assert (
                tree.radius[children].max()
                <= radius / BASE
                < distances[distances > 0].min()
            )
            assert (tree.end - tree.first)[children].sum() == len(covered_points)


def test_search_prunes_most_pairs_on_clustered_data():
    reference_vectors = make_clustered_vectors(1, 20_000)
    query_vectors = make_clustered_vectors(2, 500)
    search = DualTreeSearch(CoverTree.build(-1 - np.arange(500), query_vectors, 16), 10)
    search.visit(CoverTree.build(np.arange(20_000), reference_vectors, 64))
    assert (
        search.scores
        == -np.sort(-search.queries.points @ reference_vectors.T, axis=1)[:, :10]
    ).all()
    assert search.scored < 0.2 * 500 * 20_000


def test_matches_brute_force_on_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    expected = brute_force.nearest_vectors(
        read_stored_rows(dataset_dir, "embeddings", "vec_id", "embedding")
    )
    assert to_multiset(queries.nearest_vectors(spark, dataset_dir)) == expected


@pytest.mark.parametrize("spread", [2, 2**29])
def test_multiple_blocks_with_ties_or_large_scores(spark, spread):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (600, 4)).tolist()
    rows = list(enumerate(points + [points[0]] * 300))
    table = pa.table(dict(zip(["vec_id", "vector"], zip(*rows))))
    vectors_df = with_conflicting_columns(spark.createDataFrame(table))
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, 7, 200, leaf_size=4
    )
    assert to_multiset(result_df) == brute_force.top_inner_products(rows[::4], rows, 7)


def test_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (-100, [0.0, 0.0]),
        (100, None),
        (200, [1.0, None]),
    ]
    rows += [
        (300, [float("nan"), 1.0]),
        (1, [float("inf"), 0.0]),
        (None, [9.0, 9.0]),
        (2, []),
    ]
    rows += [(3, [0.25]), (3, [0.25]), (4, [-0.0001, 2.0, 7.0]), (400, [-1.0, -1.0])]
    rows += [(5, [2.0**42, 1.0])]
    result_df = queries.nearest_vectors(spark, write_dataset(tmp_path, vectors=rows))
    assert to_multiset(result_df) == brute_force.nearest_vectors(rows)


def test_scores_are_clamped_to_int64_range(spark, tmp_path):
    rows = [(0, [1.0]), (1, [-1e30]), (2, [1e30]), (3, [1.0])]
    result_df = queries.nearest_vectors(spark, write_dataset(tmp_path, vectors=rows))
    assert sorted(to_multiset(result_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 3, 2**20),
        (0, 3, 1, 1 - 2**63),
    ]
