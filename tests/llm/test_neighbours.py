"""Tests for collision-counting LSH nearest neighbour search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.llm import neighbours, queries
from tallyard.llm.collision_index import CollisionIndex, LshConfig
from tests.builders import make_df
from tests.comparison import to_sorted_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors: np.ndarray, k: int = 20) -> float:
    """Assert that ranks and scores are exact, then return the mean recall@k."""
    rows_by_query, recalls = defaultdict(list), []
    for row in result.orderBy("query_id", "rank").collect():
        rows_by_query[row.query_id].append(row)
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ids = [row.vec_id for row in rows_by_query[query_id]]
        assert [row["rank"] for row in rows_by_query[query_id]] == list(range(1, k + 1))
        assert [row.score for row in rows_by_query[query_id]] == scores[ids].tolist()
        assert ids == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        recalls.append(len(set(ids) & set(np.argsort(-scores, kind="stable")[:k])) / k)
    return np.mean(recalls)


def test_index_has_high_recall_with_few_candidates():
    vectors = np.random.default_rng(0).normal(size=(10_100, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:100]
    indexed_vectors = vectors[100:]
    candidates = dict(
        CollisionIndex(indexed_vectors, LshConfig()).candidates(query_vectors, 20)
    )
    nearest = np.argsort(-query_vectors @ indexed_vectors.T)[:, :20]
    assert (
        np.mean([np.isin(nearest[query], candidates[query]) for query in range(100)])
        > 0.95
    )
    assert np.mean(list(map(len, candidates.values()))) < 0.08 * len(indexed_vectors)


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(queries.embedding_neighbours(spark, data_dir), vectors) >= 0.95
    )


@pytest.mark.parametrize("shape", ["mixed lengths", "clusters", "hot vector"])
def test_recall_on_skewed_data(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 24))
    if shape == "mixed lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(6_000, 1))
    elif shape == "clusters":
        vectors = vectors[rng.integers(5, size=6_000)] + 0.05 * vectors
    else:
        vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = neighbours.nearest_neighbours(df, df.filter(F.col("vec_id") % 20 == 0))
    assert compute_recall(result, vectors) >= 0.95


def test_handles_edge_case_rows_and_ties(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1e-200, 0.0]),
    ]
    rows += [
        (3, [0.5, 0.0]),
        (None, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid, 6),
    ]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    result = neighbours.nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id > 4"))
    assert to_sorted_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e-200),
    ]
    assert neighbours.nearest_neighbours(make_df(spark, [], SCHEMA), df).collect() == []
    assert neighbours.nearest_neighbours(df, make_df(spark, [], SCHEMA)).collect() == []
