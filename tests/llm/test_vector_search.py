"""Test that multi-index hashing finds every code within its radius and achieves high recall."""

import math

import numpy as np
import pytest

from tests.llm.texts import sort_rows, with_clashing_columns
from weatherstream.llm import corpus, queries, vector_search
from weatherstream.llm.hamming_index import Hasher, MultiIndex


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def find_neighbours_reference(rows, step, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, query in zip(ids[ids % step == 0], vectors[ids % step == 0]):
        scores = (vectors * query).sum(axis=1)
        nearest = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][
            :k
        ]
        yield from (((query_id, ids[idx]), scores[idx]) for idx in nearest)


@pytest.mark.parametrize("substring_bits", [8, 16])
def test_probe_finds_all_codes_within_reported_radius(substring_bits):
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1)
    expected_distances = np.unpackbits(codes ^ codes[0], axis=1).sum(axis=1)
    retrieved = []
    for indices, distances, radius in MultiIndex(codes, substring_bits).probe(codes[0]):
        retrieved.extend(indices)
        assert (distances == expected_distances[indices]).all()
        assert set(np.flatnonzero(expected_distances <= radius)) <= set(retrieved)
    assert sorted(retrieved) == list(range(len(codes)))


def test_learned_rotation_quantises_better_than_random_rotation():
    sample = np.random.default_rng(0).standard_normal((500, 64)) * np.linspace(
        0.1, 3, 64
    )
    learned_rotation, random_rotation = (
        Hasher.fit(rows, 64).directions for rows in (sample, sample[:0])
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.03 * np.abs(sample @ random_rotation).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_full_table_recall_meets_threshold(spark, data_root, scale):
    rows = corpus.read_table(spark, data_root / scale, "embeddings").collect()
    expected = dict(find_neighbours_reference(rows, step=20, k=20))
    actual = queries.nearest_vectors(spark, data_root / scale).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        math.isclose(row.score, expected[row.query_id, row.vec_id]) for row in hits
    )


def test_search_handles_varying_norms_and_duplicates_across_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((1200, 21)) * rng.lognormal(0, 0.5, (1200, 1))
    ).astype("f")
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings(spark, rows)
    index = vector_search.build_index(embeddings_df, sample_rows=300)
    query_df = embeddings_df.filter("vec_id % 10 = 0")
    exact_df = vector_search.exact_search(index, query_df)
    approx_df = vector_search.search(index, query_df)
    pairs = {(row.query_id, row.vec_id) for row in exact_df.collect()}
    assert pairs == dict(find_neighbours_reference(rows, step=10, k=20)).keys()
    assert vector_search.recall(approx_df, exact_df) >= 0.95


def test_search_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 7.0]),
        (3, [-1.0, 0.0]),
        (3, [-4.0, 0.0]),
    ]
    rows += [(1, [2.0, 7.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = with_clashing_columns(make_embeddings(spark, rows))
    query_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = vector_search.search(
        vector_search.build_index(embeddings_df), query_df.union(query_df)
    )
    assert sort_rows(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = vector_search.build_index(make_embeddings(spark, []))
    assert vector_search.search(index, make_embeddings(spark, [(0, [1.0])])).isEmpty()
