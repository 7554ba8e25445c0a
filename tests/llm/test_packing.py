"""Test that packing is valid and lossless, and that its lower bounds never exceed the optimum."""

import math
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.test_token_store import encode_reference
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_rows,
    with_clashing_columns,
)
from weatherstream.llm import corpus, packing, queries
from weatherstream.llm.bin_packing import best_fit_decreasing, lower_bound


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    next_states = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
        if free_space >= lengths[0]
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
    )


def count_valid_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(placements, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(1, 23), min_size=1, max_size=9), st.sampled_from([23, 24]))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    optimum = fewest_bins(tuple(lengths), capacity)
    assert math.ceil(sum(lengths) / capacity) <= bound <= optimum <= bins.max() + 1


@pytest.mark.parametrize(
    ("lengths", "bins"), [([35] * 10, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > math.ceil(sum(lengths) / 100)


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(1500)]
    chunks = spark.createDataFrame([(length,) for length in lengths], "length int")
    packed = packing.pack(chunks, 100, pieces_per_partition=100)
    n_sequences = count_valid_sequences(packed.placements.collect(), 100)
    certificates = packed.certificates.collect()
    assert {row.level for row in certificates} == {0, 1, 2}
    assert min(row.gap for row in certificates) == 0
    assert n_sequences < sum(row.n_sequences for row in certificates if row.level == 0)
    assert n_sequences <= 1.01 * lower_bound(np.array(lengths), 100)


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    chunks = packing.chunk_documents(docs, corpus.training_encoder(), 128)
    placements = packing.pack(chunks, 128).placements
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(placements).collect()
    }
    placement_rows = placements.collect()
    assert count_valid_sequences(placement_rows, 128) == len(sequences)
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in placement_rows
    ]
    encoded = [
        (doc_id, encode_reference(corpus.training_encoder, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            start // 128,
            start,
            np.array(ids[start : start + 128], "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )


def test_pack_preserves_extra_columns_and_overwrites_existing_placements(spark):
    chunks = with_clashing_columns(spark.range(6)).withColumn("length", lit(5))
    placements = packing.pack(chunks.withColumn("offset", lit(-1)), 10).placements
    assert placements.columns == ["id", *CLASHING_COLUMNS, "sequence_id", "offset"]
    assert count_valid_sequences(placements.collect(), 10) == 3


def test_empty_input_returns_no_sequences(spark):
    chunks = packing.chunk_documents(
        make_documents(spark, []), corpus.training_encoder(), 8
    )
    assert packing.pack(chunks, 8).placements.isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack(spark.range(1).select(lit(length).cast("int").alias("length")), 10)


def test_full_corpus_uses_no_more_sequences_than_global_best_fit(spark, data_root):
    placement_rows = queries.packed_pieces(spark, data_root / "sf0.01").collect()
    best_fit_count = (
        best_fit_decreasing(
            np.array([chunk.length for chunk in placement_rows]), 4096
        ).max()
        + 1
    )
    assert count_valid_sequences(placement_rows, 4096) <= best_fit_count
