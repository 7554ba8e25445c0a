"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, lookups, near_duplicates, queries
from weatherstream.llm.minhash import MinHash


def build_shingles_reference(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        " ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {""}


def group_duplicates_reference(rows, size):
    shingle_sets = [
        (doc_id, build_shingles_reference(text, size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    groups, sizes = {doc_id: doc_id for doc_id, _ in shingle_sets}, defaultdict(int)
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in groups.items()
            }
    for doc_id, shingles in shingle_sets:
        sizes[doc_id] = max(sizes[doc_id], len(shingles))
    return sort_rows(
        (doc_id, sizes[doc_id], root, doc_id == root) for doc_id, root in groups.items()
    )


def measure_screening_pass_rate(changes):
    minhash, texts = MinHash(), [generate_text(seed, 184) for seed in range(300)]
    texts += [replace_words(text, range(10, 10 + 10 * changes, 10)) for text in texts]
    signatures = np.array(
        [minhash.signature(minhash.shingle_keys(text)) for text in texts]
    )
    return len(minhash.survivors(signatures, np.arange(600).reshape(2, -1).T)) / 300


def test_posterior_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    assert measure_screening_pass_rate(changes=4) == 1
    assert measure_screening_pass_rate(changes=12) == 0


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    high_recall = MinHash(miss_probability=1e-9)
    low_recall = MinHash(miss_probability=0.01)
    assert high_recall.bands > low_recall.bands
    assert high_recall.matches_needed[0] < low_recall.matches_needed[0]


def test_groups_clusters_chains_and_borderline_pairs_across_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 300)
    cluster = [
        replace_words(base_text, rng.sample(range(120), 1 + n % 3), f"c{n % 40}")
        for n in range(150)
    ]
    chain = [replace_words(long_text, range(5, 5 + 25 * n, 5)) for n in range(11)]
    boilerplate = [
        f"{generate_text(3, 60)} {generate_text(1000 + n, 12)}" for n in range(60)
    ]
    at_threshold = [
        generate_text(4, 184),
        replace_words(generate_text(4, 184), [10, 20, 30, 40]),
    ]
    below_threshold = [
        generate_text(5, 183),
        replace_words(generate_text(5, 183), [10, 20, 30, 40]),
    ]
    texts = (
        cluster
        + chain
        + boilerplate
        + at_threshold
        + below_threshold
        + [generate_text(11, 30).upper()] * 100
    )
    rows = (
        list(zip(rng.sample(range(100, 10**12), len(texts)), texts))
        + EDGE_CASE_DOCUMENTS
    )
    actual_df = near_duplicates.near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert sort_rows(actual_df.collect()) == group_duplicates_reference(rows, size=5)


def test_full_corpus_groups_match_reference(spark, data_root):
    sf_dir = data_root / "sf0.01"
    rows = (
        corpus.read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    assert sort_rows(
        queries.near_duplicates(spark, sf_dir).collect()
    ) == group_duplicates_reference(rows, size=4)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(make_documents(spark, [])).isEmpty()
