"""Test that benchmark items are detected at any position and clean documents are not flagged."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, decontamination, lookups, queries, simhash


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def bits_to_int64(bits):
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_leaks_reference(rows, items):
    """Compare each item by brute force with every same-length passage sharing most of its words."""
    items = [
        (item_id, split_words(text))
        for item_id, text in items
        if len(split_words(text)) > 1
    ]
    item_frequency = Counter(shingle for _, item in items for shingle in shingles(item))

    def weighted_jaccard(left, right):
        intersection_weight, union_weight = (
            sum(
                count / max(item_frequency[shingle], 1)
                for shingle, count in counts.items()
            )
            for counts in (left & right, left | right)
        )
        return round(intersection_weight / union_weight, 9)

    for doc_id, text in rows:
        words, matches = split_words(text), {}
        for item_id, item in items:
            vocab = set(item)
            passages = (words[max(0, i) : i + len(item)] for i in range(-9, len(words)))
            candidates = (
                p for p in passages if 2 * len(vocab.intersection(p)) > len(vocab)
            )
            best_score = max(
                (weighted_jaccard(shingles(p), shingles(item)) for p in candidates),
                default=0,
            )
            if best_score >= 0.8:
                matches[item_id] = best_score
        yield doc_id, bool(matches), sorted(matches.keys() - {None}), max(
            matches.values(), default=0.0
        )


def test_fingerprint_is_bitwise_majority_of_feature_hashes(spark):
    words_df = spark.range(1).select(
        lit(generate_text(1, 60).split() + ["same"] * 70).alias("words")
    )
    bigram_hash_expr = (
        "transform(sequence(0, 128), i -> xxhash64(words[i], words[i + 1]))"
    )
    hashes = words_df.selectExpr(bigram_hash_expr).first()[0]
    shapes = [
        simhash.WindowShape(width, 1 + width // 4)
        for width in range(1, simhash.MAX_WIDTH + 1)
    ]

    def bitwise_majority(window):
        bits = [
            2 * sum(h >> bit & 1 for h in window) > len(window) for bit in range(64)
        ]
        return bits_to_int64(bit for bit in range(64) if bits[bit])

    assert sort_rows(
        simhash.window_fingerprints(words_df, shapes).collect()
    ) == sort_rows(
        (width, start, bitwise_majority(hashes[start : start + width]))
        for width, stride in shapes
        for start in range(0, len(hashes) - width + 1, stride)
    )


@pytest.mark.parametrize(("blocks", "flips"), [(4, 2), (6, 1)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, blocks, flips):
    rng = random.Random(1)
    rows = [
        (n, 9, *(bits_to_int64(rng.sample(range(64), k)) for k in (32, 11)))
        for n in range(500)
    ]
    original_df = spark.createDataFrame(
        rows, "n int, width int, fingerprint long, bits long"
    )
    flipped_df = original_df.withColumn("fingerprint", expr("fingerprint ^ bits"))
    index_df = simhash.with_block_keys(flipped_df, blocks, flips)
    matched_df = simhash.with_block_keys(original_df, blocks, 0).join(
        index_df, ["n", "key"]
    )
    assert matched_df.select("n").distinct().count() == len(rows)


def test_finds_items_of_any_length_and_position_across_multiple_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 20_000)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    template = generate_text(50, 40)
    items = [
        (n, generate_text(100 + n, n))
        for n in (2, 4, 7, 8, 11, 12, 16, 31, 32, 63, 64, 300)
    ]
    items += [(400 + n, f"{template} {generate_text(60 + n, 8)}") for n in range(3)]
    items += [(None, generate_text(70, 20)), (500, None), (501, "..."), (502, "One")]
    texts = [
        f"{generate_text(offset, offset)} {item} {generate_text(99, offset % 5)}"
        for _, item in items[:16]
        for offset in (0, 1, 6, 15)
    ]
    long_item = generate_text(400, 300)
    texts += [
        replace_words(long_item, [40, 150]),
        replace_words(long_item, range(0, 300, 12)),
        long_item.split(" ", 3)[3],
    ]
    texts += [
        "!! ".join(generate_text(131, 31).upper().split()),
        f"{template} {generate_text(69, 8)}",
    ]
    texts += [
        f"{generate_text(6, 3_000)}\n{generate_text(112, 12)}\n{generate_text(116, 16)}"
    ] * 3
    rows = (
        list(enumerate(texts, start=100))
        + EDGE_CASE_DOCUMENTS
        + [(None, long_item), (8, long_item)]
    )
    docs = make_documents(spark, rows)
    benchmark = make_documents(spark, items + items, "item_id")
    actual_df = decontamination.find_leaks(
        *map(with_clashing_columns, (docs, benchmark))
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        find_leaks_reference(rows, items)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_drop_leaks_handles_empty_tables(spark, rows, items):
    filtered_df = decontamination.drop_leaks(
        make_documents(spark, rows), make_documents(spark, items, "item_id")
    )
    assert sort_rows(filtered_df.collect()) == rows


def test_full_corpus_leaks_match_substring_search(spark, data_root):
    sf_dir = data_root / "sf0.01"
    docs, items = (
        {row[0]: " ".join(split_words(row.text)) for row in table.collect()}
        for table in (
            corpus.read_table(spark, sf_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    expected = {
        key: [n for n in sorted(items) if items[n] in text]
        for key, text in docs.items()
    }
    actual = queries.benchmark_leaks(spark, sf_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert any(expected.values())
