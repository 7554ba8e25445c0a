"""Detect benchmark contamination in training documents using only built-in Spark functions.

Each document is SimHash-fingerprinted over sliding windows sized to fit inside the benchmark
items. A Hamming block index finds all item windows within a given radius. Each candidate match
aligns the item with a passage of the same length and is verified by exact weighted Jaccard
similarity over shingles. The corpus is only scanned; just candidates and their texts are shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from weatherstream.functions.evaluation import evaluate_once
from weatherstream.llm.batches import select_texts
from weatherstream.llm.lookups import broadcast_or_salted_join
from weatherstream.llm.simhash import (
    WindowShape,
    choose_window_shapes,
    window_fingerprints,
    with_block_keys,
)
from weatherstream.llm.storage import stored

# Maximum index rows per broadcast, about 200 MB in memory. A larger index needs multiple scans.
MAX_INDEX_ROWS = 1_000_000

_PASSAGE_KEY = ["text_key", "item", "start"]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a passage to a benchmark item.

    Their weighted Jaccard similarity over shingles of `shingle_words` words must be at least
    `similarity`. A shingle's weight is its count divided by the number of items containing it,
    which downweights boilerplate. Windows are candidates if their 64-bit fingerprints are within
    Hamming distance `radius`. The index splits fingerprints into two or more `blocks`; fewer
    blocks make it larger and more selective.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    blocks: int = 6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched `item_ids` and `similarity` for each row of `docs`.

    `similarity` is the score of the best matching passage, or 0. Texts are tokenized into
    lowercase alphanumeric words and never truncated. Null or empty text is clean. Each row is
    checked on its own text, even if its id is null or duplicated.

    Items with fewer than two words never match, and items shorter than a shingle only match
    exactly. Items with the same words are deduplicated to the smallest `item_id`. An item with a
    null id still flags a document but is omitted from `item_ids`. An empty benchmark leaves all
    documents clean. Other columns are ignored.
    """
    keyed_docs = select_texts(docs).select("doc_id", _text_key().alias("text_key"))
    leaks = _find_contaminated_texts(docs, benchmark, rule)
    return broadcast_or_salted_join(
        keyed_docs, leaks, ["text_key"], ["doc_id"], "left"
    ).select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` flags as contaminated, preserving all columns."""
    keyed_docs = docs.select(
        _text_key().alias("text_key"), "doc_id", struct("*").alias("row")
    )
    leaks = _find_contaminated_texts(docs, benchmark, rule).select("text_key")
    return broadcast_or_salted_join(
        keyed_docs, leaks, ["text_key"], ["doc_id"], "left_anti"
    ).select("row.*")


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return `text_key`, `item_ids` and `similarity` for each distinct contaminated text."""
    items = _prepare_benchmark_items(benchmark)
    texts = select_texts(docs).withColumn("text_key", _text_key())
    candidates = stored(_find_candidate_matches(texts, items, rule), "benchmark-hits")
    similarities = _compute_weighted_jaccard(
        _extract_passages(texts, candidates), items, rule.shingle_words
    )
    leaks = (
        similarities.filter(col("similarity") >= rule.similarity)
        .groupBy("text_key")
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return stored(leaks, "benchmark-leaks")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items, returning `words`, `item_id` and the hash key `item`."""
    distinct_items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 1)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    return stored(
        distinct_items.withColumn("item", xxhash64("words")), "benchmark-items"
    )


def _find_candidate_matches(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return candidate item spans (`places`) for each `text_key` with a SimHash window match."""
    lengths = items.select(F.size("words")).distinct().collect()
    shapes = choose_window_shapes([length for (length,) in lengths] or [2])
    index = with_block_keys(
        _build_item_windows(items, shapes), rule.blocks, rule.radius // rule.blocks
    )
    index = index.select(
        "key", "item", "length", "offset", col("fingerprint").alias("wanted")
    )
    index = stored(index, "benchmark-index")

    windows = window_fingerprints(
        texts.select("text_key", _words().alias("words")), shapes
    )
    probes = with_block_keys(windows, rule.blocks, flips=0)
    n_scans = max(1, math.ceil(index.count() / MAX_INDEX_ROWS))
    scan_id = pmod(xxhash64("key", "item", "offset"), lit(n_scans))
    matches = (
        probes.join(broadcast(index.filter(scan_id == i)), "key")
        for i in range(n_scans)
    )
    span = struct("item", (col("start") - col("offset")).alias("start"), "length")
    return (
        reduce(DataFrame.union, matches)
        .filter(expr("bit_count(fingerprint ^ wanted)") <= rule.radius)
        .groupBy("text_key")
        .agg(collect_set(span).alias("places"))
    )


def _build_item_windows(items: DataFrame, shapes: list[WindowShape]) -> DataFrame:
    """Fingerprint each item with the largest window shape that fits, at every possible `offset`."""
    length = F.size("words")
    shape_cases = (
        when(length >= shape.least_words, lit(list(shape))) for shape in shapes[::-1]
    )
    width, stride = (col("shape")[i] for i in range(2))
    shifted_items = (
        items.select(
            "item",
            "words",
            length.alias("length"),
            coalesce(*shape_cases).alias("shape"),
        )
        .withColumn("phase", explode(sequence(lit(0), stride - 1)))
        .withColumn("words", F.slice("words", col("phase") + 1, length))
    )
    return (
        window_fingerprints(shifted_items, shapes)
        .filter(col("width") == width)
        .withColumn("offset", col("phase") + col("start"))
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the `words` of each candidate span, clipped to the bounds of the text."""
    candidate_texts = broadcast_or_salted_join(
        texts, candidates.select("text_key"), ["text_key"], ["doc_id"], "left_semi"
    )
    candidate_texts = (
        candidate_texts.select("text_key", "text")
        .distinct()
        .join(candidates, "text_key")
    )
    clipped_start = greatest("start", lit(0))
    passage = F.slice(
        "words", clipped_start + 1, col("start") + col("length") - clipped_start
    )
    return (
        candidate_texts.select(
            "text_key", "places", evaluate_once(_words()).alias("words")
        )
        .select("text_key", "words", inline("places"))
        .withColumn("words", passage)
    )


def _compute_weighted_jaccard(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Score each passage against its item as sum(min weights) / sum(max weights) over shingles."""
    item_shingles = _count_shingles(
        items, ["item", "item_id"], shingle_words, "in_item"
    )
    item_shingles = stored(item_shingles, "benchmark-shingles")
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    weights = stored(weights, "benchmark-weights")
    item_totals = (
        broadcast_or_salted_join(item_shingles, weights, ["shingle"], ["item"])
        .groupBy("item", "item_id")
        .agg(F.sum(col("weight") * col("in_item")).alias("item_weight"))
    )

    shingles = stored(
        _count_shingles(passages, _PASSAGE_KEY, shingle_words, "in_passage"), "passages"
    )
    shingles = broadcast_or_salted_join(
        shingles, weights, ["shingle"], _PASSAGE_KEY, "left"
    )
    shingles = broadcast_or_salted_join(
        shingles,
        item_shingles.drop("item_id"),
        ["item", "shingle"],
        _PASSAGE_KEY,
        "left",
    )
    passage_totals = (
        shingles.fillna({"weight": 1.0, "in_item": 0})
        .groupBy(*_PASSAGE_KEY)
        .agg(
            F.sum(col("weight") * least("in_item", "in_passage")).alias("shared"),
            F.sum(col("weight") * col("in_passage")).alias("passage_weight"),
        )
    )
    passage_totals = broadcast_or_salted_join(
        passage_totals, stored(item_totals, "benchmark-weights"), ["item"], _PASSAGE_KEY
    )
    union_weight = col("passage_weight") + col("item_weight") - col("shared")
    # Round so that floating-point summation order can't flip a result right at the threshold.
    return passage_totals.withColumn(
        "similarity", F.round(col("shared") / union_weight, 9)
    )


def _count_shingles(df: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    start_positions = sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))
    shingle = array_join(F.slice("words", col("first"), size), " ").alias("shingle")
    exploded = df.withColumn("first", explode(start_positions))
    return exploded.groupBy(*keys, shingle).agg(count("*").alias(name))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _text_key() -> Column:
    """Hash the text into a join key, so duplicates are verified once and ids needn't be unique."""
    return unhex(md5(make_valid_utf8(coalesce("text", lit("")))))
