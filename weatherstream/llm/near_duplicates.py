"""Cluster near-duplicate documents using MinHash LSH and sequential Bayesian verification.

1. Deduplicate documents with identical shingle sets to one representative.
2. Bucket the representatives by each band of their signatures.
3. Compare every bucket member with the bucket's first member. This connects a large cluster of
   near duplicates in linear time.
4. If the remaining members still span several components, compare those outside the largest with
   all members of other components. A pair is skipped only if it is already connected.

Comparisons run in tiles of bounded size, so large buckets are spread across tasks. Signatures
are compared first. Texts are fetched only for the remaining candidates, and each edge is verified
against the full shingle sets. A tile emits fewer edges than it has documents.
"""

from collections import defaultdict
from functools import lru_cache, partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from weatherstream.llm.batches import Rows, map_rows, select_texts
from weatherstream.llm.lookups import broadcast_or_salted_join
from weatherstream.llm.minhash import SIGNATURE_TYPE, MinHash
from weatherstream.llm.storage import stored, task_count
from weatherstream.operators.components import with_components

TILE_SIDE = 128

# A shingle set uses about 40 times as much memory as its text.
_SHINGLE_CACHE_MAX_CHARS = 2_000_000
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
# Within a tile, probe rows (`asks`) are compared with non-probe rows from other components.
# Two `outsider` rows (outside the largest component) pair up in both orders, and a pair may
# collide in every `band`; each pair only needs to be compared once.
_TILE_COLUMNS = ["tile", "doc_id", "component", "asks", "outsider", "band"]


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true
    for that id. Null texts and texts with no words match nothing; texts are never truncated.
    Rows that share an id count as one document, with the edges of all its texts and the largest
    shingle count. Rows with a null id are excluded. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    sketches = stored(
        map_rows(texts, partial(_compute_sketches, minhash), _SKETCHES_SCHEMA),
        "minhash-sketches",
    )
    representatives, duplicate_edges = _deduplicate_shingle_sets(sketches)
    members = _assign_lsh_buckets(representatives, minhash)
    find_edges = partial(
        _find_verified_edges,
        representatives=representatives,
        texts=texts,
        minhash=minhash,
    )

    initial_edges = duplicate_edges.union(
        find_edges(_build_first_member_tiles(members))
    )
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    doc_components = stored(
        with_components(shingle_counts, "doc_id", initial_edges),
        "near-duplicate-groups",
    )
    members = members.join(doc_components.select("doc_id", "component"), "doc_id")
    return _merge_components(
        doc_components,
        find_edges(_build_cross_group_tiles(stored(members, "minhash-members"))),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows that share an id are kept or dropped together, and are deduplicated by text. Rows with a
    null id are always kept.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter(col("count") > 1)
    groups = near_duplicate_groups(docs, minhash).join(duplicate_ids, "doc_id", "left")
    affected_ids = stored(
        groups.filter("NOT kept OR count > 1").select("doc_id", "kept"), "removals"
    )

    rows = docs.select("doc_id", struct("*").alias("row"))
    unaffected_rows = broadcast_or_salted_join(
        rows, affected_ids, ["doc_id"], ["row.text"], "left_anti"
    )
    duplicate_id_rows = broadcast_or_salted_join(
        rows, affected_ids.filter("kept"), ["doc_id"], ["row.text"], "left_semi"
    )
    first_row = min_by("row", to_json("row")).alias("row")
    deduplicated_rows = duplicate_id_rows.groupBy("doc_id", "row.text").agg(first_row)
    return unaffected_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _compute_sketches(minhash: MinHash, docs: Rows) -> Rows:
    for doc_id, text in docs:
        keys = minhash.shingle_keys(text)
        if len(keys):
            yield doc_id, len(keys), xxhash.xxh3_128_digest(keys), minhash.signature(
                keys
            ).tobytes()
        else:
            yield doc_id, 0, None, None


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one `doc_id` and `signature` per distinct shingle set, and edges to its duplicates."""
    sketches = sketches.filter(col("n_shingles") > 0)
    distinct_sets = sketches.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("a"), count("*").alias("copies")
    )
    distinct_sets = stored(distinct_sets, "minhash-representatives")
    duplicated_sets = distinct_sets.filter(col("copies") > 1).select("digest", "a")
    doc_digests = sketches.select("digest", col("doc_id").alias("b"))
    edges = (
        broadcast_or_salted_join(doc_digests, duplicated_sets, ["digest"], ["b"])
        .filter("a != b")
        .select("a", "b")
    )
    return distinct_sets.select(col("a").alias("doc_id"), "signature"), edges


def _assign_lsh_buckets(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `band`, `doc_id` and the bucket's `first` id for each non-first member."""
    band_bytes = minhash.band_hashes * SIGNATURE_TYPE.itemsize
    band = explode(sequence(lit(0), lit(minhash.bands - 1)))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = (
        representatives.withColumn("band", band)
        .withColumn("bucket", bucket)
        .drop("signature")
    )
    candidate_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    members = broadcast_or_salted_join(
        banded, stored(candidate_buckets, "minhash-buckets"), ["bucket"], ["doc_id"]
    )
    return stored(members.filter(col("doc_id") != col("first")), "minhash-members")


def _build_first_member_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each bucket's first member with its other members."""
    pairs = members.select("first", "doc_id").distinct()
    tile_counts = stored(
        pairs.groupBy("first").agg(_count_tiles(count("*")).alias("tiles")), "tiling"
    )
    pairs = broadcast_or_salted_join(pairs, tile_counts, ["first"], ["doc_id"])
    probes = tile_counts.select(
        "first",
        col("first").alias("doc_id"),
        _explode_partitions("tiles").alias("part"),
    )
    return probes.union(
        pairs.select("first", "doc_id", _assign_hash_partition("tiles"))
    ).select(
        xxhash64("first", "part").alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
        (col("doc_id") == col("first")).alias("asks"),
        lit(False).alias("outsider"),
        lit(None).cast("int").alias("band"),
    )


def _build_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per bucket: members outside its largest component against all members."""
    component_sizes = members.groupBy("bucket", "component").count()
    grids = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        _count_tiles(F.sum("count") - F.max("count")).alias("height"),
        _count_tiles(F.sum("count")).alias("width"),
    )
    grids = stored(grids.filter(col("height") > 0), "tiling")
    grid_members = broadcast_or_salted_join(members, grids, ["bucket"], ["doc_id"])
    is_probe = col("asks")
    return (
        grid_members.withColumn("outsider", col("component") != col("largest"))
        .withColumn("asks", explode(array_distinct(array(lit(False), "outsider"))))
        .withColumn(
            "along",
            _explode_partitions(when(is_probe, col("width")).otherwise(col("height"))),
        )
        .withColumn(
            "row",
            when(is_probe, _assign_hash_partition("height")).otherwise(col("along")),
        )
        .withColumn(
            "column",
            when(is_probe, col("along")).otherwise(_assign_hash_partition("width")),
        )
        .withColumn("tile", xxhash64("bucket", "row", "column"))
        .select(*_TILE_COLUMNS)
    )


def _find_verified_edges(
    tiles: DataFrame, representatives: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges (`a`, `b`) between the components compared in `tiles`."""
    tile_signatures = tiles.join(representatives, "doc_id").select(
        *_TILE_COLUMNS, "signature"
    )
    schema = "tile long, doc_id long, component long, partners array<long>"
    candidates = stored(
        map_rows(
            _partition_by_tile(tile_signatures),
            partial(_screen_candidates, minhash),
            schema,
        ),
        "survivors",
    )
    candidate_ids = stored(candidates.select("doc_id").distinct(), "survivors")
    texts = broadcast_or_salted_join(
        texts, candidate_ids, ["doc_id"], ["text"], "left_semi"
    ).distinct()
    candidate_texts = candidates.join(texts, "doc_id").select(
        *candidates.columns, "text"
    )
    return stored(
        map_rows(
            _partition_by_tile(candidate_texts),
            partial(_verify_candidates, minhash),
            "a long, b long",
        ),
        "links",
    )


def _screen_candidates(minhash: MinHash, rows: Rows) -> Rows:
    """Yield tile members in pairs that pass signature pruning; probes list their candidate ids."""
    for (tile, band), members in groupby(rows, itemgetter(0, 5)):
        _, *columns, _, signature_bytes = zip(*members)
        ids, components, is_probe, outside_largest = map(np.array, columns)
        signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_TYPE).reshape(
            len(ids), -1
        )
        cross_component = components[:, None] != components
        pair_mask = (
            is_probe[:, None]
            & ~is_probe
            & cross_component
            & (~outside_largest | (ids[:, None] < ids))
        )
        pairs = minhash.survivors(signatures, np.argwhere(pair_mask))
        if band is not None and len(pairs):
            pairs = pairs[minhash.first_shared_band(signatures, pairs) == band]
        for index in np.unique(pairs):
            start, end = np.searchsorted(pairs[:, 0], [index, index + 1])
            yield tile, ids[index], components[index], ids[pairs[start:end, 1]]


def _verify_candidates(minhash: MinHash, rows: Rows) -> Rows:
    for _, members in groupby(rows, itemgetter(0)):
        yield from _find_spanning_edges(minhash, list(members))


def _find_spanning_edges(minhash: MinHash, members: list[tuple]) -> Rows:
    """Verify a tile's candidates by exact Jaccard, using union-find to skip connected pairs."""
    texts_by_id = defaultdict(set)
    component_by_id = {}
    parent = {}
    for _, doc_id, component, _, text in members:
        texts_by_id[doc_id].add(text)
        component_by_id[doc_id] = parent[component] = component
    max_text_length = max(len(text) for *_, text in members)

    @lru_cache(2 + _SHINGLE_CACHE_MAX_CHARS // max_text_length)
    def get_shingle_sets(doc_id: int) -> list[set]:
        return [minhash.shingles(text) for text in texts_by_id[doc_id]]

    def find_root(component: int) -> int:
        while parent[component] != component:
            parent[component] = parent[parent[component]]
            component = parent[component]
        return component

    for _, doc_id, component, candidate_ids, _ in members:
        for candidate_id in candidate_ids:
            root_a = find_root(component)
            root_b = find_root(component_by_id[candidate_id])
            if root_a == root_b:
                continue
            if any(
                minhash.are_similar(*pair)
                for pair in product(
                    get_shingle_sets(doc_id), get_shingle_sets(candidate_id)
                )
            ):
                parent[root_b] = root_a
                yield root_a, root_b


def _merge_components(doc_components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and label each with its smallest `doc_id`."""
    subcomponents = doc_components.groupBy(col("component").alias("part")).agg(
        F.min("doc_id").alias("lowest")
    )
    subcomponents = stored(
        with_components(subcomponents, "part", edges), "near-duplicate-groups"
    )
    labels = subcomponents.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    label_lookup = broadcast_or_salted_join(
        subcomponents, stored(labels, "group-names"), ["component"], ["part"]
    )
    label_lookup = stored(
        label_lookup.select(col("part").alias("component"), "component_id"),
        "group-names",
    )
    is_canonical = col("doc_id") == col("component_id")
    return broadcast_or_salted_join(
        doc_components, label_lookup, ["component"], ["doc_id"]
    ).select("doc_id", "n_shingles", "component_id", is_canonical.alias("kept"))


def _partition_by_tile(members: DataFrame) -> DataFrame:
    n_partitions = task_count(members.sparkSession)
    return members.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )


def _count_tiles(n_members: Column) -> Column:
    return ceil(n_members / TILE_SIDE)


def _assign_hash_partition(n_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions_col) + 1


def _explode_partitions(n_partitions_col: Column | str) -> Column:
    return explode(sequence(lit(1), n_partitions_col))
