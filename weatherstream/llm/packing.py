"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Its sequence count is checked against a dual-feasible-function lower bound. A
partition with an optimality gap forwards the pieces of all its underfilled sequences to the next
level. A partition certified as optimal also has slack, if only from rounding up, and forwards its
emptiest sequences, which account for most of it. Pieces forwarded by several partitions are
merged into one partition at the next level, which is checked in turn and repacked if it has a
gap. Each level has one eighth as many partitions as the previous one. Packing uses only lengths,
not token ids.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from weatherstream.llm.batches import Rows, select_texts
from weatherstream.llm.bin_packing import best_fit_decreasing, lower_bound
from weatherstream.llm.storage import stored
from weatherstream.llm.tokens import EncodedDocuments, Encoder, map_encoded

_PARTITIONS_PER_EXCHANGE = 8
_CERTIFIED_SLACK_HANDOVER_FRACTION = 0.95
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "partition long, item long, length long, sequence_id long, offset long, "
    "handed_over boolean, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack`.

    `placements` holds the pieces with `sequence_id` and `offset`. `certificates` has `level`,
    `partition`, `n_sequences`, `lower_bound` and `gap`; a gap of 0 proves a partition optimal.
    """

    placements: DataFrame
    certificates: DataFrame


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize `docs` and split those longer than `capacity` tokens into pieces of that size.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`,
    and `ids` as little-endian uint32. Null or empty text yields only the end token. Each row is a
    separate document, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """

    def split_documents(documents: EncodedDocuments) -> Rows:
        for doc_id, ids in documents:
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                chunk = ids[start : start + capacity].astype("<u4")
                yield doc_id, piece_index, start, len(chunk), chunk.tobytes()

    return map_encoded(select_texts(docs), encoder, split_documents, _CHUNKS_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = 200_000
) -> PackingResult:
    """Assign each row of `pieces`, by `length`, to a sequence of at most `capacity` tokens.

    Pieces are contiguous from offset 0. Duplicate rows are placed separately, and empty input
    produces no sequences. Other columns are preserved, but any existing `sequence_id` or `offset`
    is overwritten. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_id = monotonically_increasing_id().alias("item")
    indexed_pieces = stored(pieces.select(item_id, struct("*").alias("row")), "pieces")
    items = indexed_pieces.select(
        "item", col("row.length").cast("long").alias("length")
    )
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        math.ceil(_validate_and_count(items, capacity) / pieces_per_partition),
    )

    levels = _pack_levels(items, n_partitions, capacity, pieces_per_partition)
    final_placements = [
        level.where(~col("handed_over")) for level in levels[:-1]
    ] + levels[-1:]
    placements = reduce(DataFrame.union, final_placements).select(
        "item", "sequence_id", "offset"
    )
    return PackingResult(
        placements=indexed_pieces.join(placements, "item").select(
            "row.*", "sequence_id", "offset"
        ),
        certificates=reduce(
            DataFrame.union, map(_build_certificates, range(len(levels)), levels)
        ),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placements.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _validate_and_count(items: DataFrame, capacity: int) -> int:
    n_items, n_valid = items.agg(
        count("*"), count_if(items.length.between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces have no length between 1 and {capacity}"
        )
    return n_items


def _pack_levels(
    items: DataFrame, n_partitions: int, capacity: int, pieces_per_partition: int
) -> list[DataFrame]:
    """Return the placements for each level. Each item starts in its own sequence."""

    def repack(partition: pd.DataFrame) -> pd.DataFrame:
        return _repack(
            partition, capacity, pieces_per_partition // _PARTITIONS_PER_EXCHANGE
        )

    pending = items.withColumns(
        {
            "partition": pmod(xxhash64("item"), lit(n_partitions)),
            "sequence_id": col("item"),
        }
    )
    levels = []
    while True:
        levels.append(
            stored(
                pending.groupBy("partition").applyInPandas(repack, _PLACEMENTS_SCHEMA),
                "packing",
            )
        )
        if n_partitions == 1:
            return levels
        n_partitions = math.ceil(n_partitions / _PARTITIONS_PER_EXCHANGE)
        forwarded = levels[-1].where("handed_over")
        pending = forwarded.withColumn("partition", col("partition") % n_partitions)


def _repack(items: pd.DataFrame, capacity: int, max_forwarded: int) -> pd.DataFrame:
    """Compute a partition's lower bound, repack if it saves sequences, and flag items to forward."""
    items = items.sort_values(
        ["length", "item"], ascending=[False, True], ignore_index=True
    )
    lengths = items["length"].to_numpy()
    bound = lower_bound(lengths, capacity)
    n_sequences = items["sequence_id"].nunique()
    if n_sequences > bound:
        bins = best_fit_decreasing(lengths, capacity)
        if bins.max() + 1 < n_sequences:
            n_sequences = bins.max() + 1
            items["sequence_id"] = items["item"].groupby(bins).transform("min")

    by_sequence = items.groupby("sequence_id")["length"]
    loads = by_sequence.agg(["sum", "size"]).sort_values("sum", kind="stable")
    slack = capacity - loads["sum"]
    target_slack = slack.sum() * (
        1 if n_sequences > bound else _CERTIFIED_SLACK_HANDOVER_FRACTION
    )
    slack_before, items_before = (
        series.cumsum() - series for series in (slack, loads["size"])
    )
    forwarded_ids = loads.index[
        (slack_before < target_slack) & (items_before < max_forwarded)
    ]
    return items[["partition", "item", "length", "sequence_id"]].assign(
        offset=by_sequence.cumsum() - items["length"],
        handed_over=items["sequence_id"].isin(forwarded_ids),
        lower_bound=bound,
    )


def _build_certificates(level: int, placed: DataFrame) -> DataFrame:
    return (
        placed.groupBy(lit(level).alias("level"), "partition")
        .agg(
            count_if(col("offset") == 0).alias("n_sequences"),
            F.max("lower_bound").alias("lower_bound"),
        )
        .withColumn("gap", col("n_sequences") - col("lower_bound"))
    )
