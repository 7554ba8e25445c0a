"""Replay a recorded log to a streaming job in order, in batches of bounded size."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame

from weatherstream.operators.joins import estimate_size_bytes
from weatherstream.scratch import scratch_folder
from weatherstream.sources import files

# Split even small logs into several batches, so jobs follow the same code path at any scale.
MIN_REPLAY_BATCHES = 3


class Replay:
    """Exposes `df` as a `stream`; each `release` adds the next range of the `order` columns.

    Recorded files may be unordered, so the log is first range-partitioned into new files.
    Each batch has up to one file per core and fits into a single micro-batch.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]) -> None:
        self._spark = spark = df.sparkSession
        self._cores = spark.sparkContext.defaultParallelism
        replay_dir = scratch_folder(spark, "replay")
        self._waiting = f"{replay_dir}/waiting"
        self._arrived = f"{replay_dir}/arrived"
        num_batches = math.ceil(
            estimate_size_bytes(df) / files.get_max_batch_bytes(spark)
        )
        num_partitions = max(MIN_REPLAY_BATCHES, num_batches) * self._cores
        df.repartitionByRange(num_partitions, *order).write.parquet(self._waiting)
        sizes = files.get_file_sizes(spark, self._waiting, "part-*")
        self._queue = deque(
            sorted(sizes.items(), key=lambda file: int(file[0].split("-")[1]))
        )
        self.stream = files.stream_parquet(spark, self._arrived, df.schema.toDDL())

    def release(self) -> bool:
        """Move the next batch of files into the source directory; return False if none remain.

        The job must have finished the previous batch and must not be running.
        """
        num_released = 0
        remaining_bytes = files.get_max_batch_bytes(self._spark)
        while self._queue and num_released < self._cores:
            if num_released and self._queue[0][1] > remaining_bytes:
                break
            name, size = self._queue.popleft()
            files.move(
                self._spark, f"{self._waiting}/{name}", f"{self._arrived}/{name}"
            )
            num_released = num_released + 1
            remaining_bytes = remaining_bytes - size
        return num_released > 0
