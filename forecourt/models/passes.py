"""Aggregation passes over the binned training rows, each serving many trees at once.

Rows are not shuffled between passes. A pass merges the partial aggregates of all blocks on the
executors and collects only the final results, such as one split per node. Aggregates with a small,
known size skip the shuffle and are collected per partition. An ensemble needs thousands of passes,
and query planning would cost more than running them, so the blocks are stored in an RDD.

Distributing the data does not pay off when one task can scan it faster than Spark can launch a job.
Up to a benchmarked size threshold, each task instead reads all rows and runs a subset of the fits.
Sums are exact, so both modes produce identical trees.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from threading import Lock
from typing import Any, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.identity import hash_bucket
from forecourt.functions.vectors import Layout
from forecourt.models.binning import Bins, Block, FixedPoint
from forecourt.shipping import distribute_package
from forecourt.sources.scratch import new_scratch_path, stage

TREE_FOLDS = 3

# Spark config key for the maximum number of feature values a task may hold to train locally.
TASK_CELLS_SETTING = "spark.forecourt.treeTaskCells"
DEFAULT_TASK_CELLS = 1 << 24

BLOCK_CELLS = 1 << 21
MAX_BLOCKS_PER_PARTITION = 256
BLOCKS_PER_MERGE = 8
PARTITIONS_PER_MERGE = 64
UPDATES_PER_CHECKPOINT = 25

# Binning shrinks values to an eighth of their size, so this many blocks are then concatenated.
BLOCKS_PER_CONCAT = 8

# Stop concatenating at this row count for blocks that every job re-reads, so memory can be reused.
STREAMED_ROWS = 100_000

# Blocks are already pickled. Serialising them again would make every job decompress and copy them.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Maximum total number of entries for collecting per-partition aggregates directly to the driver.
COLLECTED_ENTRIES = 1 << 23

# Flush buffered results once they reach this many bytes.
BUFFER_BYTES = 16 << 20

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]


class BlockAggregation(Protocol):
    """An aggregation whose per-block partials are merged by part ID and then finalised."""

    @property
    def part_count(self) -> int: ...

    @property
    def entries(self) -> float:
        """Upper bound on the entries aggregated from any rows; infinity forces executor merging."""

    def partials(self, block: Block) -> Iterable[tuple[int, Any]]: ...

    def merge(self, partial_sums: Sequence[Any], /) -> Any: ...

    def finish(self, total: Any, /) -> Any: ...


class PassExecutor(Protocol):
    are_jobs: bool

    def answer(self, questions: Sequence[BlockAggregation]) -> list[list[Any]]:
        """Run the aggregations and return the finalised parts of each."""

    def update(self, change: Callable[[Block], Block]) -> None:
        """Apply ``change`` to every block for subsequent passes."""


class DistributedPassExecutor:
    """Runs passes as Spark jobs. Lost blocks are recomputed from the latest checkpoint."""

    are_jobs = True

    def __init__(self, blocks: RDD) -> None:
        self._blocks, self._updates = blocks, 0
        self._partitions = blocks.getNumPartitions()
        self._cached: list[RDD] = []

    def answer(self, questions: Sequence[BlockAggregation]) -> list[list[Any]]:
        max_entries = self._partitions * sum(
            aggregation.entries for aggregation in questions
        )
        if (
            max_entries <= COLLECTED_ENTRIES
            and self._partitions <= PARTITIONS_PER_MERGE
        ):
            partial_sums = self._blocks.mapPartitions(
                partial(_streaming_sums, questions)
            ).collect()
            finalized = _finalize_aggregations(questions, partial_sums)
        else:
            finalized = self._finished_on_executors(questions)
        results = [[] for _ in questions]
        for agg_index, result in finalized:
            results[agg_index].append(result)
        self.release(keep=1)
        return results

    def update(self, change: Callable[[Block], Block]) -> None:
        self._blocks = self._blocks.map(change).persist(BLOCK_STORAGE)
        self._cached.append(self._blocks)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the ``keep`` most recently cached block RDDs."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _finished_on_executors(
        self, questions: Sequence[BlockAggregation]
    ) -> list[tuple[int, Any]]:
        broadcast_aggs = self._blocks.context.broadcast(questions)
        fan_in = PARTITIONS_PER_MERGE

        def aggregate_partition(
            partition_id: int, blocks: Iterable[Block]
        ) -> Iterator[tuple[tuple, Any]]:
            _init_worker()
            return (
                ((*key, partition_id), partial_sum)
                for key, partial_sum in _sums(broadcast_aggs.value, blocks)
            )

        def merge_partials(pair: tuple[tuple, Iterable[Any]]) -> tuple[tuple, Any]:
            key, partial_sums = pair
            return key, broadcast_aggs.value[key[0]].merge(list(partial_sums))

        def finalize(pair: tuple[tuple, Any]) -> tuple[int, Any]:
            (agg_index, *_), total = pair
            return agg_index, broadcast_aggs.value[agg_index].finish(total)

        # Use a tree aggregation so that no task receives partials from every partition.
        totals_rdd = self._blocks.mapPartitionsWithIndex(aggregate_partition)
        num_groups = self._partitions
        num_parts = sum(aggregation.part_count for aggregation in questions)
        while True:
            num_groups = math.ceil(num_groups / fan_in)
            rekeyed_rdd = totals_rdd.map(
                lambda pair: ((*pair[0][:2], pair[0][2] // fan_in), pair[1])
            )
            totals_rdd = rekeyed_rdd.groupByKey(
                min(num_parts * num_groups, self._partitions)
            ).map(merge_partials)
            if num_groups == 1:
                break
        finalized = totals_rdd.map(finalize).collect()
        broadcast_aggs.destroy()
        return finalized


class LocalPassExecutor:
    """Runs passes within a single task that holds all blocks in memory."""

    are_jobs = False

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def answer(self, questions: Sequence[BlockAggregation]) -> list[list[Any]]:
        return [
            [
                aggregation.finish(total)
                for _, total in _sums([aggregation], self._blocks)
            ]
            for aggregation in questions
        ]

    def update(self, change: Callable[[Block], Block]) -> None:
        self._blocks = [change(block) for block in self._blocks]


def _sums(
    questions: Sequence[BlockAggregation], blocks: Iterable[Block]
) -> Iterator[tuple[tuple, Any]]:
    """Yield the partial sums over ``blocks``, keyed by (aggregation index, part ID)."""
    blocks = list(blocks)
    for agg_index, aggregation in enumerate(questions):
        totals = {}
        for block in blocks:
            for part_id, partial_sum in aggregation.partials(block):
                totals[part_id] = (
                    aggregation.merge([totals[part_id], partial_sum])
                    if part_id in totals
                    else partial_sum
                )
        yield from (((agg_index, part_id), total) for part_id, total in totals.items())


def _streaming_sums(
    questions: Sequence[BlockAggregation], blocks: Iterable[Block]
) -> list[tuple[tuple, Any]]:
    """Like ``_sums``, but keep all sums and one block in memory instead of all blocks."""
    _init_worker()
    partials_by_key = defaultdict(list)
    for block in blocks:
        for agg_index, aggregation in enumerate(questions):
            for part_id, partial_sum in aggregation.partials(block):
                (buffer := partials_by_key[agg_index, part_id]).append(partial_sum)
                if len(buffer) > BLOCKS_PER_MERGE:
                    buffer[:] = [aggregation.merge(buffer)]
    return [
        (key, questions[key[0]].merge(buffer))
        for key, buffer in partials_by_key.items()
    ]


@cache
def _init_worker() -> None:
    """Tune the worker process, once, for running thousands of short tasks."""
    # A full garbage collection runs after every task. Freezing lets it skip the loaded modules.
    gc.collect()
    gc.freeze()
    # Freeing a large array raises glibc's mmap threshold, so smaller allocations reuse memory.
    np.empty(30 << 20, np.uint8)


def _finalize_aggregations(
    questions: Sequence[BlockAggregation], sums: Iterable[tuple[tuple, Any]]
) -> Iterator[tuple[int, Any]]:
    """Merge the partial sums of all partitions and yield (aggregation index, result) per part."""
    partials_by_key = defaultdict(list)
    for key, partial_sum in sums:
        partials_by_key[key].append(partial_sum)
    for (agg_index, _), partial_sums in partials_by_key.items():
        yield agg_index, questions[agg_index].finish(
            questions[agg_index].merge(partial_sums)
        )


def estimate_tree_partitions(cells: int, cores: int) -> int:
    """Return the partition count for ``cells`` feature values.

    Uses at most one partition per core, unless that would make the partitions too large.
    """
    num_blocks = math.ceil(cells / BLOCK_CELLS)
    return min(num_blocks, max(cores, math.ceil(num_blocks / MAX_BLOCKS_PER_PARTITION)))


class BinnedRows:
    """Training rows with their bins and folds, prepared once and reused across tree fits."""

    def __init__(self, rows: DataFrame, layout: Layout) -> None:
        distribute_package(rows.sparkSession)
        self._rows = stage(
            rows.select(
                "features",
                layout.hot().alias("hot"),
                "price",
                F.xxhash64("id").alias("id_hash"),
                (hash_bucket("id") % TREE_FOLDS).cast("byte").alias("fold"),
                "held_back",
            )
        )
        fold_stats_df = self._rows.groupBy("fold").agg(
            F.count("*").alias("rows"),
            F.max(F.abs("price")).alias("largest"),
            F.when(F.min("price") < F.max("price"), F.var_pop("price")).alias(
                "variance"
            ),
        )
        self.folds = sorted(fold_stats_df.collect())
        if not self.folds:
            raise ValueError("there are no training rows")
        self.count = sum(fold.rows for fold in self.folds)
        self.precision = FixedPoint.of(
            self.count, max(fold.largest for fold in self.folds)
        )
        self.bins = Bins.fit(self._rows, layout)
        self._blocks: RDD | None = None
        self._lock = Lock()

    @property
    def independent_tasks(self) -> int:
        """The number of tasks to split fits across, or 0 if the data is too large for one task."""
        spark = self._rows.sparkSession
        max_cells = int(spark.conf.get(TASK_CELLS_SETTING, None) or DEFAULT_TASK_CELLS)
        return spark.sparkContext.defaultParallelism if self._cells <= max_cells else 0

    def run(
        self,
        work: Callable[[PassExecutor, Sequence[T]], Batches],
        fits: Sequence[T],
        schema: str,
        rows_per_file: int | None = None,
        max_tasks_per_core: int = 1,
    ) -> DataFrame:
        """Run ``work`` for all fits and materialise its output as a DataFrame.

        ``max_tasks_per_core`` only applies when the fits are split across independent tasks.
        """
        if num_tasks := min(max_tasks_per_core * self.independent_tasks, len(fits)):
            # Avoid a union of single-partition DataFrames, which Spark would run as one task.
            fits_by_task = [fits[i::num_tasks] for i in range(num_tasks)]
            task_id_col = F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
            replicated_df = self._packed_blocks(self._rows).withColumn(
                "share", task_id_col
            )
            partitioned_df = replicated_df.repartitionById(num_tasks, "share")
            return stage(
                partitioned_df.mapInArrow(
                    partial(_run_local_passes, work, fits_by_task), schema
                ),
                rows_per_file,
            )

        spark = self._rows.sparkSession
        executor = DistributedPassExecutor(self._spread_blocks())
        path = new_scratch_path(spark, "trees")
        try:
            for table in _coalesce_batches(
                work(executor, fits), lambda batch: batch.nbytes, BUFFER_BYTES
            ):
                spark.createDataFrame(table, schema).coalesce(1).write.parquet(
                    path, mode="append"
                )
        finally:
            executor.release()
        return spark.read.schema(schema).parquet(path)

    @property
    def _cells(self) -> int:
        return self.count * self.bins.layout.dense

    def _packed_blocks(self, rows: DataFrame) -> DataFrame:
        rows_per_block = math.ceil(BLOCK_CELLS / self.bins.layout.dense)
        return rows.mapInArrow(
            partial(_packed, self.bins, rows_per_block), "block binary"
        )

    def _spread_blocks(self) -> RDD:
        with self._lock:
            if self._blocks is None:
                cores = self._rows.sparkSession.sparkContext.defaultParallelism
                # Range-partition by price: similarly priced rows tend to reach the same nodes, so
                # few partitions produce partials for any one node.
                num_partitions = estimate_tree_partitions(self._cells, cores)
                partitioned_df = self._rows.repartitionByRange(
                    num_partitions, "price", "id_hash"
                )
                serialized_df = self._packed_blocks(
                    partitioned_df.sortWithinPartitions("price")
                )
                deserialize = partial(_deserialize_blocks, enough_rows=STREAMED_ROWS)
                blocks = serialized_df.rdd.map(lambda row: row.block).mapPartitions(
                    deserialize
                )
                blocks.persist(BLOCK_STORAGE).checkpoint()
                blocks.count()
                self._blocks = blocks
            return self._blocks


def _coalesce_batches(
    batches: Batches, size: Callable[[pa.RecordBatch], int], target_size: int
) -> Iterator[pa.Table]:
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_size := buffered_size + size(batch)) >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)


def _packed(bins: Bins, rows: int, batches: Batches) -> Batches:
    for table in _coalesce_batches(batches, len, rows):
        yield pa.record_batch({"block": [CPickleSerializer().dumps(bins.block(table))]})


def _deserialize_blocks(
    packed: Iterable[bytes], enough_rows: float = math.inf
) -> Iterator[Block]:
    buffer = []
    for block in map(CPickleSerializer().loads, packed):
        buffer.append(block)
        if (
            len(buffer) == BLOCKS_PER_CONCAT
            or sum(len(buffered.bins) for buffered in buffer) >= enough_rows
        ):
            yield Block.joined(buffer)
            buffer = []
    if buffer:
        yield Block.joined(buffer)


def _run_local_passes(
    work: Callable[[PassExecutor, Sequence[T]], Batches],
    shares: Sequence[Sequence[T]],
    batches: Batches,
) -> Batches:
    blocks_by_task = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            blocks_by_task[row["share"]].append(row["block"])
    for task_id in list(blocks_by_task):
        # Sort the blocks so that the row order is the same in every task.
        yield from work(
            LocalPassExecutor(_deserialize_blocks(sorted(blocks_by_task.pop(task_id)))),
            shares[task_id],
        )
