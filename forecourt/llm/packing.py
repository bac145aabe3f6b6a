"""Pack examples into training sequences using vector bin packing with the dot-product heuristic."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.arrays import Ragged, lengths_to_offsets
from forecourt.llm.frames import sanitize_text
from forecourt.llm.word_encoder import WordEncoder
from forecourt.llm.workers import Batches, blocks, map_batches
from forecourt.operators.partitioning import estimate_source_bytes

# Number of candidate pieces considered at a time. Selection time is linear in this size.
POOL_SIZE = 1024

# Each task's last sequence may be underfilled, so small inputs are coalesced into few tasks.
MIN_BYTES_PER_TASK = 4 * 1024 * 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence, all of which apply together."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True, slots=True)
class Piece:
    """A whole example or a slice of one, beginning at offset ``start`` of its ``total`` tokens."""

    key: object
    total: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def cut(self, capacity: np.ndarray) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits ``capacity`` and the remainder."""
        max_tokens, _, max_loss_tokens = map(int, capacity)
        size = int(
            np.searchsorted(
                np.cumsum(self.bears_loss[:max_tokens]), max_loss_tokens, "right"
            )
        )
        head = replace(self, ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        tail = replace(self, ids=self.ids[size:], bears_loss=self.bears_loss[size:])
        return head, replace(tail, start=self.start + size)


def fill_sequences(
    pool: list[Piece], limits: SequenceLimits, max_padding: int | None
) -> list[list[Piece]]:
    """Greedily pack pieces, one sequence at a time. Each piece must fit an empty sequence.

    Each step selects the piece whose demand has the largest dot product with the remaining
    capacity. Both are normalized by the limits, and each limit is weighted by the pool's mean
    normalized demand for it.
    """
    pool, capacity = list(pool), np.array(astuple(limits), float)
    demands = np.array([piece.demand() for piece in pool], float).T.copy()
    weights = demands.mean(axis=1) / capacity**3
    sequences, pending = [], np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            scores = (remaining * weights) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, pending[best] = pool[best], False
            elif (
                max_padding is not None
                and remaining[0] > max_padding
                and remaining[2]
                and scores.any()
            ):
                best = scores.argmax()
                piece, pool[best] = pool[best].cut(remaining)
                demands[:, best] = pool[best].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        sequences.append(sequence)
    return sequences


@dataclass(frozen=True)
class _Packer:
    """Tokenizes and packs one partition as a stream, buffering only one pool of pieces at a time."""

    encoder: WordEncoder
    end_id: int
    limits: SequenceLimits
    max_gap: int | None

    def __call__(self, batches: Batches) -> Batches:
        pool, num_carried_over, next_id = [], 0, 0
        for batch in batches:
            key_type = batch.schema.field("key").type
            for piece in self._pieces(batch):
                pool.append(piece)
                if len(pool) >= num_carried_over + POOL_SIZE:
                    *completed, pool = fill_sequences(pool, self.limits, self.max_gap)
                    if completed:
                        yield _sequences_to_batch(completed, next_id, key_type)
                    num_carried_over = len(pool)
                    next_id = next_id + len(completed)
        if pool:
            yield _sequences_to_batch(
                fill_sequences(pool, self.limits, self.max_gap), next_id, key_type
            )

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[Piece]:
        keys = iter(batch["key"].to_pylist())
        capacity = np.array(astuple(self.limits))
        for examples in blocks(batch["spans"]):
            spans = examples.flatten()
            tokens = self.encoder.encode(spans.field("text"))
            bears_loss = spans.field("bears_loss").to_numpy(zero_copy_only=False)
            offsets = tokens.offsets[
                lengths_to_offsets(examples.value_lengths().to_numpy())
            ]
            ids = np.insert(tokens.values, offsets[1:], self.end_id).astype("<u4")
            ids = Ragged(ids, offsets + np.arange(len(offsets)))
            loss_mask = ids.with_values(
                np.insert(np.repeat(bears_loss, tokens.lengths), offsets[1:], 1)
            )
            for row in range(len(ids)):
                piece = Piece(next(keys), len(ids[row]), 0, ids[row], loss_mask[row])
                while (piece.demand() > capacity).any():
                    head, piece = piece.cut(capacity)
                    yield head
                yield piece


def _sequences_to_batch(
    sequences: list[list[Piece]], first_id: int, key_type: pa.DataType
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    lengths = np.array([len(piece.ids) for piece in pieces])
    offsets = lengths_to_offsets(lengths)
    by_sequence = Ragged(
        lengths, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    loss_mask = Ragged(
        np.concatenate([piece.bears_loss for piece in pieces]).view(np.uint8), offsets
    )
    return pa.record_batch(
        {
            "key": pa.array([piece.key for piece in pieces], key_type),
            "start": [piece.start for piece in pieces],
            "length": lengths,
            "loss_tokens": loss_mask.sums(loss_mask.values),
            "example_tokens": [piece.total for piece in pieces],
            "sequence_id": first_id + by_sequence.owners,
            "offset": offsets[:-1] - offsets[by_sequence.offsets[by_sequence.owners]],
            "ids": Ragged(np.concatenate([piece.ids for piece in pieces]), offsets)
            .to_binary()
            .cast(pa.binary()),
            "loss_mask": loss_mask.to_binary().cast(pa.binary()),
        }
    )


def span(text: str | Column, bears_loss: bool | Column = True) -> Column:
    """Build one span of an example, such as a prompt (no loss), an answer or a whole document."""
    loss_flag = F.coalesce(F.lit(bears_loss), F.lit(False))
    return F.struct(sanitize_text(text).alias("text"), loss_flag.alias("bears_loss"))


def pack_examples(
    examples: DataFrame,
    spans: Column,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Pack examples into sequences and return one row per piece with its position.

    An example is an array of ``span``s followed by ``eos_id``, which counts toward the loss. It is
    split if it exceeds a limit on its own. If ``max_padding`` is set, an example is also split
    whenever a sequence would otherwise have more padding than that.

    The output columns are the key, ``start`` (token offset within the example), ``length``,
    ``loss_tokens``, ``example_tokens``, ``sequence_id`` (unique, not consecutive), ``offset``
    (within the sequence), ``ids`` (little-endian 32-bit) and ``loss_mask`` (one byte per token).

    Null or empty spans produce only the EOS token. Each row is a separate example regardless of
    its key, and ties go to the earlier piece. Empty input produces no rows. Other columns are
    ignored. There is no shuffle: each task packs its own partition in key order, so a retried task
    produces the same sequences.
    """
    empty_spans = F.array().cast("array<struct<text: string, bears_loss: boolean>>")
    spans_df = examples.select(
        F.col(quoted(key)).alias("key"),
        F.coalesce(F.array_compact(spans), empty_spans).alias("spans"),
    )
    spans_df = spans_df.coalesce(
        min(max(1, estimate_source_bytes(examples) // MIN_BYTES_PER_TASK), 2**31 - 1)
    )
    pieces_df = map_batches(
        spans_df.sortWithinPartitions("key", "spans"),
        _Packer(WordEncoder(tokenizer_path), eos_id, limits, max_padding),
        f"key {spans_df.dtypes[0][1]}, start long, length long, loss_tokens long, example_tokens long,"
        " sequence_id long, offset long, ids binary, loss_mask binary",
    )
    global_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col(
        "sequence_id"
    )
    return pieces_df.withColumn("sequence_id", global_sequence_id).withColumnRenamed(
        "key", key
    )
