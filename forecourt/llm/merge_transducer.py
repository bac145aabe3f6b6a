"""Byte-pair encoding as a deterministic transducer that emits token counts.

A state is the pending suffix of the word whose tokenization a later byte could still change. A
transition consumes one byte and emits the number of newly finalized tokens. The full transducer is
too large to enumerate, so each worker compiles transitions lazily and caches them.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from forecourt.llm.arrays import IntMap, Ragged, lengths_to_offsets, concat_ranges
from forecourt.llm.merging import LOW_32_MASK, TOMBSTONE
from forecourt.llm.texts import Words
from forecourt.llm.vocabularies import ByteVocabulary

START = 0
CHUNK_BYTES = 16

# A worker clears its transition cache above this size. This bounds memory without affecting counts.
MAX_TRANSITIONS = 1_500_000


class MergeTransducer:
    """Counts the BPE tokens in words without materializing the tokens."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._rules = vocabulary.merge_rules()
        self._byte_ids = vocabulary.byte_ids()
        self._unfinished_tokens = {
            token[:size]
            for token in vocabulary.token_bytes()
            for size in range(len(token))
        }
        self._forget()

    def count(self, words: Ragged) -> np.ndarray:
        """Return the token count of each word. Words must be non-empty.

        Words are split into chunks that run in parallel, each from every possible exit state of the
        previous chunk. A pointer-jumping scan then composes these state maps along each word.
        """
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        offset_in_word = np.arange(len(words.values)) - np.repeat(
            words.starts, words.lengths
        )
        chunked = Words.cut(words, offset_in_word % CHUNK_BYTES == 0)
        chunks = chunked.codes.values
        previous = chunked.codes.lagged(1, -1)
        maps, exits = self._state_maps(
            Ragged.of_bytes(chunked.distinct), chunks, previous
        )

        # Create one node per (chunk position, possible entry state) pair.
        entries = (
            Ragged(np.array([START]), np.array([0, 1]))
            .followed_by(exits)
            .take(previous + 1)
        )
        position = entries.owners
        emitted, state = np.divmod(
            maps.get(chunks[position] << 32 | entries.values), 1 << 32
        )
        has_next = np.append(previous[1:] >= 0, False)[position]
        emitted += np.where(has_next, 0, self._final_counts[state])
        nodes = position << 32 | entries.values
        successor = np.full(len(nodes), -1)
        active = np.flatnonzero(has_next)
        successor[active] = np.searchsorted(
            nodes, (position[active] + 1) << 32 | state[active]
        )
        while len(active):
            emitted[active] += emitted[successor[active]]
            successor[active] = successor[successor[active]]
            active = active[successor[active] >= 0]
        return emitted[entries.offsets[chunked.codes.starts]]

    def _state_maps(
        self, distinct_chunks: Ragged, chunks: np.ndarray, previous: np.ndarray
    ) -> tuple[IntMap, Ragged]:
        """Map (chunk, entry state) to (emitted count, exit state).

        Also returns the sorted exit states of each chunk.
        """
        has_previous = previous >= 0
        edges = pd.DataFrame(
            {"previous": previous[has_previous], "chunk": chunks[has_previous]}
        )
        edges = edges.drop_duplicates()
        maps, exits = IntMap(-1), np.empty(0, np.int64)
        frontier = np.arange(len(distinct_chunks)) << 32 | START
        while len(frontier):
            emitted, state = self._run(
                distinct_chunks, frontier >> 32, frontier & LOW_32_MASK
            )
            maps.add(frontier, emitted << 32 | state)
            out_edges = edges.merge(
                pd.DataFrame({"previous": frontier >> 32, "state": state})
            )
            source, target, state = (
                out_edges[["previous", "chunk", "state"]].to_numpy().T
            )
            exits = np.union1d(exits, source << 32 | state)
            frontier = np.unique(target << 32 | state)
            frontier = frontier[maps.get(frontier) < 0]
        offsets = np.searchsorted(exits >> 32, np.arange(len(distinct_chunks) + 1))
        return maps, Ragged(exits & LOW_32_MASK, offsets)

    def _run(
        self, distinct_chunks: Ragged, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on all chunks in lockstep, consuming one byte of each per step."""
        starts = distinct_chunks.offsets[chunks]
        lengths = distinct_chunks.lengths[chunks]
        emitted = np.zeros(len(chunks), np.int64)
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            inputs = states[active] << 8 | distinct_chunks.values[starts[active] + step]
            transitions = self._transitions.get(inputs)
            if (uncached := transitions < 0).any():
                self._compile(np.unique(inputs[uncached]))
                transitions[uncached] = self._transitions.get(inputs[uncached])
            emitted[active] += transitions >> 32
            states[active] = transitions & LOW_32_MASK
        return emitted, states

    def _compile(self, inputs: np.ndarray) -> None:
        """Compile and cache the transitions for new (state, byte) pairs.

        For any continuation, the token containing the next byte starts at a split point where the
        rest of the pending text is a proper prefix of some token. The head before that point is
        encoded independently, so leading tokens shared by all possible heads are final.
        """
        texts = [
            self._pending[key >> 8] + bytes((key & 0xFF,)) for key in inputs.tolist()
        ]
        token_prefixes = self._unfinished_tokens
        splits = [
            [i for i in range(len(text) + 1) if text[i:] in token_prefixes]
            for text in texts
        ]
        splits = Ragged.of_lists(pa.array(splits, pa.list_(pa.int64())))
        pending = Ragged.of_bytes(pa.array(texts, pa.binary()))

        positions = concat_ranges(pending.offsets[splits.owners], splits.values)
        heads = Ragged(
            self._byte_ids[pending.values[positions]], lengths_to_offsets(splits.values)
        )
        is_token_end = np.roll(self._rules.merge(heads) != TOMBSTONE, -1)
        boundary_counts = np.bincount(
            positions[is_token_end], minlength=len(pending.values)
        )
        is_final = boundary_counts == splits.lengths[pending.owners]
        emitted = pending.sums(is_final)
        bytes_read = np.arange(1, len(is_final) + 1) - pending.offsets[pending.owners]
        final_bytes = np.maximum.reduceat(
            is_final * bytes_read, pending.starts
        ).tolist()

        states = np.array(
            [self._state(text[size:]) for text, size in zip(texts, final_bytes)]
        )
        if len(self._pending) > len(self._final_counts):
            self._final_counts = np.resize(self._final_counts, 2 * len(self._pending))
        self._final_counts[states] = (
            heads.sums(is_token_end)[splits.offsets[1:] - 1] - emitted
        )
        self._transitions.add(inputs, emitted << 32 | states)

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": START}
        # Number of tokens left to emit when a word ends in each state.
        self._final_counts = np.zeros(1, np.int32)
        self._transitions = IntMap(-1)
