r"""The byte-level pre-tokenizer regex, compiled into a deterministic finite-state transducer.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each chunk of text defines a transition map from start states to end states. Only a few dozen such
maps exist, so they are assigned ids and composed with a lookup table. A parallel prefix scan then
gives the state at every character without a sequential pass over the text.
"""

import functools
from enum import IntEnum
from itertools import product

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from forecourt.llm.arrays import Ragged
from forecourt.llm.texts import (
    NUM_CODE_POINTS,
    Words,
    decode_utf8,
    all_unicode_characters,
    to_code_points,
)

# Character classes. LETTER through L are letters; S_T_M_D through L occur in contractions.
Kind = IntEnum(
    "Kind", "LETTER S_T_M_D R_V E L DIGIT MARK QUOTE SPACE BLANK END", start=0
)
State = IntEnum(
    "State", "START LETTERS DIGITS MARKS QUOTE QUOTE_R_V QUOTE_L SPACE BLANK", start=0
)

# Transition output flags: a word starts at the current character, or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    new_word_state = {
        Kind.DIGIT: State.DIGITS,
        Kind.MARK: State.MARKS,
        Kind.QUOTE: State.QUOTE,
        Kind.SPACE: State.SPACE,
        Kind.BLANK: State.BLANK,
        Kind.END: State.START,
    }.get(kind, State.LETTERS)
    same_word_state = State.MARKS if kind == Kind.QUOTE else new_word_state
    match state, kind:
        case (
            (State.QUOTE, Kind.S_T_M_D)
            | (State.QUOTE_R_V, Kind.E)
            | (State.QUOTE_L, Kind.L)
        ):
            return State.START, 0
        case State.QUOTE, Kind.R_V:
            return State.QUOTE_R_V, 0
        case State.QUOTE, Kind.L:
            return State.QUOTE_L, 0
        case State.QUOTE, _:
            return _transition(State.MARKS, kind)
        case State.QUOTE_R_V | State.QUOTE_L, _:
            next_state, cut_flags = _transition(State.LETTERS, kind)
            return next_state, cut_flags | CUT_BEFORE
        case _, Kind.END:
            return State.START, CUT_HERE
        case State.SPACE | State.BLANK, Kind.SPACE | Kind.BLANK:
            return new_word_state, 0
        case State.SPACE, _:
            return same_word_state, CUT_BEFORE
        case State.BLANK, _:
            return new_word_state, CUT_BEFORE | CUT_HERE
    return (state, 0) if state == same_word_state else (new_word_state, CUT_HERE)


@functools.cache
def _classify_characters() -> np.ndarray:
    """Classify every code point using ``tokenizers`` regexes, so the Unicode versions match."""
    kinds = np.full(NUM_CODE_POINTS, Kind.MARK, np.uint8)
    all_chars = all_unicode_characters()
    patterns = {Kind.LETTER: r"\p{L}+", Kind.DIGIT: r"\p{N}+", Kind.BLANK: r"\s+"}
    for kind, pattern in patterns.items():
        matcher = Split(Regex(pattern), "removed", invert=True)
        for start in range(0, len(all_chars), 1 << 14):
            matches = matcher.pre_tokenize_str(all_chars[start : start + (1 << 14)])
            kinds[to_code_points("".join(text for text, _ in matches))] = kind
    contraction_kinds = {"stmd": Kind.S_T_M_D, "rv": Kind.R_V, "e": Kind.E, "l": Kind.L}
    for chars, kind in {**contraction_kinds, "'": Kind.QUOTE, " ": Kind.SPACE}.items():
        kinds[to_code_points(chars)] = kind
    return kinds


class WordSplitter:
    """Pre-tokenizes texts into the words within which byte-level BPE merges are applied."""

    def __init__(self) -> None:
        self._kinds = _classify_characters()
        transitions = np.array(
            [[_transition(state, kind) for state in State] for kind in Kind]
        )
        single_char_maps = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        state_maps = set(single_char_maps)
        while (
            new_maps := {
                _compose(*pair) for pair in product(state_maps, single_char_maps)
            }
            - state_maps
        ):
            state_maps |= new_maps
        map_to_id = {
            state_map: index for index, state_map in enumerate(sorted(state_maps))
        }
        self._map_of_kind = np.array(
            [map_to_id[state_map] for state_map in single_char_maps], np.uint16
        )
        self._composed = np.array(
            [
                [map_to_id[_compose(first, second)] for second in map_to_id]
                for first in map_to_id
            ],
            np.uint16,
        )
        end_states = [state_map[State.START] for state_map in map_to_id]
        self._cuts_after_map = np.ascontiguousarray(
            transitions[:, end_states, 1].T, np.uint8
        )

    def split(self, texts: Ragged) -> Words:
        code_points, byte_offsets = decode_utf8(texts)
        kinds = np.insert(
            self._kinds.take(code_points.values), code_points.offsets, Kind.END
        )
        byte_offsets = np.insert(byte_offsets, code_points.offsets, texts.offsets)
        prefix_maps = self._prefix_scan(self._map_of_kind.take(kinds))
        cut_flags = self._cuts_after_map.take(prefix_maps[:-1] * len(Kind) + kinds[1:])
        cut_flags[:-1] |= cut_flags[1:] // CUT_BEFORE
        is_word_start = np.zeros(len(texts.values) + 1, bool)
        is_word_start[
            byte_offsets[1:].take(np.flatnonzero((cut_flags & CUT_HERE).view(bool)))
        ] = True
        return Words.cut(texts, is_word_start[:-1])

    def _prefix_scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Return each prefix's composed map: recurse on adjacent pairs, then fill even indices."""
        if len(map_ids) < 2:
            return map_ids
        num_maps = len(self._composed)
        prefixes = map_ids.copy()
        prefixes[1::2] = self._prefix_scan(
            self._composed.take(map_ids[:-1:2] * num_maps + map_ids[1::2])
        )
        prefixes[2::2] = self._composed.take(
            prefixes[1:-1:2] * num_maps + map_ids[2::2]
        )
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
