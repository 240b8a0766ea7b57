r"""Pre-tokenize text for byte-level BPE without a regex engine.

BPE merges only within a pre-token. Pre-tokens are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class defines a transition function of a
small finite-state machine. Function composition is associative, so a parallel prefix scan computes
the state at every position of a batch in a logarithmic number of array operations.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneflow.llm.texts import lengths_to_offsets

# Contraction suffixes that form one pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character classes. LAST_* is whitespace just before non-whitespace; *_QUOTE starts a contraction.
(
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LAST_SPACE,
    LAST_BLANK,
    SHORT_QUOTE,
    LONG_QUOTE,
    TEXT_END,
) = range(9)
# States. ONE_DUE and TWO_DUE track how many letters of a contraction remain.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_DUE, TWO_DUE = (
    range(8)
)

_RUN_STATES = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
    BLANK: IN_BLANKS,
}


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point, and whether that code point starts a pre-token."""
    if char_class == LETTER and state in (ONE_DUE, TWO_DUE):
        return (ONE_DUE if state == TWO_DUE else CLOSED), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_DUE if char_class == SHORT_QUOTE else TWO_DUE), True
    if char_class in _RUN_STATES:
        return _RUN_STATES[char_class], state not in (
            _RUN_STATES[char_class],
            AFTER_SPACE,
        )
    return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True


def split_into_chunks(text: str, chunk_size: int) -> list[str]:
    """Split text into chunks of about ``chunk_size`` code points without changing its pre-tokens.

    Chunks end where whitespace follows non-whitespace. No pre-token spans such a boundary, and
    matching on either side does not depend on the other.
    """
    boundaries = [0]
    while boundaries[-1] < len(text):
        positions = range(boundaries[-1] + chunk_size, len(text))
        safe_positions = (
            i
            for i in positions
            if text[i] in WHITE_SPACE and text[i - 1] not in WHITE_SPACE
        )
        boundaries.append(next(safe_positions, len(text)))
    return [text[start:end] for start, end in pairwise(boundaries)]


class Pretokenizer:
    """Vectorised pre-tokenizer with lookup tables for character classes and composed transitions."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = pa.array(
            list(code_points.tobytes().decode("utf-32-le", "replace"))
        )
        self._classes = np.full(len(code_points), OTHER, np.uint8)
        self._classes[np.array(pc.utf8_is_alpha(characters))] = LETTER
        self._classes[np.array(pc.utf8_is_numeric(characters))] = NUMBER
        self._classes[list(map(ord, WHITE_SPACE))] = BLANK

        states = range(TWO_DUE + 1)
        char_classes = range(TEXT_END + 1)
        # Index the transition functions: one per class first, then their closure under composition.
        transitions = [
            tuple(_next_state(state, c)[0] for state in states) for c in char_classes
        ]
        for transition in transitions:
            successors = {_compose(transition, transitions[c]) for c in char_classes}
            transitions.extend(sorted(successors.difference(transitions)))
        composed = [
            [transitions.index(_compose(f, g)) for g in transitions]
            for f in transitions
        ]
        self._composed = np.array(composed, np.uint8)
        self._opens = np.array(
            [[_next_state(f[CLOSED], c)[1] for c in char_classes] for f in transitions]
        )

    def split(self, texts: list[str]) -> pa.LargeListArray:
        """Return the UTF-8 pre-tokens of each text as slices of one shared buffer."""
        code_points = np.frombuffer(
            "\0".join(["", *texts, "", ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = self._classify(
            code_points, lengths_to_offsets([len(text) + 1 for text in [*texts, ""]])
        )
        is_start = _look_up(
            self._opens, self._scan(char_classes)[:-1], char_classes[1:]
        )[char_classes[1:] != TEXT_END]

        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        is_boundary = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        is_boundary[is_boundary.copy()] = np.append(is_start, True)
        byte_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        list_offsets = np.searchsorted(
            byte_offsets, lengths_to_offsets(list(map(len, encoded)))
        )
        return pa.LargeListArray.from_arrays(list_offsets, pretokens)

    def _classify(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Assign character classes, resolving lookahead. The input must end in two separators."""
        char_classes = self._classes[code_points]
        char_classes[text_ends] = TEXT_END
        last_blanks = np.flatnonzero(
            (char_classes[:-1] == BLANK) & (char_classes[1:] < BLANK)
        )
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        prefixes = transitions.copy()
        if len(transitions) > 1:
            prefixes[1::2] = self._scan(
                _look_up(self._composed, transitions[:-1:2], transitions[1::2])
            )
            prefixes[2::2] = _look_up(
                self._composed, prefixes[1:-1:2], transitions[2::2]
            )
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel()[rows * np.uint16(table.shape[1]) + columns]
