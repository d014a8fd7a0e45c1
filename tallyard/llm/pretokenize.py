r"""Vectorized, regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines a state
transition function. Function composition is associative, so a prefix scan computes the state at every position in
a logarithmic number of array operations. The state and class together determine whether a piece starts there.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. LAST_SPACE and LAST_BLANK end a whitespace run that is followed by non-whitespace;
# the two QUOTE classes are apostrophes that start a one- or two-letter contraction.
_CLASSES = (
    _OTHER,
    _LETTER,
    _DIGIT,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _SHORT_QUOTE,
    _LONG_QUOTE,
) = range(8)
# States: between pieces, in one of four run types, after a leading space, or with 1 or 2 contraction letters left.
_STATES = (
    _BETWEEN,
    _SYMBOLS,
    _WORD,
    _NUMBER,
    _BLANKS,
    _AFTER_SPACE,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = range(8)
# Offset added to the class of a text's first code point to reset the state left by the previous text.
_START_OF_TEXT = len(_CLASSES)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of this class, and whether the code point starts a piece."""
    if char_class >= _START_OF_TEXT:
        return _transition(_BETWEEN, char_class - _START_OF_TEXT)
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _BETWEEN), True
    if char_class in (_SHORT_QUOTE, _LONG_QUOTE) and state not in (
        _SYMBOLS,
        _AFTER_SPACE,
    ):
        return (_ONE_TO_GO if char_class == _SHORT_QUOTE else _TWO_TO_GO), True
    run_state = {_LETTER: _WORD, _DIGIT: _NUMBER, _BLANK: _BLANKS}.get(
        char_class, _SYMBOLS
    )
    return run_state, state not in (run_state, _AFTER_SPACE)


class PieceFinder:
    """Table-driven finite automaton. Transition functions have integer ids, so composing two is a single lookup."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in range(2 * _START_OF_TEXT)
            ]
        )
        generators = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        functions = list(dict.fromkeys(generators))
        for first in functions:
            functions += sorted(
                {
                    _compose_transitions(first, second) for second in generators
                }.difference(functions)
            )
        table = np.array(sorted(functions), "u1")

        def get_function_ids(targets: np.ndarray) -> np.ndarray:
            """Look up function ids. Packing the eight target states as a big-endian integer preserves row order."""
            return np.searchsorted(
                table.view(">u8")[:, 0],
                targets.astype("u1", order="C").view(">u8")[..., 0],
            )

        self._composed = get_function_ids(table[:, table]).T.astype("u2", order="C")
        self._function_of_class = get_function_ids(transitions[:, :, 0]).astype("u2")
        self._state_after = table[:, _BETWEEN]
        self._starts_piece = transitions[:, :, 1].astype(bool)
        self._class_of = _build_class_table()

    def piece_starts(self, utf8: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of every piece of the texts concatenated in ``utf8``."""
        if not len(utf8):
            return np.zeros(0, np.int64)
        code_points = np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 2, bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

        classes = self._classes(code_points, is_text_boundary)
        states = self._state_after[self._scan(self._function_of_class[classes])]
        return byte_offsets[self._starts_piece[classes, np.roll(states, 1)]]

    def _classes(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._class_of[code_points]
        is_whitespace = classes == _BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_boundary[1 : len(code_points)]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = _SHORT_QUOTE if len(suffix) == 1 else _LONG_QUOTE
        classes[is_text_boundary[: len(code_points)]] += _START_OF_TEXT
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the remaining positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._composed[functions[:-1:2], functions[1::2]])
        prefixes[2::2] = self._composed[prefixes[1:-1:2], functions[2::2]]
        return prefixes


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _build_class_table() -> np.ndarray:
    """Map every code point to its character class, using Arrow's Unicode tables as they are newer than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    ends = np.cumsum(
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"), dtype=np.int32
    )
    encoded = code_points.tobytes().decode("utf-32-le").encode()
    chars = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(np.insert(ends, 0, 0)), pa.py_buffer(encoded)
    )
    classes = np.full(len(code_points), _OTHER, "u1")
    classes[pc.utf8_is_alpha(chars).to_numpy(zero_copy_only=False)] = _LETTER
    classes[pc.utf8_is_numeric(chars).to_numpy(zero_copy_only=False)] = _DIGIT
    classes[_WHITE_SPACE] = _BLANK
    return classes
