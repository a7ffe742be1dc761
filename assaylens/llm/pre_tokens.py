"""Pre-tokenization for byte-pair encoding (BPE). Merges apply only within a pre-token."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from assaylens.llm.arrays import lengths_to_offsets
from assaylens.llm.batches import as_objects
from assaylens.llm.words import Words

# GPT-2 pre-tokenization pattern: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The contractions in SPLIT_PATTERN, without the apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _WHITE = range(4)


def pre_tokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Words:
    """Split each text into the matches of ``pattern``. Texts must not be null.

    The default pattern uses a vectorized path that derives boundaries from adjacent character classes for the whole
    batch, which avoids creating a Python object per match.
    """
    strings = as_objects(texts)
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)] for text in strings
        ]
        return Words.of_lists(pa.array(matches, pa.list_(pa.string())))

    joined = "".join(strings)
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    bounds = _find_token_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    utf8 = joined.encode()
    # In UTF-8, 10xxxxxx is a continuation byte. Every other byte starts a character.
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(utf8, np.uint8) >> 6 != 0b10, True)
    )
    tokens = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(byte_offsets[bounds]), pa.py_buffer(utf8)
    )
    return Words.of_lists(
        pa.LargeListArray.from_arrays(np.searchsorted(bounds, text_offsets), tokens)
    )


def _find_token_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the ``SPLIT_PATTERN`` match boundaries, in code points, for texts concatenated at ``text_offsets``."""
    classes = _code_point_classes()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split the last character off each non-trailing whitespace run. If it is a space, attach it to the next token.
    last_space = np.flatnonzero(
        (classes == _WHITE) & is_token_boundary[1:] & ~is_text_boundary[1:]
    )
    is_token_boundary[last_space], is_token_boundary[last_space + 1] = (
        True,
        code_points[last_space] != ord(" "),
    )

    apostrophes = np.flatnonzero(is_token_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_token_boundary[starts + 1], is_token_boundary[starts + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_token_boundary)


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using the regex engine's definitions."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes
