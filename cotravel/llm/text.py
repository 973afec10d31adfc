"""Split a batch of texts into words, operating directly on the Arrow byte buffer.

Words are returned dictionary-encoded, so expensive operations run once per distinct word and the
results are mapped back to each occurrence by index.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cotravel.llm.arrays import sizes_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

# The byte-level BPE pre-tokenization regex and the English contractions it splits off.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``distinct[slots[i]]`` and spans bytes ``[starts[i], ends[i])`` of the batch.
    ``bounds`` holds the word offsets that delimit each text.
    """

    distinct: pa.Array
    slots: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets of ``texts``, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a 256-byte lookup table without upcasting bytes to indices."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), np.uint8).reshape(
        data.shape
    )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    classes = translate(data, _classify_code_points(range(256)))
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        table = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        table[distinct_code_points] = _classify_code_points(distinct_code_points)
        classes[non_ascii] = table[code_points][
            np.cumsum(~is_continuation(data[non_ascii])) - 1
        ]
    return classes


def plain_words(texts: pa.Array) -> Words:
    """Extract the alphanumeric words from each text."""
    data, offsets = to_utf8_buffers(texts)
    classes = byte_classes(data)
    return _words_from_mask(data, offsets, (classes == LETTER) | (classes == NUMBER))


def spaced_words(texts: pa.Array) -> Words:
    """Split each text on whitespace."""
    data, offsets = to_utf8_buffers(texts)
    return _words_from_mask(data, offsets, byte_classes(data) != SPACE)


def pre_tokens(texts: pa.Array) -> Words:
    """Return the matches of ``PRE_TOKEN_PATTERN``, many times faster than running the regex."""
    data, offsets = to_utf8_buffers(texts)
    classes = byte_classes(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. A space prefixes
    # the next pre-token; any other whitespace character becomes its own pre-token.
    is_whitespace_end = (classes[:-1] == SPACE) & is_boundary[1:-1]
    is_whitespace_end[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_prefix_space = is_whitespace_end & (data[:-1] == ord(" "))
    is_boundary[:-2] |= is_prefix_space
    is_boundary[1:-1] &= ~is_prefix_space
    standalone_starts = np.flatnonzero(is_whitespace_end & ~is_prefix_space)
    while (is_mid_character := is_continuation(data[standalone_starts])).any():
        standalone_starts -= is_mid_character
    is_boundary[standalone_starts] = is_boundary[offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for i, byte in enumerate(contraction):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    splits = np.flatnonzero(is_boundary)
    return Words(
        *_dictionary_encode(data, splits),
        np.searchsorted(splits, offsets),
        splits[:-1],
        splits[1:],
    )


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine.

    An engine with a different Unicode version would produce different word boundaries.
    """
    characters = "".join(map(chr, code_points))
    classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matcher = Split(Regex(pattern), "removed", invert=True)
        for _, (start, stop) in matcher.pre_tokenize_str(characters):
            classes[start:stop] = char_class
    return classes


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    dictionary, indices = _dictionary_encode(
        data[word_mask], sizes_to_offsets(ends - starts)
    )
    return Words(dictionary, indices, np.searchsorted(starts, offsets), starts, ends)


def _dictionary_encode(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    offsets_buf = pa.py_buffer(offsets.astype(np.int32))
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buf, pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
