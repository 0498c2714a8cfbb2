r"""Pre-tokenize bytes into pieces for byte-level BPE. Merges never cross a piece boundary.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on a few neighboring characters, so a stream can be split one buffer at a time.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# This much context on each side of a character is always enough to determine whether it starts a piece.
CONTEXT_BYTES = 24

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from Unicode code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    # Libraries use different Unicode versions. For recent characters, defer to tokenizers, which defines the format.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.flatnonzero(classes).tolist():
        if (
            unicodedata.category(chr(code_point)) == "Cn"
            and len(pre_tokenize(f"!{chr(code_point)}")) == 1
        ):
            classes[code_point] = _OTHER
    return classes


def find_piece_starts(
    data: np.ndarray, text_starts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts over ``data``, including its end position, given a mask of text starts."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    char_offsets = np.flatnonzero((padded[: len(data) + 1] & 0xC0) != 0x80)
    lead_bytes = padded[char_offsets]
    is_text_start = text_starts[char_offsets]
    char_class = classes[lead_bytes]
    multibyte_idx = np.flatnonzero(lead_bytes > 0x7F)
    char_class[multibyte_idx] = classes.take(
        _decode_code_points(padded, char_offsets[multibyte_idx]), mode="clip"
    )

    # Each run of one character class is a piece, but a space attaches to the text that follows it and is split
    # from any preceding whitespace.
    is_space = char_class == _SPACE
    is_piece_start = is_text_start.copy()
    is_piece_start[1:] |= (char_class[1:] != char_class[:-1]) & (
        lead_bytes[:-1] != ord(" ")
    )
    is_piece_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
    piece_starts = text_starts.copy()
    piece_starts[char_offsets] = is_piece_start

    apostrophes = np.flatnonzero(piece_starts[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == letter) & ~text_starts[matches + offset]
            ]
        piece_starts[matches + 1], piece_starts[matches + 1 + len(suffix)] = False, True
    return piece_starts


def _decode_code_points(data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 characters that start at the given byte offsets."""
    lead_bytes = data[char_offsets].astype(np.int32)
    n_continuation_bytes = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> n_continuation_bytes)
    for i in (1, 2, 3):
        code_points = (code_points << 6) | (data[char_offsets + i] & 0x3F)
    return code_points >> 6 * (3 - n_continuation_bytes)
