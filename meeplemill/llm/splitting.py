"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from meeplemill.functions.batches import sizes_to_offsets

# The split pattern used with the public 50k rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)


class Splitter:
    """Regex pre-tokenizer for batches of texts.

    With ``SPLIT_PATTERN``, piece boundaries depend on only a few adjacent characters, so splitting
    is vectorized over the UTF-8 bytes. Any other pattern falls back to per-text regex matching.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._kinds, self._masks = _character_kinds()

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matches as a list of byte strings. Texts must be non-null."""
        if self._pattern != SPLIT_PATTERN:
            return pa.array(
                map(self._matches, texts.to_pylist()), pa.list_(pa.binary())
            )
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        text_offsets = sizes_to_offsets(np.asarray(pc.binary_length(texts)))
        piece_offsets = self._piece_starts(
            np.frombuffer(content, np.uint8), text_offsets
        )
        buffers = [
            None,
            pa.py_buffer(piece_offsets.astype(np.int32)),
            pa.py_buffer(content),
        ]
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_offsets, text_offsets), pieces
        )

    def _matches(self, text: str) -> list[bytes]:
        matches = regex.finditer(self._pattern, text.translate(self._masks))
        return [text[match.start() : match.end()].encode() for match in matches]

    def _piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece, followed by the end offset of the last one."""
        kinds = self._byte_kinds(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        # Split off the last character of a whitespace run. A plain space joins the next piece.
        is_start = is_text_start.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        after_space = (
            np.flatnonzero((is_start & ~is_text_start)[1:] & (kinds == _SPACE)) + 1
        )
        is_start[after_space] = data[after_space - 1] != ord(" ")
        is_start[_character_starts(data, after_space - 1)] = True

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                positions = positions[~is_text_start[positions + offset]]
                positions = positions[data[positions + offset] == letter]
            is_start[positions + 1], is_start[positions + len(contraction)] = (
                False,
                True,
            )
        return np.flatnonzero(is_start)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte. Invalid UTF-8 bytes are treated as symbols."""
        needs_decoding = data > 0x7F
        # Include the byte after each non-ASCII run, so separate malformed sequences cannot combine
        # into a valid character.
        needs_decoding[1:] |= needs_decoding[:-1]
        code_points = _code_points(
            data[needs_decoding].tobytes().decode(errors="surrogateescape")
        )
        byte_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        byte_lengths[
            (code_points >= _SURROGATES.start) & (code_points < _SURROGATES.stop)
        ] = 1
        kinds = self._kinds[data]
        kinds[needs_decoding] = np.repeat(self._kinds[code_points], byte_lengths)
        return kinds


def _character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte position."""
    while (is_continuation := data[positions] >> 6 == 0b10).any():
        positions = positions - is_continuation
    return positions


def _character_kinds() -> tuple[np.ndarray, dict[int, str]]:
    """Return each code point's class and a table that masks newly assigned letters and digits.

    ``regex`` adopts new Unicode versions ahead of Arrow and tiktoken, which still treat those
    characters as symbols.
    """
    code_points = np.r_[
        : _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1
    ].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    kinds = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        kinds[_code_points("".join(regex.findall(pattern, characters)))] = kind
    alnum = np.flatnonzero((kinds == _LETTER) | (kinds == _NUMBER))
    strings = pa.array(map(chr, alnum.tolist()))
    unsupported = alnum[
        ~np.asarray(pc.or_(pc.utf8_is_alpha(strings), pc.utf8_is_numeric(strings)))
    ]
    kinds[unsupported] = _SYMBOL
    return kinds, dict.fromkeys(unsupported.tolist(), "\N{REPLACEMENT CHARACTER}")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
