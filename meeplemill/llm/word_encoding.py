"""Encode batches of texts with a word-level ``tokenizers`` file, once per distinct word."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meeplemill.llm.arrays import release_memory

_WORDS_PER_SLICE = 1 << 17
_WORDS_AT_ONCE = 1 << 12
_PUNCTUATION = ".,;:!?"


def word_encoder(
    tokenizer_path: str,
) -> Callable[[Sequence[pa.Array]], Iterator[pa.ListArray]]:
    """Create a ``packing.Encoder`` from a tokenizer file. No special tokens are added.

    The tokenizer must lowercase its input, split on and discard whitespace, and split between
    letters and punctuation. This makes a word's token ids independent of its context.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_words(words: pa.Array) -> pa.ListArray:
        normalized = map(_normalize_words, _slice_words(words, _WORDS_PER_SLICE))
        return pa.concat_arrays(
            list(_encode_by_word(normalized, partial(_encode_word_ids, definition)))
        )

    return partial(_encode_by_word, encode_distinct=encode_words)


def _encode_by_word(
    slices: Iterable[pa.Array], encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    release_memory()
    word_offsets, word_indices, distinct_words = _dictionary_encode_words(slices)
    release_memory()
    encoded = encode_distinct(distinct_words)
    release_memory()
    for offsets, indices in zip(word_offsets, word_indices):
        token_ids = encoded.take(indices)
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )


def _dictionary_encode_words(
    slices: Iterable[pa.Array],
) -> tuple[Sequence, Sequence, pa.Array]:
    """Return each slice's per-text word offsets and word indices, plus the shared dictionary."""
    word_lists = map(pc.ascii_split_whitespace, slices)
    word_offsets, words = zip(
        *((arr.offsets, arr.values.dictionary_encode()) for arr in word_lists)
    )
    release_memory()
    unified = pa.chunked_array(words).unify_dictionaries().chunks
    return word_offsets, [arr.indices for arr in unified], unified[0].dictionary


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off trailing punctuation to reduce cardinality."""
    is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION))
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), f"[{_PUNCTUATION}]+$", r" \0"
    )
    return pc.if_else(is_alpha, normalized, words)


def _encode_word_ids(definition: str, words: pa.Array) -> pa.ListArray:
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model

    def encode(word: str) -> list[int]:
        # Fast path: normalization and pre-tokenization dominate the runtime, and are no-ops for
        # lowercase ASCII words.
        if word.isascii() and word.isalpha() and word.islower():
            return [token.id for token in model.tokenize(word)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    batches = _slice_words(words, _WORDS_AT_ONCE)
    dtype = pa.list_(pa.int32())
    return pa.concat_arrays(
        [pa.array(map(encode, batch.to_pylist()), dtype) for batch in batches]
    )


def _slice_words(words: pa.Array, size: int) -> Iterator[pa.Array]:
    return (words.slice(start, size) for start in range(0, len(words), size))
