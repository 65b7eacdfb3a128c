"""Text encoders for search: hashed term frequencies (default) or a pretrained sentence model."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from meeplemill.functions.batches import flatten_lists, to_vectors, normalize_rows
from meeplemill.functions.vectors import VECTOR_TYPE

SLOTS = 384

_TERM = re.compile(r"[^\W_]+")
_ENCODE_BATCH_SIZE = 2048

# Maps a batch of non-null texts to a matrix with one row per text.
Encode = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    """A text encoder. ``load`` runs once per task; ``name`` is recorded with the index."""

    name: str
    load: Callable[[], Encode]

    def embed(self, column: str) -> Column:
        """Embed a text column as L2-normalized sparse vectors, empty for texts with no content."""
        load = self.load

        @arrow_udf(VECTOR_TYPE)
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load()
            for texts in batches:
                starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
                matrices = (
                    encode(texts.slice(start, _ENCODE_BATCH_SIZE)) for start in starts
                )
                yield pa.concat_arrays(
                    [to_vectors(normalize_rows(matrix)) for matrix in matrices]
                )

        return embed(column)


def count_hashed_terms(texts: pa.Array) -> np.ndarray:
    """Count each text's terms per hash bucket (the term's ``portable_hash`` mod 384).

    Arrow splits the texts and dictionary-encodes the batch, so each distinct word is hashed once.
    This is several times faster than hashing every occurrence in SQL and re-aggregating.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded_words = pc.dictionary_encode(words.flatten())
    buckets_by_word = pa.array(
        map(_slots, encoded_words.dictionary.to_pylist()), pa.list_(pa.int64())
    )
    terms_per_word, buckets = flatten_lists(buckets_by_word.take(encoded_words.indices))
    text_indices = np.repeat(
        np.repeat(np.arange(len(texts)), words.value_lengths()), terms_per_word
    )
    return np.bincount(
        text_indices * SLOTS + buckets, minlength=len(texts) * SLOTS
    ).reshape(-1, SLOTS)


# Captures lexical rather than semantic similarity, and needs no model.
HASHED_TERMS = Encoder("hashed-terms-384", lambda: count_hashed_terms)


def sentence_encoder(model_dir: str, window: int = 256) -> Encoder:
    """Build a semantic search encoder that mean-pools a pretrained sentence model's token states.

    Every executor needs onnxruntime, tokenizers and a local ``model_dir`` containing ``model.onnx``
    and ``tokenizer.json``; ``spark.archives`` can distribute the directory. Texts longer than the
    model's context window are split into multiple windows rather than truncated.
    """
    return Encoder(
        f"sentence-model:{model_dir}", partial(_load_sentence_model, model_dir, window)
    )


def _load_sentence_model(model_dir: str, window: int) -> Encode:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_text_tokens = window - tokenizer.num_special_tokens_to_add(False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

    def sum_hidden_states(token_ids: list[int]) -> np.ndarray:
        ids = np.array([token_ids], np.int64)
        inputs = {
            "input_ids": ids,
            "attention_mask": ids * 0 + 1,
            "token_type_ids": ids * 0,
        }
        hidden_states = model.run(
            None, {node.name: inputs[node.name] for node in model.get_inputs()}
        )[0]
        return hidden_states[0].sum(axis=0)

    def encode_text(text: str) -> np.ndarray:
        tokens = tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(max_text_tokens)
        encoding = tokenizer.post_process(tokens)
        return sum(
            sum_hidden_states(chunk.ids) for chunk in (encoding, *encoding.overflowing)
        )

    return lambda texts: np.array([encode_text(text) for text in texts.to_pylist()])


def _slots(word: str) -> list[int]:
    digests = (
        md5(term.encode(), usedforsecurity=False)
        for term in _TERM.findall(word.lower())
    )
    return [int(digest.hexdigest()[:15], 16) % SLOTS for digest in digests]
