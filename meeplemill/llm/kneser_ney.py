"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), for perplexity scoring.

Every n-gram in the corpus is counted, with one shuffle per order, from highest to lowest. Each
distinct n-gram increments the continuation count of its suffix, and a repeated n-gram also adds its
count to the follower statistics of its prefix. Records are pre-aggregated before each shuffle and
sharded by a hash of the whole n-gram, so frequent words or contexts cause no skew. Tasks write
their shards as ``HashArrays``, which scoring tasks memory-map; no process loads the whole model.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplemill.functions.batches import sizes_to_offsets, concat_ranges
from meeplemill.llm.arrays import (
    cache_sized_slices,
    hash_rows_chunked,
    downcast_unsigned,
)
from meeplemill.llm.corpus import text_or_empty
from meeplemill.llm.hash_arrays import HashArrays
from meeplemill.llm.tallies import (
    BLOCKS_SCHEMA,
    Tally,
    estimate_word_count,
    map_shards,
    shard_count,
    sum_across_shards,
    aggregate_to_blocks,
)
from meeplemill.llm.texts import make_text_udf, text_slices, word_hashes
from meeplemill.session import task_count
from meeplemill.sources import files
from meeplemill.workspace import resolve_output_folder

_END_HASH = 0
# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Used when the counts of counts are too sparse to give valid discounts.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# After its own count, an entry below the highest order stores how many words follow it once, twice
# and three or more times (N1, N2, N3+), and the total count of the N3+ followers.
_FOLLOWER_FIELDS = 4
# Texts are tokenized in chunks that fit in the per-core CPU cache.
_CACHED_TEXT_BYTES = 128 << 10
_SCORES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a stored model: the location of its tables and its global statistics."""

    folder: str
    order: int
    word_shards: int = 0
    ngram_shards: int = 0
    train_tokens: int = 0
    distinct_tokens: int = 0
    discounts: Sequence[Sequence[float]] = ()
    root_followers: Sequence[int] = (0,) * _FOLLOWER_FIELDS

    @cached_property
    def vocabulary(self) -> HashArrays:
        """The lookup table of token ids and counts."""
        return HashArrays(f"{self.folder}/words", self.word_shards, 2, check_bits=64)

    @cached_property
    def ngrams(self) -> dict[int, HashArrays]:
        """The lookup table for each order, keyed by the hash of an n-gram's token ids."""
        fields = dict.fromkeys(range(1, self.order), 1 + _FOLLOWER_FIELDS) | {
            self.order: 1
        }
        return {
            n: HashArrays(f"{self.folder}/{n}", self.ngram_shards, fields[n])
            for n in fields
        }

    def ids_and_counts(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a row of ids and a row of training counts, with zeros for unknown tokens."""
        return self.vocabulary.lookup(hash_rows_chunked([token_hashes]))

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the token counts and scores described in ``score_documents`` for each text."""
        sizes, hashes = _tokens(texts)
        (ids, counts), word_idx = self.vocabulary.entries(hash_rows_chunked([hashes]))
        add_one = (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        smoothed = self._probabilities(ids, word_idx, sizes)
        per_token = (
            (counts > 0).take(word_idx),
            np.log10(add_one).take(word_idx),
            np.log10(smoothed),
        )
        totals = (
            np.add.reduceat(values, sizes_to_offsets(sizes)[:-1])
            for values in per_token
        )
        return pa.StructArray.from_arrays([sizes, *totals], list(_SCORES))

    def _probabilities(
        self, ids: np.ndarray, word_idx: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities, interpolating from the lowest order to the highest.

        The base distribution is uniform over the vocabulary plus the unknown token. The tokens are
        ``ids[word_idx]``. Weights are computed per table entry, not per token.
        """
        padded, positions = _pad_with_start_tokens(
            downcast_unsigned(ids).take(word_idx), sizes, self.order
        )
        probability = np.full(len(word_idx), 1 / (self.distinct_tokens + 1))
        followers = np.array(self.root_followers)[:, None]
        context_idx = np.zeros_like(padded)
        for n, (d1, d2, d3_plus) in enumerate(self.discounts, 1):
            if n == 1:
                unigrams = hash_rows_chunked([np.append(ids, _START_ID)])
                entries, unigram_idx = self.ngrams[n].entries(unigrams)
                entry_idx = np.full(len(padded), unigram_idx[-1])
                entry_idx[positions] = unigram_idx.take(word_idx)
            else:
                ngrams = hash_rows_chunked(
                    [np.roll(padded, lag) for lag in reversed(range(n))]
                )
                entries, entry_idx = self.ngrams[n].entries(ngrams)
            n1, n2, n3_plus, n3_plus_total = followers
            count = entries[0]
            total = n1 + 2 * n2 + n3_plus_total
            discounted = count - np.array([0, d1, d2, d3_plus])[np.minimum(count, 3)]
            backoff_mass = d1 * n1 + d2 * n2 + d3_plus * n3_plus
            for chunk in cache_sized_slices(len(positions)):
                entry = entry_idx.take(positions[chunk])
                context = context_idx.take(positions[chunk] - 1)
                numerator = (
                    discounted.take(entry)
                    + backoff_mass.take(context) * probability[chunk]
                )
                context_total = total.take(context)
                np.divide(
                    numerator,
                    context_total,
                    out=probability[chunk],
                    where=context_total > 0,
                )
            followers, context_idx = entries[1:], entry_idx
        return probability


def train_kneser_ney(
    docs: DataFrame, order: int = 3, model_dir: str | None = None
) -> KneserNeyModel:
    """Train on every row's full ``text`` and save the model to a folder all executors can access.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text is just the end token, duplicate rows count each time, and other columns are
    ignored. Empty input produces a model in which every token is out of vocabulary.
    """
    spark = docs.sparkSession
    model_dir = files.qualified(spark, resolve_output_folder(spark, model_dir))
    texts = docs.select(text_or_empty().alias("text"))
    model = _count_words(
        texts, KneserNeyModel(f"{model_dir}/{uuid.uuid4().hex}", order)
    )
    if model.train_tokens:
        model = replace(model, ngram_shards=shard_count(spark, model.train_tokens))
        model = replace(model, root_followers=_count_ngrams(texts, model))
        model = replace(model, discounts=_estimate_discounts(spark, model))
    files.write_json(spark, f"{model_dir}/model.json", asdict(model))
    return model


def load_kneser_ney(spark: SparkSession, model_dir: str) -> KneserNeyModel:
    """Load the model most recently saved to ``model_dir``."""
    return KneserNeyModel(**files.read_json(spark, f"{model_dir}/model.json"))


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each row's full ``text``, adding or replacing the columns below. No rows are dropped.

    ``n_tokens`` includes the end token, so it is 1 for a null or empty text; ``n_known`` counts the
    tokens seen in training. ``score`` is the text's log10 probability, and ``perplexity`` is
    derived from it. ``base_score`` is the log10 probability under an add-one unigram baseline.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _SCORES.items())
    scores = make_text_udf(model.score, schema)(text_or_empty())
    perplexity = F.pow(10.0, -scores.score / scores.n_tokens)
    return docs.withColumns(
        {name: scores[name] for name in _SCORES} | {"perplexity": perplexity}
    )


def modified_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        c - (c + 1) * scale * counts_of_counts[c] / counts_of_counts[c - 1]
        for c in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    def tokenize_slice(rows: slice) -> tuple[np.ndarray, np.ndarray]:
        sizes, hashes = word_hashes(texts[rows])
        return sizes + 1, np.insert(hashes, np.cumsum(sizes), _END_HASH)

    sizes, hashes = zip(*map(tokenize_slice, text_slices(texts, _CACHED_TEXT_BYTES)))
    return np.concatenate(sizes), np.concatenate(hashes)


def _token_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _tokens(b["text"][rows]) for b in batches for rows in text_slices(b["text"])
    )


def _pad_with_start_tokens(
    ids: np.ndarray, sizes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with ``order - 1`` start tokens before each text, and their new positions."""
    ids = downcast_unsigned(ids)
    positions = concat_ranges(np.cumsum(sizes + (order - 1)) - sizes, sizes)
    padded = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(texts: DataFrame, model: KneserNeyModel) -> KneserNeyModel:
    """Build and write the vocabulary. Frequent words get small ids to shrink later shuffles."""
    # A task emits each word once per slice, and most words in a slice are duplicates.
    num_shards = shard_count(texts.sparkSession, estimate_word_count(texts) // 4)
    vocab_model = replace(model, word_shards=num_shards)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            aggregate_to_blocks([hashes], None, num_shards)
            for _, hashes in _token_slices(batches)
        )

    def write_shard(shard: int, records: list[np.ndarray]) -> pa.RecordBatch:
        hashes, _, (counts,) = Tally.of(records[:1], records[1:])
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        ids = downcast_unsigned(_FIRST_WORD_ID + ranks * num_shards + shard)
        vocab_model.vocabulary.write(shard, hashes, [ids, counts])
        return pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    blocks = texts.mapInArrow(count_partition, BLOCKS_SCHEMA)
    per_shard = map_shards(
        blocks, num_shards, 2, write_shard, "tokens bigint, words bigint"
    )
    num_tokens, vocab_size = sum_across_shards(per_shard)
    return (
        replace(vocab_model, train_tokens=num_tokens, distinct_tokens=vocab_size)
        if num_tokens
        else model
    )


def _count_ngrams(texts: DataFrame, model: KneserNeyModel) -> list[int]:
    """Write the table for every order, and return the follower statistics of the empty context.

    Most n-grams are singletons and emit no record for their prefix. A context's incoming and
    outgoing counts are equal, so the n-grams ending in it supply its total, from which its number
    of singleton followers (N1) is derived.
    """
    num_shards = model.ngram_shards
    follower_columns = ["once", "twice", "often", "often_total"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sizes, hashes in _token_slices(batches):
            ids, _ = model.ids_and_counts(hashes)
            padded, positions = _pad_with_start_tokens(ids, sizes, model.order)
            words = [padded[positions - lag] for lag in reversed(range(model.order))]
            yield aggregate_to_blocks(words, None, num_shards)

    def write_shard(n: int, shard: int, records: list[np.ndarray]) -> pa.RecordBatch:
        hashes, words, counts = Tally.of(records[:n], records[n:])
        ngram_counts = counts[0]
        if n < model.order:
            total, n2, n3_plus, n3_plus_total = (
                field.astype(np.int64) for field in counts[1:]
            )
            # Only a hash collision between n-grams could make this negative.
            n1 = np.maximum(total - 2 * n2 - n3_plus_total, 0)
            counts[1] = downcast_unsigned(n1)
            incoming, is_start = downcast_unsigned(n1 + n2 + n3_plus), np.zeros(
                len(ngram_counts), bool
            )
        elif n > 1:
            (end_id,), _ = model.ids_and_counts(np.array([_END_HASH]))
            incoming, is_start = (
                ngram_counts * (words[-1] != end_id),
                words[-2] == _START_ID,
            )
        model.ngrams[n].write(shard, hashes, counts)
        if n == 1:
            followers = [ngram_counts == 1, *_repeated_followers(ngram_counts)]
            return pa.record_batch(
                [[int(field.sum())] for field in followers], follower_columns
            )
        zeros = np.zeros(len(ngram_counts), np.uint8)
        suffixes = [*words[1:], ngram_counts > 0, incoming, *_repeated_followers(zeros)]
        # The start context has no incoming n-grams, so those that start a text supply its total.
        emit_idx = np.flatnonzero((ngram_counts > 1) | is_start)
        prefixes = [
            field[emit_idx] for field in (*words[:-1], zeros, ngram_counts * is_start)
        ]
        prefixes += _repeated_followers(ngram_counts[emit_idx])
        lower_order = [np.concatenate(pair) for pair in zip(suffixes, prefixes)]
        return aggregate_to_blocks(
            lower_order[: n - 1], lower_order[n - 1 :], num_shards
        )

    df = texts.mapInArrow(count_partition, BLOCKS_SCHEMA)
    for n in range(model.order, 0, -1):
        schema = (
            BLOCKS_SCHEMA
            if n > 1
            else ", ".join(f"{name} bigint" for name in follower_columns)
        )
        df = map_shards(
            df, num_shards, n + model.ngrams[n].fields, partial(write_shard, n), schema
        )
    return sum_across_shards(df)


def _repeated_followers(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to the N2, N3+ and N3+ total fields of its prefix."""
    return [counts == 2, counts > 2, counts * (counts > 2)]


def _estimate_discounts(
    spark: SparkSession, model: KneserNeyModel
) -> list[list[float]]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n, table in model.ngrams.items():
                shard = table.read(shard_id)
                histogram = np.bincount(
                    np.minimum(shard.palette[0], 5)[shard.codes], minlength=5
                )
                yield pa.record_batch(
                    {"n": [n]} | {f"n{c}": [histogram[c]] for c in range(1, 5)}
                )

    shard_ids = spark.range(0, model.ngram_shards, 1, task_count(spark))
    per_shard = shard_ids.mapInArrow(
        count_partition, "n bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"
    )
    totals = per_shard.groupBy("n").sum("n1", "n2", "n3", "n4").collect()
    return [modified_discounts(row[1:]) for row in sorted(totals)]
