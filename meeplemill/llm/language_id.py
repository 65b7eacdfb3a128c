"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded
sample: in each epoch several tasks run FTRL from the same state, and Spark averages their updates.
Feature hashing keeps the model size independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from meeplemill.functions.batches import to_lists, to_matrix
from meeplemill.llm.arrays import run_starts
from meeplemill.llm.corpus import text_or_empty
from meeplemill.llm.ftrl import Ftrl, SparseRows, fit_temperature, log_softmax
from meeplemill.llm.texts import pad_with_spaces, make_text_udf, text_slices
from meeplemill.operators.joins import hash_block_id
from meeplemill.operators.top_k import top_per_group
from meeplemill.workspace import materialize

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 128 << 10
_CALIBRATION_FOLDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: languages, per-feature IDF, per-language weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return a row of calibrated logits for each text."""
        return tf_idf(texts, self.idf).times(self.weights) / self.temperature

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` and its ``probability`` for each text."""
        class_ids = np.full(len(texts), len(self.languages))
        probability = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            log_probs = log_softmax(self.logits(texts))[has_letters]
            class_ids[has_letters] = log_probs.argmax(axis=1)
            probability[has_letters] = np.exp(log_probs.max(axis=1))
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, probability], ["language", "probability"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``lang_score``, using the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. All rows are kept, even duplicates.
    """
    predict_udf = make_text_udf(
        model.predict, "language string, probability double", _SLICE_BYTES
    )
    prediction = predict_udf(text_or_empty())
    return docs.withColumns(
        {"lang_pred": prediction.language, "lang_score": prediction.probability}
    )


def train_language_model(
    docs: DataFrame,
    optimizer: Ftrl | None = None,
    *,
    texts_per_language: int = 4000,
    max_languages: int = 200,
    epochs: int = 3,
    trainers: int = 8,
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and a non-null, non-empty ``text``.

    The weights are fitted on at most ``texts_per_language`` distinct, untruncated texts from each
    of the ``max_languages`` most frequent languages, with one eighth held out for temperature
    calibration. The optimizer state sent to the tasks takes 2 MiB per language.
    """
    optimizer = optimizer or Ftrl()
    labelled = docs.select(text_or_empty().alias("text"), col("lang").cast("string"))
    labelled = labelled.filter("lang IS NOT NULL AND text != ''")
    ranked_languages = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    language_counts = dict(sorted(ranked_languages.take(max_languages)))
    idf = _inverse_document_frequencies(labelled)
    state = np.zeros((2, len(language_counts), _FEATURES), np.float32)
    if not language_counts:
        return LanguageModel([], idf, optimizer.weights(state))

    sample = _sample_per_language(labelled, language_counts, texts_per_language)
    sample = materialize(sample.withColumn("trainer", hash_block_id(trainers, "draw")))
    is_holdout = col("rank") % _CALIBRATION_FOLDS == 0
    for epoch in range(epochs):
        state += _mean_state_delta(
            sample.filter(~is_holdout), trainers, epoch, optimizer, state, idf
        )
    model = LanguageModel(list(language_counts), idf, optimizer.weights(state))

    logits_udf = make_text_udf(
        lambda texts: to_lists(model.logits(texts)), "array<double>", _SLICE_BYTES
    )
    holdout = (
        sample.filter(is_holdout)
        .select(logits_udf("text").alias("logits"), "class")
        .toArrow()
    )
    calibration_data = to_matrix(holdout["logits"], len(language_counts)), np.asarray(
        holdout["class"]
    )
    return replace(model, temperature=fit_temperature(*calibration_data))


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each lowercased text."""
    padded = pad_with_spaces(pc.utf8_lower(texts))
    sizes = np.asarray(pc.utf8_length(padded))
    code_points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    rows = np.repeat(np.arange(len(texts), dtype=key_type) << _FEATURE_BITS, sizes)
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        within_one_text = rows[offset:] == rows[: len(hashes)]
        keys.append((rows[offset:] | hashes >> (32 - _FEATURE_BITS))[within_one_text])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    distinct = keys[starts].astype(np.int64)
    counts = np.diff(starts, append=len(keys))
    return SparseRows(
        len(texts), distinct >> _FEATURE_BITS, distinct & (_FEATURES - 1), counts
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return an L2-normalized TF-IDF vector for each text, using sublinear term frequency."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values**2, counts.count))
    return counts._replace(values=values / norms[counts.rows])


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all rows. An extra feature holds the total document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                np.add.at(doc_freq, ngram_counts(batch["text"][rows]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    per_task = docs.select("text").mapInArrow(
        count_partition, "feature bigint, texts bigint"
    )
    totals = per_task.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freq = np.zeros(_FEATURES + 1)
    doc_freq[np.asarray(totals["feature"])] = totals["texts"]
    return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, language_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, with ``class`` and per-class ``rank``.

    A hash threshold downsamples each language to roughly that size before any shuffle.
    """
    class_id = array_position(lit(list(language_counts)), col("lang")).cast("int") - 1
    fractions = lit([limit / count for count in language_counts.values()])
    draw = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    candidates = labelled.select(class_id.alias("class"), draw.alias("draw"), "text")
    sampled = candidates.filter(col("draw") < get(fractions, col("class"))).distinct()
    return top_per_group(sampled, ["class"], ["draw", "text"], limit)


def _mean_state_delta(
    examples: DataFrame,
    trainers: int,
    epoch: int,
    optimizer: Ftrl,
    state: np.ndarray,
    idf: np.ndarray,
) -> np.ndarray:
    """Return one epoch's state delta, averaging each entry over the trainers that updated it."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                chunk = batch[rows]
                optimizer.learn(
                    local_state, tf_idf(chunk["text"], idf), np.asarray(chunk["class"])
                )
        delta = (local_state - state).ravel()
        yield pa.record_batch(
            {"entry": np.flatnonzero(delta), "change": delta[delta != 0]}
        )

    mean_deltas = (
        examples.repartitionById(trainers, "trainer")
        .sortWithinPartitions(xxhash64("draw", "class", lit(epoch)))
        .mapInArrow(train_partition, "entry bigint, change float")
        .groupBy("entry")
        .agg(avg("change").alias("change"))
        .toArrow()
    )
    delta = np.zeros_like(state)
    delta.flat[np.asarray(mean_deltas["entry"])] = np.asarray(mean_deltas["change"])
    return delta
