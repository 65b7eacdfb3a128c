"""Queries that run each operator on its full input table with production settings.

The data directory holds ``documents``, ``labels`` and ``embeddings`` as Parquet. Large outputs,
such as token ids and cleaned texts, are reported as digests so that runs are cheap to compare.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    forall,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meeplemill.functions.batches import flatten_lists
from meeplemill.llm.block_naming import exact_duplicates
from meeplemill.llm.byte_bpe import ByteBpe, encode_documents
from meeplemill.llm.corpus import document_fold, read_documents
from meeplemill.llm.jaccard_join import near_duplicates
from meeplemill.llm.kneser_ney import score_documents, train_kneser_ney
from meeplemill.llm.language_id import identify_languages, train_language_model
from meeplemill.llm.line_dedup import deduplicate_lines
from meeplemill.llm.packing import pack_documents
from meeplemill.llm.pii import find_personal_data, train_pii_model
from meeplemill.llm.pii_candidates import KINDS
from meeplemill.llm.pii_examples import generate_synthetic_examples
from meeplemill.llm.top_k_search import top_inner_products
from meeplemill.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from meeplemill.llm.word_encoding import word_encoder
from meeplemill.sources.exports import read_export

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Number of folds. The first is held out of classifier training and reserved for evaluation.
CLASSIFIER_FOLDS = 5


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven document folds."""
    docs = read_documents(spark, data_dir)
    held_out = document_fold(7) == 2
    model = train_kneser_ney(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return its token count and digests of its ids and bytes."""
    tokenizer = ByteBpe.from_rank_file(_vocabulary_path(tokenizer_dir, BYTE_VOCABULARY))

    # Use a single UDF: Spark would rerun the encoder for each extra Python UDF that reads the ids.
    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def round_trip(ids: pa.Array) -> pa.Array:
        sizes, flat_ids = flatten_lists(ids)
        encoded = np.split(flat_ids.astype("<u4"), np.cumsum(sizes)[:-1])
        decoded = (text.as_buffer() for text in tokenizer.decode(ids))
        digests = (
            [hashlib.sha256(buf).hexdigest() for buf in buffers]
            for buffers in (encoded, decoded)
        )
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays(
            [sizes.astype(np.int64), *digests], field_names
        )

    with_ids = encode_documents(read_documents(spark, data_dir), tokenizer)
    return with_ids.select("doc_id", round_trip("ids").alias("trip")).select(
        "doc_id", "trip.*"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training folds' labels."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, toxicity_lexicon(docs, data_dir)).select(
        "doc_id",
        (document_fold(CLASSIFIER_FOLDS) == 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a lexicon from ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_export(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(document_fold(CLASSIFIER_FOLDS) != 0))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th id.

    Embeddings are quantized to steps of 1/256.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    embeddings = read_export(spark, data_dir, "embeddings").filter(is_finite)
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, skip_own_id=True
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = document_fold(CLASSIFIER_FOLDS) == 0
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return exact_duplicates(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its ids' CRC-32."""
    pieces = training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pieces.drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 4,096 word-vocabulary tokens and add checksums."""
    encode = word_encoder(_vocabulary_path(tokenizer_dir, WORD_VOCABULARY))
    pieces = pack_documents(docs, encode, END_OF_DOCUMENT_ID)
    source_cols = pieces.columns[:3]
    remaining_cols = pieces.columns[3:]
    return pieces.select(*source_cols, crc32("ids").alias("ids_crc32"), *remaining_cols)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    model = train_pii_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_certain_spans(kind: str) -> Column:
        kind_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return size(kind_spans).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, data_dir), model).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate lines and a digest of its cleaned text."""
    deduplicated = deduplicate_lines(read_documents(spark, data_dir))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind and then start offset."""

    def format_with_sort_key(span: Column) -> Column:
        formatted = concat_ws(":", span.kind, span.start, span.end).alias("shown")
        return struct(
            array_position(lit(list(KINDS)), span.kind), span.start, formatted
        )

    return array_join(sort_array(transform(spans, format_with_sort_key)).shown, ",")


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
