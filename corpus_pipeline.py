"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output and the data directory. Results are
written to Parquet, so losing an executor never recomputes an earlier stage and every stage can be
inspected. Edge cases are handled as documented by the operators: null text is treated as empty, and
from the second stage on there is one row per ``doc_id``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from meeplemill.llm.block_naming import drop_exact_duplicates
from meeplemill.llm.corpus import read_documents
from meeplemill.llm.jaccard_join import drop_near_duplicates
from meeplemill.llm.pii import redact_personal_data, train_pii_model
from meeplemill.llm.pii_examples import generate_synthetic_examples
from meeplemill.llm.queries import toxicity_lexicon, training_pieces
from meeplemill.llm.toxicity import drop_toxic
from meeplemill.session import build_session
from meeplemill.sources.exports import export
from meeplemill.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_lexicon(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.75)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, if present, for non-null texts."""
    redacted_df = redact_personal_data(
        docs, train_pii_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of up to 4,096 tokens."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the saved final output."""
    resolved_output_dir = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = export(stage(spark, docs, sf_dir), resolved_output_dir, name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
