"""Detect and redact personal data (PII) using only SQL expressions, without a shuffle.

``pii_candidates`` generates candidate spans, which may overlap. Boosted trees, compiled to SQL,
assign each a calibrated probability from its format and context, and per-kind thresholds filter
the candidates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meeplemill.llm import boosting
from meeplemill.llm.corpus import text_or_empty
from meeplemill.llm.expressions import let, prefix_scan
from meeplemill.llm.pii_candidates import KINDS, candidates

_CALIBRATION_FOLDS = 4
# Assumed cost of a false negative (missed PII) relative to a false positive (needless redaction).
_FALSE_NEGATIVE_COST = 2
_THRESHOLDS = sorted(
    (step / 20 for step in range(2, 19)), key=lambda value: abs(value - 0.5)
)
# Big-endian UTF-32 BOM, prepended so that a text's own leading U+FEFF is not consumed as the BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over candidate features, with their calibration and per-kind thresholds."""

    trees: Sequence[boosting.Tree]
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        """Return SQL for the probability that a candidate with these features is PII."""
        scaled_log_odds = (
            f"{self.slope!r}D * ({boosting.log_odds_sql(self.trees, features)})"
        )
        return f"1 / (1 + exp(-({scaled_log_odds} + {self.offset!r}D)))"


def train_pii_model(examples: DataFrame, max_candidates: int = 50_000) -> PiiModel:
    """Fit the model to texts with fully annotated ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labeled positive if it exactly matches an annotated span. Training uses a hash
    sample of at most ``max_candidates`` and holds out a quarter for calibration and threshold
    tuning. With no candidates, the model selects only spans marked ``certain``.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span.start == candidate.start) & (span.end == candidate.end)
        return same_offsets & (span.kind == candidate.kind)

    rows = (
        examples.select(
            "text", "spans", explode(candidates(text_or_empty())).alias("candidate")
        )
        .filter(~candidate.certain)
        .select(
            xxhash64("text", candidate).alias("draw"),
            "candidate.kind",
            "candidate.features",
            coalesce(exists("spans", matches_candidate), lit(False)),
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if not rows:
        return PiiModel([0.0], 1.0, 0.0, dict.fromkeys(KINDS, 1.0))
    hashes, kinds, features, labels = map(np.array, zip(*rows))
    held_out = hashes % _CALIBRATION_FOLDS == 0
    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    log_odds = boosting.log_odds(trees, features)
    slope, offset = boosting.fit_calibration(log_odds[held_out], labels[held_out])
    probs = boosting.sigmoid(slope * log_odds + offset)
    kind_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _best_threshold(probs[mask], labels[mask])
        for kind, mask in kind_masks.items()
    }
    return PiiModel(trees, slope, offset, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Spans are in ascending order, with zero-based, end-exclusive code point offsets into the full
    ``text``. Spans marked ``certain`` are always included, even if they overlap. Other spans must
    meet their kind's threshold and not be contained in another; for identical offsets, the most
    probable is kept. A null or empty text has no spans. All rows are kept, including duplicates.
    """
    scored_spans = expr(
        f"""
        transform(spans, span -> struct(
            span.kind AS kind, span.start AS start, span.end AS end, span.certain AS certain,
            if(span.certain, 1D, {model.probability_sql("span.features")}) AS probability))"""
    )
    thresholds = map_from_arrays(
        lit(list(KINDS)), lit([model.thresholds[k] for k in KINDS])
    )
    selected_spans = F.filter(
        "spans", lambda span: span.probability >= thresholds[span.kind]
    )
    return (
        docs.withColumn("spans", candidates(text_or_empty()))
        .withColumn("spans", scored_spans)
        .withColumn("spans", let(_sort_spans(selected_spans), _outermost_spans))
    )


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first one's tag. Other columns and texts without spans,
    including null texts, are unchanged.
    """
    with_spans = find_personal_data(
        docs.select(struct("*").alias("row"), "text"), model
    )
    redacted_text = when(size("spans") > 0, _redact_spans(col("text"), col("spans")))
    redacted_row = col("row").withField("text", redacted_text.otherwise(col("text")))
    return with_spans.select(redacted_row.alias("row")).select("row.*")


def _best_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    def cost(threshold: float) -> int:
        predicted = probs >= threshold
        return _FALSE_NEGATIVE_COST * np.sum(labels & ~predicted) + np.sum(
            predicted & ~labels
        )

    return min(_THRESHOLDS, key=cost)


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by descending length, ``certain`` flag and probability."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.certain, -span.probability, span.alias("span")
        )

    return transform(
        sort_array(transform(spans, add_sort_key)), lambda entry: entry.span
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last one."""
    ends = concat(array(lit(0)), transform(spans, lambda span: span.end))
    return let(ends, lambda offsets: prefix_scan(offsets, greatest))


def _outermost_spans(spans: Column) -> Column:
    def drop_nested_spans(max_ends: Column) -> Column:
        return F.filter(spans, lambda span, i: span.certain | (span.end > max_ends[i]))

    return let(_running_max_end(spans), drop_nested_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing a UTF-32 copy for constant-time code point indexing."""

    def build_redacted_text(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(bindings.wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            tag = format_string("<%S>", span.kind)
            prev_end = bindings.reach[i]
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), tag)
            )

        suffix = slice_text(element_at(bindings.reach, -1), length(text))
        return concat_ws("", transform(spans, build_segment), suffix)

    utf32_bytes = encode(text, "UTF-32").alias("wide")
    return let(
        struct(utf32_bytes, _running_max_end(spans).alias("reach")), build_redacted_text
    )
