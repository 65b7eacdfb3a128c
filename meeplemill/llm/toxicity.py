"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text.

A text's density is its total match weight per word. The lexicon is seeded with common English
insults and learns additional words and stems, in any language, from labelled documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from meeplemill.llm.corpus import text_or_empty
from meeplemill.llm.folding import TextNormalizer
from meeplemill.llm.texts import make_text_udf
from meeplemill.operators.joins import lookup_join
from meeplemill.workspace import materialize

# Common English insults by weight. A trailing "*" matches any suffix.
INSULTS = {
    1.0: (
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "idiot*",
        "imbecile*",
        "kill yourself",
        "moron*",
        "piece of shit",
        "scum",
        "scumbag*",
    ),
    0.6: ("loser", "losers", "pathetic", "shut up", "stupid", "worthless"),
    0.4: ("clown", "disgusting", "dumb", "jerk", "trash"),
}
# Harmless phrases that contain one of the insults.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Smoothing added to the word count, so one mild term does not dominate a short text's score.
_PRIOR_WORDS = 50
_STEM_LENGTHS = range(3, 8)
_MIN_STEM_EXTENSIONS = 4
# Minimum log-likelihood ratio and precision (fraction of toxic occurrences) for a learned term.
_LEAST_EVIDENCE, _LEAST_PRECISION = 14.0, 0.7
_CLEAN_PRIOR_USES = 3
_STEPS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the density threshold that maps to a score of 0.5."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            t: weight for weight, terms in INSULTS.items() for t in terms
        }
    )
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.002


class LexiconMatcher:
    """Finds a lexicon's terms and exceptions in one pass over a text.

    Unaccented letters in a term also match accented variants; accented letters must match exactly.
    """

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        entries = [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        for term, weight in entries:
            normalized = self._folder.fold(term)
            pattern = normalized.rstrip() if term.endswith("*") else normalized
            unaccented = self._folder.without_accents(pattern)
            accents = [
                (i, letter)
                for i, letter in enumerate(pattern)
                if letter != unaccented[i]
            ]
            # Normalization maps "1" to "i", but it may also stand for "l".
            for variant in {unaccented, unaccented.replace("l", "i")} - {"", " "}:
                existing = self._automaton.get(variant, [])
                self._automaton.add_word(
                    variant, [*existing, (len(unaccented) - 1, accents, weight)]
                )
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> Iterator[tuple[int, int, float | None]]:
        """Yield (start, inclusive end, weight) per match. The weight is None for exceptions."""
        unaccented = self._folder.without_accents(normalized)
        for end, entries in (
            self._automaton.iter(unaccented) if len(self._automaton) else ()
        ):
            for end_offset, accents, weight in entries:
                if all(
                    normalized[end - end_offset + i] == letter for i, letter in accents
                ):
                    yield end - end_offset, end, weight

    def density(self, text: str) -> float:
        """Return the match weight per word, counting only the highest weight per start position."""
        normalized = self._folder.fold(text)
        weights, excluded_positions = {}, set()
        for start, end, weight in self.hits(normalized):
            if weight is None:
                excluded_positions.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0))
        total = sum(
            weight for pos, weight in weights.items() if pos not in excluded_positions
        )
        return total / (normalized.count(" ") - 1 + _PRIOR_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``toxicity``, a 0-1 score of each row's full ``text``; 0.5 or more is toxic.

    Null texts, empty texts and texts with no match score 0. All rows are kept, even duplicates.
    """
    return docs.withColumn(
        "toxicity", 1 - F.pow(0.5, _toxic_term_density(lexicon) / lexicon.threshold)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows that ``score_toxicity`` would score below 0.5, unchanged."""
    return docs.filter(_toxic_term_density(lexicon) < lexicon.threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    *,
    max_labels: int = 50_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend the seed lexicon with terms that predict toxic documents, and fit its threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and conflicting ones
    resolve to 1. Fitting uses a hash sample of at most ``max_labels`` labelled documents and keeps
    up to ``max_terms`` terms, ranked by toxic count. With no labels, the seed is returned as is.
    """
    seed = seed or Lexicon()
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = lookup_join(docs.select("doc_id", "text"), sample, "doc_id").drop(
        "doc_id"
    )
    learned = replace(
        seed, weights=dict(seed.weights) | _learn_terms(examples, max_terms)
    )
    return replace(learned, threshold=_fit_threshold(examples, learned))


def _toxic_term_density(lexicon: Lexicon) -> Column:
    matcher = LexiconMatcher(lexicon)

    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(map(matcher.density, texts.to_pylist()), pa.float64())

    return make_text_udf(compute_densities, "double")(text_or_empty())


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` word occurrences, with the min and max toxic text hash.

    Toxic occurrences count once per distinct next word, so that a passage shared by toxic documents
    does not make its harmless words look toxic.
    """
    normalizer = TextNormalizer()
    normalize = make_text_udf(
        lambda texts: pa.array(map(normalizer.fold, texts.to_pylist())), "string"
    )
    clean_docs, toxic_docs = (
        examples.filter(col("toxic") == label).select(
            when(col("toxic"), xxhash64("text")).alias("toxic_text"),
            split(trim(normalize(text_or_empty())), " ").alias("word"),
        )
        for label in (False, True)
    )
    words = clean_docs.union(_drop_near_duplicates(materialize(toxic_docs)))
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    context = when(col("toxic_text").isNotNull(), F.hash("following")).alias("context")
    return (
        words.select("toxic_text", inline(arrays_zip("word", next_words)))
        .filter("word != ''")
        .groupBy("word", context)
        .agg(
            expr("count_if(toxic_text IS NULL) AS clean"),
            F.min("toxic_text").alias("least_text"),
            F.max("toxic_text").alias("greatest_text"),
        )
        .withColumn("toxic", col("context").isNotNull().cast("bigint"))
    )


def _drop_near_duplicates(toxic_docs: DataFrame) -> DataFrame:
    """Keep texts with the lowest hash in at least three of their four 4-gram MinHash buckets."""

    def min_hash(seed: int) -> Column:
        def hash_shingle(_: Column, index: Column) -> Column:
            return xxhash64(
                lit(seed), *(get("word", index + offset) for offset in range(4))
            )

        return array_min(transform("word", hash_shingle))

    representatives = (
        toxic_docs.select(
            "toxic_text", explode(array(*map(min_hash, range(4)))).alias("min_hash")
        )
        .groupBy("min_hash")
        .agg(F.min("toxic_text").alias("toxic_text"))
        .groupBy("toxic_text")
        .count()
        .filter("count >= 3")
    )
    return lookup_join(toxic_docs, representatives, "toxic_text", "left_semi")


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn weights for words and stems significantly overrepresented in multiple toxic texts."""
    word = col("word")
    # The empty stem "*" matches every word, so it provides the total counts.
    stems = [
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in (0, *_STEM_LENGTHS)
    ]
    is_precise = col("toxic") >= _LEAST_PRECISION * (col("toxic") + col("clean"))
    toxic_word_hash = when(col("toxic") > 0, xxhash64(word))
    has_support = col("in_several_texts") & (
        col("in_several_words") | ~col("term").endswith("*")
    )
    top_terms = (
        _count_words_by_label(examples)
        .withColumn("term", explode(array(word, *stems)))
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.min("least_text") < F.max("greatest_text")).alias("in_several_texts"),
            (F.min(toxic_word_hash) < F.max(toxic_word_hash)).alias("in_several_words"),
        )
        .filter((col("term") == "*") | (is_precise & has_support))
        .orderBy(desc("toxic"), "term")
        .take(max_terms + 1)
    )
    term_counts = {row.term: (row.toxic, row.clean) for row in top_terms}
    totals = term_counts.pop("*", (0, 0))
    significant = {
        term: counts
        for term, counts in term_counts.items()
        if _log_likelihood_ratio(counts, totals) >= _LEAST_EVIDENCE
    }
    return {
        term: (term_counts[term][0] / (sum(term_counts[term]) + _CLEAN_PRIOR_USES)) ** 2
        for term in _generalise_to_stems(significant)
    }


def _generalise_to_stems(counts: Mapping[str, tuple[int, int]]) -> list[str]:
    """Merge terms into their stems, longest first.

    A stem replaces the terms it covers if there are enough of them, or if its additional matches
    meet the precision threshold.
    """
    selected, extensions = set(), defaultdict(set)
    for term in sorted(counts, key=lambda term: (-len(term.rstrip("*")), term)):
        covered = extensions[term] & selected
        toxic, clean = np.subtract(
            counts[term], np.sum([counts[other] for other in covered], axis=0)
        )
        adds_toxic = (toxic or len(covered) > 1) and toxic >= _LEAST_PRECISION * (
            toxic + clean
        )
        if adds_toxic or len(covered) >= _MIN_STEM_EXTENSIONS:
            selected -= covered
            selected.add(term)
            for size in _STEM_LENGTHS:
                extensions[f"{term[:size]}*"].add(term)
    return sorted(selected)


def _log_likelihood_ratio(counts: tuple[int, int], totals: tuple[int, int]) -> float:
    """Return the log-likelihood ratio of a term's (toxic, clean) counts against the base rates."""
    return sum(
        count * math.log(count / sum(counts) * sum(totals) / total)
        for count, total in zip(counts, totals)
        if count
    )


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the threshold with the fewest errors, breaking ties toward the current threshold."""
    step = floor(
        log2(_toxic_term_density(lexicon) / lexicon.threshold) * _STEPS_PER_DOUBLING
    )
    gain = F.sum(when(col("toxic"), 1).otherwise(-1))
    gains = dict(
        examples.select("toxic", step.alias("step")).groupBy("step").agg(gain).collect()
    )
    gains.pop(None, None)
    cutoffs = sorted(
        {0, *gains, *(step + 1 for step in gains)}, key=lambda x: (abs(x), x)
    )
    net_gains = [
        sum(gain for step, gain in gains.items() if step >= cutoff)
        for cutoff in cutoffs
    ]
    return lexicon.threshold * 2 ** (
        cutoffs[np.argmax(net_gains)] / _STEPS_PER_DOUBLING
    )
