"""All insults and obfuscated spellings in these tests are synthetic."""

import random

import pytest

from meeplemill.llm.folding import TextNormalizer
from meeplemill.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYLLABLES = ["ka", "mo", "ri", "te", "su", "na", "pe", "do"]


@pytest.fixture(scope="module")
def matcher():
    return LexiconMatcher(Lexicon())


def generate_synthetic_text(seed, insults=0):
    """Generate random pseudo-words, prefixing ``insults`` of them with the toxic stem "grub"."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(120)]
    for index in rng.sample(range(len(words)), insults):
        words[index] = "grub" + words[index]
    return " ".join(words)


def test_text_normalization():
    normalize = TextNormalizer().fold
    assert normalize("Héllo,\n  W0RLD!") == " héllo world "
    assert normalize("") == normalize("?! ...") == " "
    assert normalize("漢字 𠀀") == " 漢字 𠀀 "


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "!d!o7!",
        "іdіоt",
        "ＩＤＩＯＴ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id​iot",
        "ídíôt",
        "idiot$$$",
    ],
)
def test_obfuscated_term_scores_same_as_plain_term(matcher, disguise):
    assert matcher.density(f"you {disguise}") == matcher.density("you idiot") == 1 / 52


def test_matches_leetspeak_substitutions(matcher):
    assert (
        matcher.density("1oser worth1e$$ tr@sh")
        == matcher.density("loser worthless trash")
        > 0
    )


def test_accented_term_does_not_match_unaccented_text():
    density = LexiconMatcher(Lexicon({"bête": 1.0})).density
    assert density("BÊTÉ") == density("be\u0302te") > density("bete") == 0


def test_only_whole_words_and_stems_match(matcher):
    assert matcher.density("an oxymoron, a closer scumble") == 0
    assert matcher.density("moronic") == 1 / 51


def test_allowlisted_phrase_suppresses_only_matches_within_it(matcher):
    assert matcher.density("the Trash-Can by the pond  scum") == 0
    assert matcher.density("scum pond scum trash") == pytest.approx(1.4 / 54)


def test_score_is_length_normalized_and_long_texts_are_not_truncated(spark):
    filler = "word " * 200_000
    texts = ["you idiot", filler + "idiot", filler + "idiot " * 1_000]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), Lexicon()), "toxicity"
    )
    assert scores[0] > 0.99 and 0 < scores[1] < 0.01 and scores[2] > 0.5


def test_edge_case_rows_score_zero_and_are_retained(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "fine")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "toxicity", "toxic"
    )
    assert collect_sorted_rows(score_toxicity(docs_df, Lexicon()), "toxicity") == [
        (0.0,)
    ] * len(rows)
    assert drop_toxic(docs_df, Lexicon({}, ())).collect() == docs_df.collect()


def test_learns_stems_without_false_positives_from_near_duplicates(session):
    texts = [
        generate_synthetic_text(seed, insults=3 * (seed % 8 == 0))
        for seed in range(400)
    ]
    texts += [f"{texts[0]} {syllable}" for syllable in SYLLABLES * 5]
    true_labels = [int("grub" in text) for text in texts]
    label_rows = [row for row in enumerate(true_labels) if not 300 <= row[0] < 400]
    label_rows += [(None, 1), (1, None), (8, 0), (8, 1), (9_999, 1)]
    docs_df = with_conflicting_columns(
        documents(session, texts), "toxic", "word", "term"
    )
    lexicon = learn_lexicon(docs_df, create_df(session, LABELS_SCHEMA, label_rows))
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"grub*"}
    scores = collect_by_doc_id(score_toxicity(docs_df, lexicon), "toxicity")
    assert [int(scores[doc_id] >= 0.5) for doc_id in range(len(texts))] == true_labels


def test_threshold_increases_when_non_toxic_texts_contain_mild_terms(spark):
    texts = [
        f"{generate_synthetic_text(n)} {'idiot ' * 3 if n % 2 else 'trash'}"
        for n in range(20)
    ]
    docs_df = documents(spark, texts)
    label_rows = [(n, n % 2) for n in range(20)]
    lexicon = learn_lexicon(docs_df, create_df(spark, LABELS_SCHEMA, label_rows))
    assert lexicon.threshold > Lexicon().threshold
    assert collect_sorted_rows(drop_toxic(docs_df, lexicon), "doc_id") == [
        (n,) for n in range(0, 20, 2)
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_falls_back_to_seed_lexicon_without_both_classes(spark, texts, label):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, label) for doc_id in range(len(texts))]
    )
    assert learn_lexicon(documents(spark, texts), labels_df) == Lexicon()
