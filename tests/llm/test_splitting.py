from itertools import product

import pyarrow as pa
import pytest
import regex

from meeplemill.llm.splitting import SPLIT_PATTERN, Splitter


@pytest.fixture(scope="module")
def splitter():
    return Splitter()


def matches(pattern, texts):
    compiled = regex.compile(pattern)
    return [[piece.encode() for piece in compiled.findall(text)] for text in texts]


@pytest.mark.parametrize(
    "alphabet", ["' \nsrel7.", "' \xa0\u3000\x1cté語😀", "'vemd S"]
)
def test_splitter_matches_regex_for_all_short_texts(splitter, alphabet):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    assert splitter.pieces(pa.array(texts)).to_pylist() == matches(SPLIT_PATTERN, texts)


@pytest.mark.parametrize("texts", [[], [""], ["", "we'", "", "ll ", "go'r", "e", ""]])
def test_pieces_do_not_cross_text_boundaries(splitter, texts):
    sliced = pa.array(["skipped", *texts], pa.large_string())[1:]
    assert splitter.pieces(sliced).to_pylist() == matches(SPLIT_PATTERN, texts)


def test_splits_with_custom_pattern():
    pattern = r"\p{N}{1,3}|\p{L}+"
    texts = ["12345 ab-語", ""]
    assert Splitter(pattern).pieces(pa.array(texts)).to_pylist() == matches(
        pattern, texts
    )


def test_recent_unicode_letters_are_treated_as_symbols_with_any_pattern(splitter):
    texts = pa.array(
        [f"a{chr(code_point)}'s" for code_point in (0x088F, 0x10940, 0x323B0)]
    )
    assert Splitter(f"(?:{SPLIT_PATTERN})").pieces(texts) == splitter.pieces(texts)
