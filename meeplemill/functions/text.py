"""Text tokenization, normalization and hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    split,
    substring,
    trim,
)

WHITE_SPACE = r"\p{IsWhite_Space}"
NOT_WHITE_SPACE = r"\P{IsWhite_Space}"


def words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return array_remove(split(text, f"{WHITE_SPACE}+"), "")


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens made of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def split_sentences(text: Column | str) -> Column:
    """Split a chunk's text into sentences at each space that follows '.', '!' or '?'."""
    return split(text, r"(?<=[.!?]) ")


def normalize_title(text: Column | str) -> Column:
    """Trim and lowercase a title for comparison."""
    return lower(trim(text))


def content_hash(text: Column | str) -> Column:
    """Return the first 16 hex digits of the text's SHA-256 hash."""
    return substring(sha2(text, 256), 1, 16)
