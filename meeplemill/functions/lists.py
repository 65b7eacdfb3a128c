"""Parsers for lists stored as strings, such as ``['A', "B's"]`` or ``A|B``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    when,
)

_QUOTED_ENTRY = r"""'[^']*+'|"[^"]*+\""""
_QUOTED_LIST = (
    rf"\A\[ *+(?:(?:{_QUOTED_ENTRY}) *+(?:, *+(?:{_QUOTED_ENTRY}) *+)*+)?\]\z"
)
_ESCAPE_OR_CONTROL = r"[\\\p{Cc}]"


def split_list(column: str) -> Column:
    """Parse a catalog list by removing outer brackets and all apostrophes and splitting on commas.

    Never raises or returns null, but also splits entries that contain a comma.
    """
    text = trim(column)
    prefix_len = text.startswith("[").cast("int")
    suffix_len = text.endswith("]").cast("int")
    body = substr(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
    entries = split(replace(body, lit("'")), r",\s*")
    return when(~text.isin("", "[]"), entries).otherwise(array())


def split_quoted_list(column: str) -> Column:
    """Extract entries verbatim from a well-formed quoted list, falling back to ``split_list``."""
    text = trim(column)
    is_well_formed = text.rlike(_QUOTED_LIST) & ~text.rlike(_ESCAPE_OR_CONTROL)
    entries = regexp_extract_all(text, lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return when(is_well_formed, entries).otherwise(split_list(column))


def split_delimited(column: str, delimiter: str = "|") -> Column:
    """Split on a delimiter, trimming entries and dropping empty ones."""
    entries = split(trim(column), f" *{re.escape(delimiter)} *")
    return array_remove(entries, "")
