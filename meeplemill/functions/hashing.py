"""Hashes that stand in for randomness, so that a retried task makes the same choices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def portable_hash(text: Column) -> Column:
    """The first 15 hex digits of a text's MD5 as a number, which any other tool can reproduce."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *values: Column | str) -> Column:
    """A number in [0, 1) that looks random but depends only on the seed and the values."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)
