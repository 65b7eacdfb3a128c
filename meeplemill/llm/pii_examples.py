"""Synthetic training examples for the PII model, for callers without their own annotated data.

Each example is a random value in a common PII format, or a non-PII hard negative, embedded in a
short generated sentence. No value is taken from real data.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from meeplemill.llm.pii_candidates import luhn_remainder

# The alphabet for each template placeholder. "%" is replaced with the Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "~": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}


class TemplateFamily(NamedTuple):
    """Pipe-delimited prefix, value and suffix templates for one PII kind (None for negatives)."""

    kind: str | None
    introductions: str
    formats: str
    endings: str = " ???? ??|. ?????|, ??? ????|.\n????|"


_HEX_KEYS = f"{'~' * 20}|{'~' * 32}|{'~' * 40}"
_PHONES = (
    "###-###-####|###.###.####|### ### ####|0## ########|0# ## ## ## ##|0###/######"
)
_DATES = "##.0#.19##|0#/1#/19##|19##-0#-1#|20##-0#-2#"
_CARDS = "4### #### #### ###%|5###.####.####.###%|4##############%"
FAMILIES = (
    TemplateFamily(
        "email", "|mail |contact: ", "????[at]?????.com|???.?? (at) ???? (dot) org"
    ),
    TemplateFamily(
        "ip",
        "|from |host ",
        "2001:db8::~~~~:~~|fe80::~~~~|2001:db8:~~:~~~~:~~~:~~~~:~:~~~~",
    ),
    TemplateFamily("card", "|card |Visa: ", _CARDS, " 0#/2#| ### ???|. ????| ???"),
    TemplateFamily(
        "card",
        "credit card |Karte |card number: ",
        "4### #### #### ####|5###############",
    ),
    TemplateFamily("phone", "tel |Phone: |call me on |Fax |Telefon: |mobile ", _PHONES),
    TemplateFamily("phone", "|at |call ", "(###) ###-####|(0##) #### ####"),
    TemplateFamily(
        "iban", "|IBAN |account: ", "DE## #### #### #### #### ##|GB##^^^^##############"
    ),
    TemplateFamily(
        "ssn",
        "SSN |social security number: |tax id ",
        "###-##-####|### ## ####|#########",
    ),
    TemplateFamily("ssn", "", "###-##-####"),
    TemplateFamily(
        "birthdate", "born |born on |DOB: |date of birth: |geboren am ", _DATES
    ),
    TemplateFamily(
        "secret",
        "password=|pwd: |secret = |token=",
        f"{'~' * 18}|????????##|{'*' * 12}",
    ),
    TemplateFamily(
        "secret",
        'token = "|"api_key": "|password="',
        f"{_HEX_KEYS}|{'*' * 24}",
        '" ???|",',
    ),
    TemplateFamily("secret", "Bearer |key |auth: ", f"{_HEX_KEYS}|{'*' * 32}"),
    TemplateFamily("secret", "||key ", f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}"),
    TemplateFamily(
        None,
        "order |invoice no. |SKU |ticket: |ref ",
        f"{_PHONES}|###-##-####|#########",
    ),
    TemplateFamily(
        None,
        "|ISBN |serial |item ",
        "978-#-###-#####-#|#### #### #### ####|##############",
    ),
    TemplateFamily(
        None, "||tracking ", "4###############|5### #### #### ####|################"
    ),
    TemplateFamily(
        None, "|on |updated: |release ", f"{_DATES}|1#:##:##|19##-20##|##-##|#.##.####"
    ),
    TemplateFamily(
        None,
        "|about |total: ",
        "### ### ###|##.###.###|#########|##.##",
        " km| EUR| ????|.",
    ),
    TemplateFamily(None, "|version |build ", "1#.#.1####.###|#.#.3##.##|+#.##|+1 ###"),
    TemplateFamily(None, "|commit |sha: |checksum=", _HEX_KEYS),
    TemplateFamily(
        None, "|see ", f"????-?????-???-20##-??????|{'?' * 10}_v#_{'?' * 8}|{'^' * 22}"
    ),
    TemplateFamily(
        None,
        "note: |name=|key: |url: |id=",
        "????????|??????|https://????.org/???|???_?????",
    ),
    TemplateFamily(
        None, "width=|id: |????=|?????: ", f"####px|????###|########|{'*' * 10}"
    ),
    TemplateFamily(
        None, "", f"{'^' * 20}|INTERNATIONALISATION|{'?' * 20}#", "!! ????| ???|."
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_family: int = 300
) -> DataFrame:
    """Generate deterministic ``text`` and ``spans`` examples for ``pii.train_pii_model``."""
    templates = [[(field or "").split("|") for field in family] for family in FAMILIES]
    family = lit(templates)[col("id") % len(FAMILIES)]
    sampled = spark.range(examples_per_family * len(FAMILIES)).select(
        "id",
        *(
            _seeded_choice(family[i], name).alias(name)
            for i, name in enumerate(TemplateFamily._fields)
        ),
    )
    filler_prefix = _seeded_choice(
        lit(["", "??? ????? ", "???? ??. ", "??????,\n"]), "lead_in"
    )
    rendered = sampled.select(
        "kind",
        _fill_template(concat(filler_prefix, "introductions"), "before").alias(
            "before"
        ),
        _fill_template(col("formats"), "value").alias("value"),
        _fill_template(col("endings"), "after").alias("after"),
    )
    check_digit = (10 - luhn_remainder(replace("value", lit("%"), lit("0")))) % 10
    value = replace("value", lit("%"), check_digit.cast("string"))
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda annotation: annotation.kind != "")
    return rendered.select(
        concat("before", value, "after").alias("text"), spans.alias("spans")
    )


def _seeded_randint(upper_bound: Column, seeds: Sequence[Column | str]) -> Column:
    return pmod(xxhash64("id", *map(lit, seeds)), upper_bound).cast("int")


def _seeded_choice(choices: Column, seed: str) -> Column:
    return choices[_seeded_randint(size(choices), [seed])]


def _fill_template(template: Column, seed: str) -> Column:
    alphabets = map_from_arrays(
        lit(list(PLACEHOLDERS)), lit(list(PLACEHOLDERS.values()))
    )

    def fill_placeholder(char: Column, i: Column) -> Column:
        alphabet = try_element_at(alphabets, char)
        random_char = substring(
            alphabet, _seeded_randint(length(alphabet), [seed, i]) + 1, 1
        )
        return coalesce(random_char, char)

    return array_join(transform(split(template, ""), fill_placeholder), "")
