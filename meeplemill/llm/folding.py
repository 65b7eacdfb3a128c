"""Normalise obfuscated text by folding case, accents, homoglyphs and leetspeak."""

import re
import unicodedata

import numpy as np

# Maps each ASCII letter to the digits, symbols and Cyrillic, Greek or small-capital letters that
# resemble it. Unicode decomposition handles full-width, circled and mathematical forms.
HOMOGLYPHS = {
    "a": "4@аαɑᴀ",
    "b": "8вβьʙ",
    "c": "сϲᴄ",
    "d": "ԁđᴅ",
    "e": "3еεєᴇ",
    "g": "9ɡɢ",
    "h": "нһʜ",
    "i": "1!іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мᴍ",
    "n": "пηɴ",
    "o": "0оοøᴏ",
    "p": "рρᴘ",
    "r": "гʀ",
    "s": "5$ѕꜱ",
    "t": "7тτᴛ",
    "u": "υμᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Uppercase Greek letters that resemble a different letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = {"Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Runs of three or more symbols, and exclamation marks not followed by a word character, are
# treated as punctuation rather than letter substitutes.
_PUNCTUATION = re.compile(r"[$@!]{3,}|!+(?!\w)")
_FOLDED_PLANES_END = 0x20000
_INVISIBLE = "\0"


class TextNormalizer:
    """Normalises text to lowercase words, with a single space before, between and after them."""

    def __init__(self):
        characters = list(map(chr, range(_FOLDED_PLANES_END)))
        self._folded = _code_points("".join(map(_normalize_character, characters)))
        self._unaccented = _code_points("".join(map(_unaccented, characters)))

    def fold(self, text: str) -> str:
        """Return the normalised text with accents preserved, or one space if it has no words."""
        if "!" in text or "$" in text or "@" in text:
            text = _PUNCTUATION.sub(" ", text)
        code_points = _mapped(unicodedata.normalize("NFC", f" {text} "), self._folded)
        code_points = code_points[code_points != ord(_INVISIBLE)]
        keep_mask = code_points != ord(" ")
        keep_mask[:-1] |= keep_mask[1:]
        keep_mask[-1] = True
        return code_points[keep_mask].tobytes().decode("utf-32-le")

    def without_accents(self, folded: str) -> str:
        """Strip accents from normalised text, preserving character offsets."""
        if folded.isascii():
            return folded
        return _mapped(folded, self._unaccented).tobytes().decode("utf-32-le")


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me"):
        return _INVISIBLE
    nfkc_form = unicodedata.normalize("NFKC", character)
    base = nfkc_form if len(nfkc_form) == 1 and nfkc_form.isalnum() else character
    lowercase = UPPERCASE_HOMOGLYPHS.get(base, base.lower()[0])
    return _HOMOGLYPH_TO_LETTER.get(
        lowercase, lowercase if lowercase.isalnum() else " "
    )


def _unaccented(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return _normalize_character(
        base if all(map(unicodedata.combining, marks)) else character
    )


def _mapped(text: str, table: np.ndarray) -> np.ndarray:
    code_points = _code_points(text)
    return np.where(
        code_points < len(table), table.take(code_points, mode="clip"), code_points
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
