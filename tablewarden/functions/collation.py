"""Collation keys for comparing, grouping and sorting spelling variants as equal.

Stored text keeps its binary collation. Keys are used only in comparisons, and results show a stored
spelling. Unless noted otherwise, keys ignore case, accents and trailing spaces.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, collate, regexp_replace, translate

DIAERESIS = "\N{COMBINING DIAERESIS}"
# The Combining Diacritical Marks block, used with Latin letters.
_COMBINING_MARKS = [
    chr(code_point)
    for code_point in range(0x300, 0x370)
    if unicodedata.combining(chr(code_point))
]


def unicode_key(text: Column | str) -> Column:
    """Return the default collation key: Unicode primary strength, where ß equals ss."""
    return collate(text, "UNICODE_CI_AI_RTRIM")


def case_sensitive_key(text: Column | str) -> Column:
    """Return a case-, accent- and space-sensitive key. Composed and decomposed forms are equal."""
    return collate(text, "UNICODE")


def general_key(text: Column | str) -> Column:
    """Return a simplified per-character collation key, where ß equals a single s."""
    return unicode_key(translate(text, "ßẞ", "sS"))


def phonebook_key(text: Column | str) -> Column:
    """Return a German phone book key (DIN 5007-2), where ä, ö and ü equal ae, oe and ue.

    Appending an e to each umlaut is sufficient because the key ignores the diaeresis.
    """
    return unicode_key(
        regexp_replace(text, "|".join(map(_umlaut_pattern, "aou")), "$0e")
    )


# Key function for each collation that a column can declare.
COLLATIONS = {
    "unicode": unicode_key,
    "general": general_key,
    "phonebook": phonebook_key,
    "case_sensitive": case_sensitive_key,
    "binary": col,
}


@cache
def _umlaut_pattern(vowel: str) -> str:
    """Build a regex matching every sequence that NFC-normalizes to the vowel's umlaut.

    Spark has no Unicode normalization, so the regex matches both composed and decomposed forms. It
    excludes sequences where another mark would produce a different letter: a mark below the vowel,
    which composes before the diaeresis, or one above the diaeresis (a macron turns ü into ǖ).
    """
    umlaut = unicodedata.normalize("NFC", vowel + DIAERESIS)
    above_class = unicodedata.combining(DIAERESIS)
    no_mark_below = "".join(
        _no_composition_lookahead(vowel, mark_class)
        for mark_class in range(above_class)
    )
    composed = f"[{umlaut}{umlaut.upper()}]{no_mark_below}"
    decomposed = f"[{vowel}{vowel.upper()}]{no_mark_below}{_other_class_marks_pattern(above_class)}{DIAERESIS}"
    return (
        f"(?:{composed}|{decomposed}){_no_composition_lookahead(umlaut, above_class)}"
    )


def _no_composition_lookahead(letter: str, mark_class: int) -> str:
    """Build a lookahead that fails if the next mark of a combining class composes with `letter`."""
    composing_marks = "".join(
        mark
        for mark in _COMBINING_MARKS
        if unicodedata.combining(mark) == mark_class
        and len(unicodedata.normalize("NFC", letter + mark)) == 1
    )
    return (
        f"(?!{_other_class_marks_pattern(mark_class)}[{composing_marks}])"
        if composing_marks
        else ""
    )


def _other_class_marks_pattern(mark_class: int) -> str:
    excluded_marks = "".join(
        mark for mark in _COMBINING_MARKS if unicodedata.combining(mark) == mark_class
    )
    return f"[{_COMBINING_MARKS[0]}-{_COMBINING_MARKS[-1]}&&[^{excluded_marks}]]*+"
