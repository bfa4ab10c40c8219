"""Name formatting and accent-insensitive pattern matching."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

# Hangul syllables and the jamo they algorithmically decompose into (Unicode Standard, 3.12).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Concatenate first and last name with a space. Return null if either is null."""
    return concat(first, lit(" "), last)


def fold_text(text: str) -> str:
    """Decompose, strip combining marks and lowercase a Python string, matching `fold`."""
    return _strip_combining_marks(text).lower()


def fold(text: str) -> Column:
    """Decompose, strip combining marks and lowercase a text column.

    Spark's LIKE and RLIKE don't support accent-insensitive collations, so patterns are matched
    against the folded text instead.
    """
    unaccented = regexp_replace(
        translate(text, *_build_base_letter_mapping()), r"\p{M}", ""
    )
    has_hangul = col(text).rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    )
    return lower(
        when(octet_length(text) == length(text), col(text))
        .when(
            has_hangul,
            array_join(transform(split(unaccented, ""), _decompose_hangul), ""),
        )
        .otherwise(unaccented)
    )


def _strip_combining_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build the `translate` arguments mapping decomposable characters to a single base letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    bases = {
        char: _strip_combining_marks(char)
        for char in filter(unicodedata.decomposition, characters)
    }
    mapping = {
        char: base for char, base in bases.items() if len(base) == 1 and base != char
    }
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into two or three jamo, leaving other characters unchanged."""

    def get_jamo(code_points: range, index: Column) -> Column:
        return get(split(lit("".join(map(chr, code_points))), ""), index.cast("int"))

    syllable_index = F.ascii(char) - _HANGUL_SYLLABLES.start
    tail_count = len(_TAILS) + 1
    lead = get_jamo(_LEADS, syllable_index / (tail_count * len(_VOWELS)))
    vowel = get_jamo(_VOWELS, syllable_index / tail_count % len(_VOWELS))
    tail = get_jamo(_TAILS, syllable_index % tail_count - 1)
    is_syllable = syllable_index.between(0, len(_HANGUL_SYLLABLES) - 1)
    return when(is_syllable, concat_ws("", lead, vowel, tail)).otherwise(char)
