"""Tests that compare column expressions with pure Python reference results."""

import hashlib
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, rank

from tablewarden.frames import create_local_dataframe
from tablewarden.functions import collation, secrets
from tablewarden.functions.money import rounded_ratio
from tablewarden.functions.text import fold, fold_text
from tests.support.compare import assert_rows_equal

SURNAMES = ["Müller", "Mueller", "Maier", "Mäier", "Özdemir", "Weiß", "Weis", "weiss "]


def make_text_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "text string")


@pytest.mark.parametrize(
    ("key", "order"),
    [
        (collation.unicode_key, "Maier=Mäier<Mueller<Müller<Özdemir<Weis<Weiß=weiss "),
        (collation.general_key, "Maier=Mäier<Mueller<Müller<Özdemir<Weis=Weiß<weiss "),
        (
            collation.phonebook_key,
            "Mäier<Maier<Mueller=Müller<Özdemir<Weis<Weiß=weiss ",
        ),
        (
            collation.case_sensitive_key,
            "Maier<Mäier<Mueller<Müller<Özdemir<Weis<Weiß<weiss ",
        ),
    ],
)
def test_collation_keys_produce_expected_sort_order_and_ties(spark, key, order):
    ranked_df = make_text_df(spark, SURNAMES).select(
        rank().over(Window.orderBy(key("text"))), "text"
    )
    rank_groups = groupby(sorted(ranked_df.collect()), key=lambda row: row[0])
    assert (
        "<".join("=".join(row.text for row in group) for _, group in rank_groups)
        == order
    )


def test_phonebook_key_expands_umlauts_consistently_with_nfc_normalization(spark):
    combining_marks = [
        "",
        "\u0308",
        "\u0304",
        "\u0301",
        "\u0323",
        "\u0327",
        "\u0328",
        "\u031b",
    ]
    spellings = [
        "".join(parts) + "x"
        for parts in product("aoUäÖüe", combining_marks, combining_marks)
    ]
    expansions = str.maketrans({"ä": "ae", "ö": "oe", "ü": "ue"})
    pairs = [
        (text, unicodedata.normalize("NFC", text).lower().translate(expansions))
        for text in spellings
    ]
    df = create_local_dataframe(spark, pairs, "text string, expanded string")
    is_mismatch = collation.phonebook_key("text") != collation.unicode_key("expanded")
    assert_rows_equal(df.where(is_mismatch), [])


def test_fold_matches_python_for_decomposable_characters(spark):
    decomposable_chars = [
        chr(code_point)
        for code_point in range(0x3100)
        if unicodedata.decomposition(chr(code_point))
    ]
    words = [
        *decomposable_chars,
        "ÖLMER",
        "O\u0308lmer",
        "Straße",
        "Ørsted",
        "김하늘 Ölmer",
        "🎲",
        "",
    ]
    folded_df = make_text_df(spark, words).select("text", fold("text"))
    assert_rows_equal(folded_df, [(word, fold_text(word)) for word in words])


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = [
        ("0.05", 2),
        ("-0.05", 2),
        ("1", 3),
        ("49999.99", 10_000_000),
        ("1" + "0" * 22, 7),
    ]
    df = create_local_dataframe(
        spark, [(Decimal(a), n) for a, n in cases], "a decimal(38,2), n long"
    )
    expected = [
        ((Decimal(a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP),) for a, n in cases
    ]
    assert_rows_equal(df.select(rounded_ratio(col("a"), col("n"), places=2)), expected)


def test_hash_plaintext_is_idempotent_and_hashes_only_short_nonblank_secrets(spark):
    # These passwords are fake test data.
    unchanged = [None, "", "   ", "ä" * 32]
    plaintexts = ["sesame ", "\t", "ä" * 31]
    hashed_df = make_text_df(spark, unchanged + plaintexts)
    for _ in range(2):
        hashed_df = hashed_df.withColumn("text", secrets.hash_plaintext("text"))
    digests = [hashlib.sha256(secret.encode()).hexdigest() for secret in plaintexts]
    assert_rows_equal(hashed_df, [(text,) for text in unchanged + digests])
