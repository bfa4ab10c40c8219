"""Tests for account upserts and balance-checked transfers."""

import logging
from decimal import Decimal

import pytest

from tablewarden.operators.sequential import (
    SliceConfig,
    latest_change,
    process_sequentially,
)
from tablewarden.plans.changes.accounts import (
    account_transfer_batch,
    account_transfer_rounds,
    account_transfers_in_order,
    account_upsert,
    continue_transfer_rounds,
)
from tests.support.compare import assert_rows_equal
from tests.support.serial import settle_in_rounds, settle_transfers
from tests.support.tables import NOON


def upsert(seq, account_id, balance, holder=None):
    return (seq, NOON, "upsert", "commit", account_id, holder, Decimal(balance))


def transfer(seq, payer, payee, amount, outcome="commit"):
    return (seq, NOON, "transfer", outcome, payer, None, None, payee, Decimal(amount))


@pytest.mark.parametrize(
    ("data", "slicing"),
    [
        ("sample_dir", SliceConfig()),
        ("awkward_dir", SliceConfig(25, at_once=3)),
        ("empty_dir", SliceConfig()),
    ],
)
def test_ordered_transfers_match_serial_reference(request, spark, out, data, slicing):
    data_dir = request.getfixturevalue(data)
    expected_accounts, expected_rejections = settle_transfers(data_dir)

    result_df = account_transfers_in_order(
        spark, data_dir, out.root.path, slicing=slicing
    )

    assert_rows_equal(result_df, expected_accounts)
    assert_rows_equal(
        out.read("unsettled_transfers").select("seq"),
        [(seq,) for seq in expected_rejections],
    )


def test_chained_transfers_propagate_across_slices(spark, database):
    accounts = [
        upsert(account_id, account_id, 0 if account_id else 10)
        for account_id in range(7)
    ]
    transfers = [
        transfer(100 + account_id, account_id, account_id + 1, 10)
        for account_id in range(6)
    ]
    data_dir = database(account_entries=accounts + transfers)

    result_df = account_transfers_in_order(
        spark, data_dir, slicing=SliceConfig(events=2)
    )

    funded_df = result_df.where("closing_balance != 0")
    assert_rows_equal(funded_df.select("account_id", "closing_balance"), [(6, 10)])


def test_batch_defers_later_transfers_and_ignores_incoming_funds(spark, database, out):
    entries = [
        *(upsert(1, 1, 10_000), upsert(2, 2, 0)),
        transfer(3, 1, 2, 9_999, outcome="rollback"),
        *(transfer(4, 1, 2, 1_000), transfer(5, 2, 1, 500), transfer(6, 1, 2, 1)),
    ]

    result_df = account_transfer_batch(
        spark, database(account_entries=entries), out.root.path
    )

    assert_rows_equal(
        result_df, [(1, 10_000, 1_000, 0, 9_000, 1), (2, 0, 0, 1_000, 1_000, 0)]
    )
    assert_rows_equal(out.read("deferred_transfers").select("seq"), [(6,)])


def test_upserts_merge_into_existing_table_regardless_of_batch_order(
    spark, database, out
):
    first_batch_dir = database(
        account_entries=[upsert(1, 1, 5, "Ann"), upsert(2, 2, 7, "Bo")]
    )
    second_batch_dir = database(account_entries=[upsert(3, 1, 9)])

    for data_dir in (first_batch_dir, second_batch_dir, first_batch_dir):
        account_upsert(spark, data_dir, out.root.path)

    assert_rows_equal(out.read("accounts"), [(1, None, 9, 3), (2, "Bo", 7, 2)])


def test_dependent_slices_average_at_most_three_runs_each(spark, caplog):
    def update_rolling_hash(state, _, argument):
        return ((state * 31 + argument) % 1009,) * 2

    events_df = spark.range(64).selectExpr(
        "id AS seq", "0 AS source", "0 AS target", "id AS argument"
    )
    states_df = spark.range(1).selectExpr("0 AS key", "id AS state")
    with caplog.at_level(logging.INFO, "tablewarden"):
        result_df = process_sequentially(
            events_df,
            states_df,
            update_rolling_hash,
            latest_change(),
            SliceConfig(4, at_once=16),
        )

    expected = [(0, 0)]
    for seq in range(63):
        expected.append((seq + 1, update_rolling_hash(expected[-1][1], None, seq)[0]))
    assert_rows_equal(result_df.select("seq", "source_state"), expected)
    assert 15 < sum(record.args[0] for record in caplog.records) <= 3 * 16


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_transfer_rounds_match_serial_reference(request, spark, out, data):
    data_dir = request.getfixturevalue(data)
    expected_accounts, expected_rejections = settle_in_rounds(data_dir)
    assert_rows_equal(
        account_transfer_rounds(spark, data_dir, out.root.path), expected_accounts
    )
    assert_rows_equal(
        out.read("refused_transfers").select("seq", "round"), expected_rejections
    )


def test_resuming_rounds_from_batch_is_idempotent(spark, awkward_dir, out):
    expected_accounts, expected_rejections = settle_in_rounds(awkward_dir)
    output_dir = out.root.path
    account_transfer_batch(spark, awkward_dir, output_dir)
    for last_round in (3, None, None):
        result_df = continue_transfer_rounds(
            spark, output_dir, output_dir, last_round=last_round
        )
        assert out.read("deferred_transfers").isEmpty() == (last_round is None)
    assert_rows_equal(result_df, expected_accounts)
    assert_rows_equal(
        out.read("refused_transfers").select("seq", "round"), expected_rejections
    )


def test_incoming_funds_become_available_in_next_round(spark, database):
    transfers = [transfer(3, 1, 2, 10), transfer(4, 2, 1, 4), transfer(5, 2, 1, 7)]
    data_dir = database(account_entries=[upsert(1, 1, 10), upsert(2, 2, 0), *transfers])
    accounts_df = account_transfer_rounds(spark, data_dir)
    assert_rows_equal(accounts_df, [(1, 10, 7, 1, 0, None), (2, 0, 3, 1, 1, 1)])
