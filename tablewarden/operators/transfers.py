"""Balance-checked transfers: each is applied in full if the payer has enough funds, or rejected.

Accounts have `account_id` and `opening_balance`. Transfers have a unique `seq`, the payer's
`account_id`, a `payee_id` and an `amount`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewarden.frames import union_all
from tablewarden.operators.dedup import get_first_per_key
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.operators.sequential import (
    DEFAULT_SLICE_CONFIG,
    SliceConfig,
    process_sequentially,
    sum_of_changes,
)
from tablewarden.sources.scratch import materialize


def filter_valid_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep transfers of a positive amount between two different accounts with non-null balances."""
    valid_accounts = accounts.where("opening_balance IS NOT NULL").select("account_id")
    valid_df = transfers.where("amount > 0 AND account_id != payee_id")
    for key_col in ("account_id", "payee_id"):
        valid_df = lookup_join(
            valid_df,
            valid_accounts.toDF(key_col),
            key_col,
            "left_semi",
            keys_from=transfers,
        )
    return valid_df


def evaluate_first_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each payer's first transfer, with `passed` based only on the opening balance.

    `deferred_count` is the number of later transfers from the same payer.
    """
    first_transfers = get_first_per_key(
        transfers, ["account_id"], "seq", expr("count(*) - 1 deferred_count")
    )
    return first_transfers.join(accounts, "account_id").selectExpr(
        *first_transfers.columns, "opening_balance >= amount AS passed"
    )


def evaluate_transfers_in_order(
    transfers: DataFrame,
    accounts: DataFrame,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Return every transfer, with `passed` based on the payer's balance after all earlier ones.

    An account whose opening balance covers all its outgoing transfers is never rejected, so its
    balance isn't tracked. Only transfers from or to the remaining, at-risk accounts have to be
    processed sequentially.
    """

    def apply_transfer(
        payer_balance: int | None, payee_balance: int | None, cents: int
    ) -> tuple[int | None, ...]:
        if payer_balance is not None and payer_balance < cents:
            return payer_balance, payee_balance
        return None if payer_balance is None else payer_balance - cents, (
            None if payee_balance is None else payee_balance + cents
        )

    events = materialize(
        transfers.selectExpr(
            "seq",
            "account_id AS source",
            "payee_id AS target",
            "bigint(amount * 100) AS argument",
        )
    )
    balances = accounts.selectExpr(
        "account_id AS key", "bigint(opening_balance * 100) AS state"
    )
    outgoing_totals = events.groupBy("source").sum("argument").toDF("key", "ordered")
    at_risk_balances = materialize(
        balances.join(outgoing_totals, "key").where("state < ordered").drop("ordered")
    )

    flagged_df = events
    for key_col in ("source", "target"):
        flagged_df = with_membership_flag(
            flagged_df,
            key_col,
            at_risk_balances.select("key"),
            f"tight_{key_col}",
            events,
        )
    is_at_risk = "tight_source OR tight_target"
    at_risk_events = flagged_df.where(is_at_risk).select(*events.columns)
    processed_df = process_sequentially(
        at_risk_events, at_risk_balances, apply_transfer, sum_of_changes(), slice_config
    )
    return union_all(
        [processed_df, flagged_df.where(f"NOT ({is_at_risk})")]
    ).selectExpr(
        "seq",
        "source AS account_id",
        "target AS payee_id",
        f"cast(argument * 0.01 AS {dict(transfers.dtypes)['amount']}) AS amount",
        "source_state IS NULL OR source_state >= argument AS passed",
    )


def evaluate_transfers_in_rounds(
    transfers: DataFrame,
    accounts: DataFrame,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Return every transfer, with `passed` based on the payer's balance as its `round` starts.

    A payer has at most one transfer per round, and there may be as many rounds as transfers. To
    avoid looping over rounds, each transfer is split into two legs in one ordered log: from the
    payer to the payer's escrow account and, after all debits in that round, from escrow to payee.
    """
    legs = transfers.selectExpr(
        "amount",
        """stack(2,
            struct(round, 1 AS leg, seq), 'own ' || account_id, 'escrow ' || account_id,
            struct(round, 2 AS leg, seq), 'escrow ' || account_id, 'own ' || payee_id
        ) AS (seq, account_id, payee_id)""",
    )
    # If a payer can cover all its transfers, give its escrow the same balance so neither is tracked.
    outgoing_totals = transfers.groupBy("account_id").agg(
        F.sum("amount").alias("ordered")
    )
    subaccounts = accounts.join(outgoing_totals, "account_id", "left").selectExpr(
        """stack(2,
            'own ' || account_id, opening_balance,
            'escrow ' || account_id, if(opening_balance >= ordered, opening_balance, 0BD)
        ) AS (account_id, opening_balance)"""
    )
    debits = (
        evaluate_transfers_in_order(legs, subaccounts, slice_config)
        .where("seq.leg = 1")
        .select("seq.seq", "passed")
    )
    return transfers.join(debits, "seq")


def post(evaluated_transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `paid`, `received`, `closing_balance`, `paid_count` and `refused_count` to accounts.

    Each debit and its credit come from the same row of `evaluated_transfers`, so the total balance
    is preserved.
    """
    legs = evaluated_transfers.selectExpr(
        "passed",
        "amount",
        "stack(2, account_id, true, payee_id, false) AS (account_id, pays)",
    )
    totals = legs.groupBy("account_id").agg(
        expr("sum(amount) FILTER (WHERE passed AND pays) AS paid"),
        expr("sum(amount) FILTER (WHERE passed AND NOT pays) AS received"),
        expr("count_if(pays AND passed) AS paid_count"),
        expr("count_if(pays AND NOT passed) AS refused_count"),
    )
    return accounts.join(totals, "account_id", "left").selectExpr(
        *accounts.columns,
        "cast(coalesce(paid, 0) AS decimal(38,2)) AS paid",
        "cast(coalesce(received, 0) AS decimal(38,2)) AS received",
        "cast(opening_balance - coalesce(paid, 0) + coalesce(received, 0) AS decimal(38,2))"
        " AS closing_balance",
        "coalesce(paid_count, 0) AS paid_count",
        "coalesce(refused_count, 0) AS refused_count",
    )
