"""Build accounts from upserts and settle balance-checked transfers between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablewarden.frames import Tables
from tablewarden.operators.dedup import get_last_per_key, with_group_row_number
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.sequential import DEFAULT_SLICE_CONFIG, SliceConfig
from tablewarden.operators.transfers import (
    evaluate_first_transfers,
    evaluate_transfers_in_order,
    evaluate_transfers_in_rounds,
    post,
    filter_valid_transfers,
)
from tablewarden.plans.changes.log import filter_committed
from tablewarden.schema.logs import ACCOUNT_ENTRIES, ACCOUNTS
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

# State tables persisted between runs of round-based settlement.
_BALANCES = "account_balances"
_DEFERRED = "deferred_transfers"
_REFUSED = "refused_transfers"


def account_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge committed upserts into `accounts` (last write wins), creating the table if needed.

    Returns the upserted accounts, each with its `statement_count`.
    """
    out = get_output_store(spark, out_dir)
    upserts = _read_account_statements(
        TableStore(spark, data_dir), "upsert", "holder", "balance"
    ).distinct()
    latest = materialize(
        get_last_per_key(
            upserts, ACCOUNTS.key, "seq", expr("count(*) AS statement_count")
        )
    ).withColumnRenamed("seq", "last_seq")
    versions = out.read_or_empty(ACCOUNTS).union(latest.select(*ACCOUNTS.columns))
    out.write(ACCOUNTS.name, get_last_per_key(versions, ACCOUNTS.key, "last_seq"))
    return latest.drop("last_seq")


def account_transfer_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Settle each payer's first transfer against the opening balances.

    Writes `account_balances`, `refused_transfers`, and the payers' remaining transfers as
    `deferred_transfers`. `continue_transfer_rounds` resumes from these tables.
    """
    accounts, transfers = _read_accounts_and_transfers(TableStore(spark, data_dir))
    evaluated = materialize(evaluate_first_transfers(transfers, accounts))
    attempted = evaluated.selectExpr(*transfers.columns, "1L AS round", "passed")
    tables = _build_next_state(_build_initial_state(accounts, transfers), attempted)
    return (
        get_output_store(spark, out_dir)
        .write_all(tables)[_BALANCES]
        .select("account_id", "opening_balance", "paid", "received", "closing_balance")
        .join(evaluated.select("account_id", "deferred_count"), "account_id", "left")
        .fillna({"deferred_count": 0})
    )


def account_transfer_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_round: int | None = None,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Settle transfers in rounds, up to `last_round` or until none remain.

    Round n checks each payer's n-th transfer against the balance at the start of that round. Writes
    the same tables as `account_transfer_batch`, which runs only the first round.
    """
    state = _build_initial_state(
        *_read_accounts_and_transfers(TableStore(spark, data_dir))
    )
    return _run_transfer_rounds(
        state, get_output_store(spark, out_dir), last_round, slicing
    )


def continue_transfer_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_round: int | None = None,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Resume from the balances and deferred transfers that a previous run wrote to `data_dir`.

    `last_round` counts from the first round of the first run, so reruns are idempotent.
    """
    db = TableStore(spark, data_dir)
    state = {name: db.read(name) for name in (_BALANCES, _DEFERRED, _REFUSED)}
    return _run_transfer_rounds(
        state, get_output_store(spark, out_dir), last_round, slicing
    )


def account_transfers_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Settle all transfers sequentially, checking each against the payer's running balance.

    Writes `settled_balances`, and the rejected transfers as `unsettled_transfers`.
    """
    accounts, transfers = _read_accounts_and_transfers(TableStore(spark, data_dir))
    evaluated = materialize(evaluate_transfers_in_order(transfers, accounts, slicing))
    tables = {
        "settled_balances": post(evaluated, accounts).drop("paid", "received"),
        "unsettled_transfers": evaluated.where("NOT passed").drop("passed"),
    }
    return get_output_store(spark, out_dir).write_all(tables)["settled_balances"]


def _build_initial_state(accounts: DataFrame, transfers: DataFrame) -> Tables:
    empty_attempts = transfers.limit(0).selectExpr(
        "*", "0L AS round", "false AS passed"
    )
    balances = post(empty_attempts, accounts).selectExpr(
        "*", "bigint(NULL) AS first_refused_round"
    )
    return {
        _BALANCES: balances,
        _DEFERRED: transfers,
        _REFUSED: empty_attempts.drop("passed"),
    }


def _run_transfer_rounds(
    state: Tables, out: TableStore, last_round: int | None, slicing: SliceConfig
) -> DataFrame:
    balances = state[_BALANCES]
    deferred = materialize(state[_DEFERRED])
    completed_rounds = balances.selectExpr(
        "account_id", "paid_count + refused_count AS rounds_done"
    )
    numbered = with_group_row_number(deferred, ["account_id"], ["seq"])
    scheduled = lookup_join(
        numbered, completed_rounds, "account_id", "inner", keys_from=deferred
    ).selectExpr(*deferred.columns, "rounds_done + row_no AS round")
    scheduled = materialize(
        scheduled if last_round is None else scheduled.where(col("round") <= last_round)
    )
    opening_balances = balances.selectExpr(
        "account_id", "closing_balance AS opening_balance"
    )
    attempted = materialize(
        evaluate_transfers_in_rounds(scheduled, opening_balances, slicing)
    )
    return out.write_all(_build_next_state(state, attempted))[_BALANCES].drop(
        "paid", "received"
    )


def _build_next_state(state: Tables, attempted: DataFrame) -> Tables:
    """Return the three state tables after posting the attempted transfers.

    `attempted` is a subset of the deferred transfers, with `round` and `passed` columns added.
    """
    balances = state[_BALANCES]
    rejected = attempted.where("NOT passed").drop("passed")
    opening_balances = balances.selectExpr(
        "account_id", "closing_balance opening_balance", "struct(*) old"
    )
    first_rejections = rejected.groupBy("account_id").agg(F.min("round").alias("round"))
    posted = post(attempted, opening_balances).join(
        first_rejections, "account_id", "left"
    )
    return {
        _BALANCES: posted.selectExpr(
            "account_id",
            "old.opening_balance",
            *(f"old.{name} + {name} AS {name}" for name in ("paid", "received")),
            "closing_balance",
            *(
                f"old.{name} + {name} AS {name}"
                for name in ("paid_count", "refused_count")
            ),
            "least(old.first_refused_round, round) AS first_refused_round",
        ),
        _DEFERRED: state[_DEFERRED].join(attempted, "seq", "left_anti"),
        _REFUSED: state[_REFUSED].unionByName(rejected),
    }


def _read_account_statements(db: TableStore, op: str, *columns: str) -> DataFrame:
    entries = filter_committed(db.read(ACCOUNT_ENTRIES)).where(f"op = '{op}'")
    return entries.select("seq", "account_id", *columns)


def _read_accounts_and_transfers(db: TableStore) -> tuple[DataFrame, DataFrame]:
    """Return the accounts with their latest upserted balances, and valid transfers between them."""
    latest_upserts = get_last_per_key(
        _read_account_statements(db, "upsert", "balance"), ACCOUNTS.key, "seq"
    )
    accounts = materialize(
        latest_upserts.selectExpr("account_id", "balance AS opening_balance")
    )
    transfers = _read_account_statements(db, "transfer", "payee_id", "amount")
    return accounts, filter_valid_transfers(transfers, accounts).distinct()
