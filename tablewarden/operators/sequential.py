"""Stateful processing of an ordered log in which each event reads and updates two keys.

A transfer with a balance check is the typical case: its outcome depends on every earlier transfer
into and out of the account, and those depend on other accounts. Such a log cannot be partitioned
by key, so it is split by time into slices with a fixed number of events.

A batch of slices runs speculatively in parallel from estimated opening states. The resulting
per-key changes refine the opening states of later slices, and any slice whose opening states
changed is rerun until the batch converges. This fixed point equals the serial result: the first
slice has correct opening states, and so does any slice once all preceding slices do.

The number of iterations follows the longest chain of outcomes that invalidate one another across
slices, which is usually short. In the worst case, such as a hot account whose balance stays near
zero, only one slice converges per iteration. An iteration that makes little progress therefore
reduces the parallelism of later ones, and such a batch ends up running one slice at a time, after
about two wasted runs per slice.

Each task holds one slice, so a key with a third of all events uses no more memory than any other.

If a log does split into groups with disjoint keys, `process_sequentially_by_group` partitions it
by group. Those slices are independent, so each runs once.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, max_by, struct, when
from pyspark.sql.types import StructField, StructType

from tablewarden.frames import union_all
from tablewarden.operators.ordering import with_row_number
from tablewarden.sources.scratch import release_materialized, materialize

log = logging.getLogger(__name__)

_SLICES_PER_CORE = 4

# Groups are hash-partitioned into slices. A low mean fill ratio leaves headroom for uneven groups.
_MEAN_FILL_RATIO = 0.25

# If an iteration leaves more than this fraction of the incorrect opening states, later iterations
# run fewer slices.
_STALL_THRESHOLD = 0.75
_NARROWING_FACTOR = 16

# Maps an event's (source state, target state, argument) to (new source state, new target state).
StepFunction = Callable[[Any, Any, Any], tuple[Any, Any]]


@dataclass(frozen=True)
class SliceConfig:
    """The maximum number of `events` per task and the number of slices per batch (`at_once`).

    Neither setting affects the result. By default a batch has a few slices per core.
    """

    events: int = 100_000
    at_once: int | None = None


DEFAULT_SLICE_CONFIG = SliceConfig()


def sum_of_changes() -> Column:
    """Return the opening rule for additive state: the initial state plus all preceding deltas."""
    preceding_delta = F.sum(col("closing") - col("opening")).over(
        _preceding_slices_window()
    )
    return col("initial") + coalesce(preceding_delta, lit(0))


def latest_change() -> Column:
    """Return the opening rule for overwritten state: the last slice to change the key sets it."""
    change = expr("if(closing <=> opening, NULL, struct(closing))")
    latest = last(change, ignorenulls=True).over(_preceding_slices_window())
    return when(latest.isNull(), col("initial")).otherwise(latest["closing"])


def process_sequentially(
    events: DataFrame,
    states: DataFrame,
    step_func: StepFunction,
    opening_rule: Column,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Process events in order, adding the `source_state` and `target_state` before each event.

    Args:
        events: a unique `seq`, the keys `source` and `target` (which may be equal but not null)
            and an `argument` for the step function. Other columns are passed through.
        states: the initial `state` of each `key`. Missing keys start as null.
        step_func: the state transition applied for each event. It runs on the executors.
        opening_rule: `sum_of_changes()` or `latest_change()`.
        slice_config: how the log is split into slices and batches.
    """
    sliced_df = with_row_number(events, ["seq"], "_place").selectExpr(
        "*", f"(_place - 1) DIV {slice_config.events} AS slice"
    )
    last_slice = sliced_df.selectExpr("coalesce(max(slice), 0)").first()[0]
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    batch_size = slice_config.at_once or _SLICES_PER_CORE * num_cores
    if last_slice >= batch_size:
        # Materialize the slice number so that each batch reads only its own files.
        sliced_df = materialize(sliced_df)
        last_use_df = (
            _keys_by_slice(sliced_df)
            .groupBy("key")
            .agg(F.max("slice").alias("last_use"))
        )
        states = materialize(last_use_df.join(states, "key", "left"))

    batch_states = []
    for first_slice in range(0, last_slice + 1, batch_size):
        if batch_states:
            previous_states = states
            states = _carry_forward_states(states, batch_states[-1], first_slice)
            release_materialized(previous_states)
        batch_df = sliced_df.where(
            col("slice").between(first_slice, first_slice + batch_size - 1)
        )
        pending_slices = range(first_slice, min(first_slice + batch_size, last_slice))
        batch_states.append(
            _converge_slice_states(
                batch_df, states, step_func, opening_rule, pending_slices
            )
        )
    return _run_slices(
        sliced_df, union_all(batch_states), step_func, emit_events=True
    ).drop("slice", "_place")


def process_sequentially_by_group(
    events: DataFrame,
    group_col: str,
    states: DataFrame,
    step_func: StepFunction,
    opening_rule: Column,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Process events like `process_sequentially`, running independent groups in parallel.

    All events on a key must have the same `group_col` value, which may be null. Whole groups are
    hash-partitioned into slices that each run once. Only slices too large for one task, such as
    those with a hot key, are split by time and iterated to convergence.
    """
    events = materialize(events)
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        num_cores, math.ceil(events.count() / (_MEAN_FILL_RATIO * slice_config.events))
    )
    sliced_df = events.selectExpr(
        "*", "seq AS _place", f"pmod(xxhash64({group_col}), {num_slices}) AS slice"
    )
    oversized_slices = (
        sliced_df.groupBy("slice")
        .count()
        .where(f"count > {slice_config.events}")
        .collect()
    )
    is_oversized = col("slice").isin([row.slice for row in oversized_slices])

    within_limit_df = sliced_df.where(~is_oversized)
    opening_states = (
        _keys_by_slice(within_limit_df).distinct().join(states, "key", "left")
    )
    slice_states = opening_states.selectExpr("slice", "key", "state AS opening")
    processed_df = _run_slices(
        within_limit_df, slice_states, step_func, emit_events=True
    ).drop("slice", "_place")
    if not oversized_slices:
        return processed_df
    oversized_df = sliced_df.where(is_oversized).drop("slice", "_place")
    return processed_df.unionByName(
        process_sequentially(
            oversized_df, states, step_func, opening_rule, slice_config
        )
    )


def _keys_by_slice(events: DataFrame) -> DataFrame:
    return events.selectExpr("slice", "explode(array(source, target)) AS key")


def _carry_forward_states(
    states: DataFrame, slice_states: DataFrame, first_slice: int
) -> DataFrame:
    """Return the states after a batch, keeping only keys still used from `first_slice` onward."""
    closing_states = slice_states.groupBy("key").agg(
        max_by(struct("closing"), "slice").alias("after")
    )
    active_states = states.where(f"last_use >= {first_slice}").join(
        closing_states, "key", "left"
    )
    state_sql = "if(after IS NULL, state, after.closing) AS state"
    return materialize(active_states.selectExpr("key", "last_use", state_sql))


def _converge_slice_states(
    events: DataFrame,
    states: DataFrame,
    step_func: StepFunction,
    opening_rule: Column,
    pending_slices: range,
) -> DataFrame:
    """Iterate a batch to a fixed point and return each key's `opening` and `closing` per slice.

    `pending_slices` excludes the last slice of the log, as nothing depends on its closing states.
    """
    initial_estimates = [
        f"state AS {name}" for name in ("initial", "opening", "closing", "better")
    ]
    slice_states = _keys_by_slice(events).distinct().join(states, "key", "left")
    slice_states = slice_states.selectExpr("slice", "key", *initial_estimates)

    def apply_corrections(df: DataFrame) -> DataFrame:
        return df.withColumn("opening", col("better")).drop("better")

    stale_slices = list(pending_slices)
    parallelism = len(pending_slices)
    previous_mismatches = math.inf
    while stale_slices:
        log.info("Running %d slices", len(stale_slices[:parallelism]))
        is_scheduled = col("slice").isin(stale_slices[:parallelism])
        opening_states = apply_corrections(slice_states.where(is_scheduled))
        rerun_states = _run_slices(
            events.where(is_scheduled), opening_states, step_func, emit_events=False
        )
        updated_states = rerun_states.union(
            slice_states.where(~is_scheduled).drop("better")
        ).withColumn("better", opening_rule)
        previous_states = slice_states
        slice_states = materialize(updated_states)
        release_materialized(previous_states)

        # The collect returns at most one row per slice in the batch.
        mismatched_df = slice_states.where(
            f"NOT (better <=> opening) AND slice < {pending_slices.stop}"
        )
        mismatch_counts = dict(mismatched_df.groupBy("slice").count().collect())
        if sum(mismatch_counts.values()) > _STALL_THRESHOLD * previous_mismatches:
            parallelism = math.ceil(parallelism / _NARROWING_FACTOR)
        stale_slices = sorted(mismatch_counts)
        previous_mismatches = sum(mismatch_counts.values())
    return apply_corrections(slice_states)


def _run_slices(
    events: DataFrame,
    slice_states: DataFrame,
    step_func: StepFunction,
    emit_events: bool,
) -> DataFrame:
    """Run each slice from its opening states.

    Return the events with their pre-event states if `emit_events` is set, otherwise `slice_states`
    with updated closing states.
    """

    def run_slice(event_table: pa.Table, state_table: pa.Table) -> pa.Table:
        state_type = state_table["opening"].type
        state = dict(
            zip(
                state_table["key"].to_pylist(),
                state_table["opening"].to_pylist(),
                strict=True,
            )
        )
        event_table = event_table.sort_by("_place")
        source_states, target_states = [], []
        columns = (
            event_table[name].to_pylist() for name in ("source", "target", "argument")
        )
        for source, target, argument in zip(*columns, strict=True):
            source_states.append(state[source])
            target_states.append(state[target])
            state[source], state[target] = step_func(
                state[source], state[target], argument
            )
        if emit_events:
            event_table = event_table.append_column(
                "source_state", pa.array(source_states, state_type)
            )
            return event_table.append_column(
                "target_state", pa.array(target_states, state_type)
            )
        closing_states = pa.array(list(state.values()), state_type)
        return state_table.drop_columns("closing").append_column(
            "closing", closing_states
        )

    state_type = slice_states.schema["opening"].dataType
    state_fields = [
        StructField("source_state", state_type),
        StructField("target_state", state_type),
    ]
    schema = (
        StructType([*events.schema, *state_fields])
        if emit_events
        else slice_states.schema
    )
    # toDF gives the states their own slice column; Spark rejects one shared by both cogroup sides.
    cogrouped = events.groupBy("slice").cogroup(
        slice_states.toDF(*slice_states.columns).groupBy("slice")
    )
    return cogrouped.applyInArrow(run_slice, schema.toNullable())


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
