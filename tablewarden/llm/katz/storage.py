"""Save and load fitted language models, and unpack their tables into plain rows."""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.katz.model import (
    CONTEXTS,
    NGRAMS,
    KatzModel,
    NgramLevel,
    Sharding,
    UnigramModel,
)
from tablewarden.llm.katz.tables import (
    UNITS_PER_COUNT,
    Discounts,
    Hot,
    WordIdColumns,
    ShardLayout,
    compute_backoff_weights,
)
from tablewarden.llm.katz.vocabulary import Vocabulary, WordCounts
from tablewarden.llm.parcels import map_messages, unpack_messages
from tablewarden.sources.store import TableStore


def save_model(model: KatzModel, path: str) -> None:
    """Write `vocabulary`, one `order_<n>` table per order and the small `parameters` table together."""
    spark = model.vocabulary.table.sparkSession
    unigrams = model.unigrams
    parameters = {
        "unigrams": unigrams,
        "levels": model.levels,
        "sharding": asdict(model.sharding),
    }
    parameters_json = json.dumps(parameters, default=np.ndarray.tolist)
    TableStore(spark, path).write_all(
        {
            "vocabulary": model.vocabulary.table,
            "parameters": create_local_dataframe(
                spark, [(parameters_json,)], "json string"
            ),
            **{
                f"order_{level.order}": table
                for level, table in zip(model.levels, model.tables)
            },
        }
    )


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a model that `save_model` wrote to `path`."""
    tables = TableStore(spark, path)
    parameters = json.loads(tables.read("parameters").first().json)

    def to_arrays(lists: list[list[int]]) -> Iterator[np.ndarray]:
        return (np.array(values, np.int64) for values in lists)

    def to_hot_keys(keys: list[int], shard_counts: list[int]) -> Hot:
        return Hot(np.array(keys, np.uint64), np.array(shard_counts, np.int64))

    counts, discounts, total, reserved = parameters["unigrams"]
    unigrams = UnigramModel(
        WordCounts(*to_arrays(counts)),
        Discounts(*to_arrays(discounts)),
        total,
        reserved,
    )
    levels = [
        NgramLevel(
            order,
            ShardLayout(n_shards, to_hot_keys(*hot_contexts), to_hot_keys(*hot_ngrams)),
            Discounts(*to_arrays(level_discounts)),
        )
        for order, (n_shards, hot_contexts, hot_ngrams), level_discounts in parameters[
            "levels"
        ]
    ]
    return KatzModel(
        Vocabulary(tables.read("vocabulary"), unigrams.counts),
        unigrams,
        levels,
        [tables.read(f"order_{level.order}") for level in levels],
        Sharding(**parameters["sharding"]),
    )


def gram_rows(model: KatzModel, order: int) -> DataFrame:
    """Return one row per n-gram of `order`, with `word_ids`, raw `count` and `discounted` count."""
    discounts = model.levels[order - 2].discounts

    def to_columns(message: pa.Table) -> dict:
        *ids, counts = unpack_messages(message, NGRAMS, order + 1)
        discounted = discounts.kept(counts) / UNITS_PER_COUNT
        return {
            "word_ids": _to_list_array(ids),
            "count": counts,
            "discounted": discounted,
        }

    return _unpack_model_table(
        model, order, NGRAMS, to_columns, "count long, discounted double"
    )


def context_rows(model: KatzModel, order: int) -> DataFrame:
    """Return one row per context of `order`, with `word_ids`, denominator `total` and `backoff`."""

    def to_columns(message: pa.Table) -> dict:
        columns = unpack_messages(message, CONTEXTS, order + 3)
        ids = columns[: order - 1]
        sums = columns[order - 1 :]
        return {
            "word_ids": _to_list_array(ids),
            "total": sums[0],
            "backoff": compute_backoff_weights(*sums),
        }

    return _unpack_model_table(
        model, order, CONTEXTS, to_columns, "total long, backoff double"
    ).distinct()


def _unpack_model_table(
    model: KatzModel,
    order: int,
    kind: str,
    to_columns: Callable[[pa.Table], dict],
    value_schema: str,
) -> DataFrame:
    schema = f"word_ids array<long>, {value_schema}"
    return map_messages(
        model.tables[order - 2],
        kind,
        lambda message: pa.table(to_columns(message)),
        schema,
    )


def _to_list_array(ids: WordIdColumns) -> pa.ListArray:
    flat_ids = np.column_stack(ids).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat_ids) + 1, len(ids), np.int32), flat_ids
    )
