"""Quality rules with adaptive thresholds per language and source.

Text counts are computed in a single pass. Each metric gets a quantile sketch per language and
source, and its quartiles define outlier thresholds (Tukey fences). A group with too few documents
falls back to the thresholds of its language, or of the whole corpus, computed from merged sketches.
The thresholds are then joined to the documents.

Unlike a fixed percentile cutoff, these thresholds drop nothing from a group without outliers.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tablewarden.llm import quantiles
from tablewarden.llm.arrays import find_known_hashes, mix_hash, find_run_starts
from tablewarden.llm.corpus import store, sanitized_text
from tablewarden.llm.words import (
    Words,
    count_distinct_per_row,
    split_lines,
    split_words,
    iter_text_blocks,
    hash_word_windows,
)
from tablewarden.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Base rule: a text with fewer words or more repetition fails, regardless of its group's thresholds.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letter_words",
    "n_echoes",
)


class QualityMetric(NamedTuple):
    """A ratio of two counts, and the `sides` on which an outlier is a violation.

    `min_spread` is a lower bound on the interquartile range (IQR). Without it, a metric that is 0
    for most texts would reject every text with a nonzero value.
    """

    name: str
    count: str
    per: str
    sides: str
    min_spread: float

    @property
    def value(self) -> Column:
        """The ratio, which is null for a text without words."""
        return try_divide(self.count, self.per)


DEFAULT_METRICS = (
    QualityMetric("word_length", "word_chars", "n_words", "both", 0.6),
    QualityMetric("symbols", "n_symbols", "n_words", "high", 0.025),
    QualityMetric("duplicate_lines", "n_dup_lines", "n_lines", "high", 0.125),
    QualityMetric("repeated_words", "n_repeat_words", "n_words", "high", 0.075),
    QualityMetric("upper_case_words", "n_upper_words", "n_words", "high", 0.075),
    QualityMetric("words_with_letters", "n_letter_words", "n_words", "low", 0.075),
    QualityMetric("echoed_words", "n_echoes", "n_words", "high", 0.075),
)


def apply_quality_rules(
    docs_df: DataFrame,
    metrics: Sequence[QualityMetric] = DEFAULT_METRICS,
    iqr_multiplier: float = 4.0,
    min_group: int = 30,
) -> DataFrame:
    """Evaluate the rules on each row of `doc_id`, `text`, `lang` and `source`, ignoring other columns.

    A null text counts as having no words. Such texts fail the base rule and don't affect the
    thresholds. A null language or source forms its own group. Duplicate rows are all evaluated and
    counted, and a value equal to its threshold passes.

    Returns:
        The `COUNT_COLUMNS`, `base_failed`, `broken_rules` (the names of the metrics outside their
        thresholds), and `kept`, which is true if the row passes all rules.
    """
    counts_df = store(with_text_counts(docs_df))
    return apply_thresholds(
        counts_df,
        fit_thresholds(counts_df, metrics, iqr_multiplier, min_group),
        metrics,
    )


def with_text_counts(docs_df: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS`, keeping `doc_id`, `lang` and `source`."""
    key_schema = docs_df.select("doc_id", "lang", "source").schema
    schema = StructType(
        [*key_schema, *(StructField(name, LongType()) for name in COUNT_COLUMNS)]
    )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            counts = compute_text_counts(block["text"], split_words(block["text"]))
            key_columns = {name: block[name] for name in key_schema.names}
            yield pa.record_batch(
                key_columns | {name: counts[name] for name in COUNT_COLUMNS}
            )

    return docs_df.select(*key_schema.names, sanitized_text()).mapInArrow(
        compute_partition_counts, schema.toNullable()
    )


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for a block of texts, evaluating each distinct word only once."""
    vocabulary = words.vocabulary
    lines = split_lines(texts)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    return {
        "n_words": words.per_row(),
        "word_chars": words.per_row(pc.utf8_length(vocabulary)),
        "n_symbols": words.per_row(
            pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": lines.per_row() - count_distinct_per_row(lines),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": lines.per_row(),
        "n_upper_words": words.per_row(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": words.per_row(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_echoes": np.bincount(
            words.rows[1:][repeats_previous], minlength=words.n_rows
        ),
    }


def fit_thresholds(
    counts_df: DataFrame,
    metrics: Sequence[QualityMetric],
    iqr_multiplier: float,
    min_group: int,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang`, `source` and `metric`. Null means unbounded.

    Each threshold lies `iqr_multiplier` times the IQR beyond the nearer quartile. Groups with fewer
    than `min_group` documents fall back to language or corpus quartiles, as recorded in `level`.
    """
    values_df = counts_df.select(
        "lang", "source", *(m.value.alias(m.name) for m in metrics)
    ).unpivot(["lang", "source"], None, "metric", "value")
    sketches_df = store(
        quantiles.build_sketches(values_df, ["metric", "lang", "source"], "value")
    )

    def estimate_quartiles(level: str, *keys: str) -> DataFrame:
        estimates_df = quantiles.estimate_quantiles(
            quantiles.merge(sketches_df, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        has_enough_docs = lit(level == "corpus") | (col("n") >= min_group)
        quartiles = when(has_enough_docs, struct(lit(level).alias("level"), "q1", "q3"))
        return estimates_df.select(
            struct(*keys).alias(level), quartiles.alias(f"in_{level}")
        )

    quartiles_df = (
        estimate_quartiles("group", "metric", "lang", "source")
        .select("group.*", "in_group")
        .join(
            estimate_quartiles("language", "metric", "lang"),
            expr("language = struct(metric, lang)"),
        )
        .join(estimate_quartiles("corpus", "metric"), expr("corpus = struct(metric)"))
        .selectExpr(
            "lang",
            "source",
            "metric",
            "coalesce(in_group, in_language, in_corpus) AS q",
        )
    )

    def get_metric_field(field: str) -> Column:
        pairs = (lit(item) for m in metrics for item in (m.name, getattr(m, field)))
        return create_map(*pairs)[col("metric")]

    margin = iqr_multiplier * greatest(
        expr("q.q3 - q.q1"), get_metric_field("min_spread")
    )
    return quartiles_df.select(
        "lang",
        "source",
        "metric",
        "q.level",
        when(get_metric_field("sides") != "high", col("q.q1") - margin).alias("low"),
        when(get_metric_field("sides") != "low", col("q.q3") + margin).alias("high"),
    )


def apply_thresholds(
    counts_df: DataFrame, thresholds_df: DataFrame, metrics: Sequence[QualityMetric]
) -> DataFrame:
    """Add `base_failed`, `broken_rules` and `kept`. Groups without thresholds use only the base rule."""
    group_key = struct("lang", "source").alias("group")
    bounds_by_metric = expr(
        "map_from_entries(collect_list(struct(metric, struct(low, high))))"
    )
    bounds_df = store(
        thresholds_df.groupBy(group_key).agg(bounds_by_metric.alias("fences"))
    )

    def flag_violation(metric: QualityMetric) -> Column:
        bounds = col("fences")[metric.name]
        return when(
            (metric.value < bounds["low"]) | (metric.value > bounds["high"]),
            metric.name,
        )

    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        lookup_join(counts_df.select("*", group_key), bounds_df, "group")
        .select(
            *counts_df.columns,
            expr(base_failed_sql).alias("base_failed"),
            array_compact(array(*map(flag_violation, metrics))).alias("broken_rules"),
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count, per row, the words covered by an n-gram that occurs more than once in that row."""
    starts, hashes = hash_word_windows(
        words, mix_hash(np.arange(len(words.vocabulary))), REPEAT_WINDOW
    )
    row_scoped_hashes = mix_hash(hashes) + words.rows[starts].astype(np.uint64)
    sorted_hashes = np.sort(row_scoped_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    repeated_windows, _ = find_known_hashes(
        duplicate_hashes[find_run_starts(duplicate_hashes)], row_scoped_hashes
    )
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts[repeated_windows] + offset] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_rows)
