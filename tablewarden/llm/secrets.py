"""Detect multi-part credentials using only Spark SQL.

Regex detectors find candidates, each with a role: identifier, secret or endpoint. A strong
candidate is reported on its own. A weak one, such as a short password, a username or an address,
is reported only if a candidate with a complementary role is nearby in the same scope. A blank line
or a section header such as `[production]` starts a new scope.

The scan shuffles only candidates, never texts. Its interval join splits each scope into bins as
wide as the linking distance and aggregates each bin to one interval per role, so it stays linear in
the number of candidates, even for a text that consists entirely of them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tablewarden.llm.corpus import (
    row_key,
    store,
    get_unique_column_name,
    sanitized_text,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex rule that finds leftmost non-overlapping matches, then filters them by length.

    A match's value is the capture `group`, which must end where the match ends. A match is dropped
    if its value is shorter than `min_length`, and is weak if it is shorter than `strong_from`.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"

DEFAULT_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=4,
        strong_from=12,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]+", min_length=18, strong_from=18),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", strong_from=16),
    Detector(
        "opaque_key",
        SECRET,
        rf"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{40}}(?!{_BASE64_CHAR_PATTERN}))(?=\D{{0,39}}\d)(?=.{{0,39}}[A-Z]).{{40}}",
    ),
    Detector("url_password", SECRET, r"(?<=://)[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        group=1,
        min_length=2,
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?<=://)(?:[^\s/@]++@)?([A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])(?::\d{1,5})?)",
        group=1,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host|server){_ASSIGNMENT_PATTERN}([\w-]++\.[\w.-]*\w)",
        group=1,
    ),
    Detector(
        "address",
        ENDPOINT,
        rf"(?=\d)(?<![\w.]){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?\w)",
    ),
)

_SCOPE_BREAK = Detector(
    "scope", None, r"\n[\t\r\x20]*+(?:\n|\[[\w .:-]++\](?=[\t\r\x20]*+\n))"
)
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, weak: boolean, value_start: long>>"


def find_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DEFAULT_DETECTORS,
    distance: int = 200,
) -> DataFrame:
    """Return the credential `spans` for each row of `doc_id` and `text`, ignoring other columns.

    Each span has a `start` and exclusive `end` in code points, a `kind`, a `weak` flag and a
    `value_start`, the offset after any label such as `password=`. Spans are sorted by start, then
    by detector order.

    A null or empty text has no spans. Every input row produces an output row, including duplicates
    and rows with a null ID.

    Args:
        distance: the maximum number of characters between two parts of one credential.
    """
    spans_df = _find_spans_by_row(
        docs_df.where(_may_contain_secret(detectors)), detectors, distance
    )
    empty_spans = array().cast(_SPANS_TYPE)
    joined_df = docs_df.select(row_key().alias("row")).join(spans_df, "row", "left")
    return joined_df.select("row.doc_id", coalesce("spans", empty_spans).alias("spans"))


def redact_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DEFAULT_DETECTORS,
    distance: int = 200,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span's value with `mask`, merging overlapping values. Everything else is unchanged.

    Only texts that match a secret pattern are joined with their spans. The rest bypass the join, so
    the full corpus is never shuffled.
    """
    flagged_df = store(docs_df.where(_may_contain_secret(detectors)))
    row_col = get_unique_column_name(docs_df, "row")
    spans_col = get_unique_column_name(docs_df, "spans")
    merged_spans_df = _merge_overlapping_spans(
        _find_spans_by_row(flagged_df, detectors, distance)
    ).toDF(row_col, spans_col)

    def mask_spans(characters: Column) -> Column:
        # Slice a character array so that the cost doesn't grow with the span's offset in the text.
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        gap_starts = array_prepend(col(spans_col)["end"].cast("array<int>"), 0)
        gap_ends = array_append(
            col(spans_col)["start"].cast("array<int>"), size(characters)
        )
        return array_join(zip_with(gap_starts, gap_ends, slice_text), mask)

    redacted_text = transform(array(split(sanitized_text(), "")), mask_spans)[0]
    return (
        flagged_df.join(merged_spans_df, row_key() == col(row_col), "left")
        .withColumn(
            "text", when(isnull(spans_col), col("text")).otherwise(redacted_text)
        )
        .drop(row_col, spans_col)
        .union(docs_df.where(~_may_contain_secret(detectors)))
    )


def _may_contain_secret(detectors: Sequence[Detector]) -> Column:
    """Build a prefilter for texts that can have spans, which requires a strong candidate or a secret."""
    prefilter_detectors = [
        d for d in detectors if d.role == SECRET or d.strong_from is not None
    ]
    conditions = (
        col("text").rlike(detector.pattern) for detector in prefilter_detectors
    )
    return isnotnull("text") & reduce(or_, conditions, lit(False))


def _find_spans_by_row(
    docs_df: DataFrame, detectors: Sequence[Detector], distance: int
) -> DataFrame:
    """Return the reported spans per `row` key, omitting rows that have none."""
    candidates_df = store(_find_candidates(docs_df, detectors))
    reported_df = candidates_df.where("NOT weak").unionByName(
        _confirm_weak_candidates(candidates_df, distance)
    )
    span_sql = "struct(start, end, kind, weak, value_start) AS span"
    sorted_spans_sql = f"sort_array(collect_list(struct(start, rank, {span_sql}))).span"
    return reported_df.groupBy("row").agg(
        expr(sorted_spans_sql).cast(_SPANS_TYPE).alias("spans")
    )


def _find_candidates(docs_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every match that meets its minimum length, with its offsets and `scope` index."""
    match_arrays = [
        _extract_matches(detector, rank)
        for rank, detector in enumerate([*detectors, _SCOPE_BREAK])
    ]
    matches_df = (
        docs_df.select(row_key().alias("row"), sanitized_text())
        .select("row", inline(concat(*match_arrays)))
        .repartition("row")
        .distinct()
    )
    # Each window covers matches from a single text. A running sum of `advance` gives their end offsets.
    end_offset = F.sum("advance").over(
        Window.partitionBy("row", "rank").orderBy("number")
    )
    scope_break_count = count_if(col("kind") == _SCOPE_BREAK.kind)
    return (
        matches_df.withColumn("end", end_offset)
        .withColumns(
            {"start": expr("end - length"), "value_start": expr("end - value_length")}
        )
        .where("long_enough")
        .withColumn(
            "scope", scope_break_count.over(Window.partitionBy("row").orderBy("start"))
        )
        .where(col("kind") != _SCOPE_BREAK.kind)
        .select(
            "row",
            "scope",
            "start",
            "value_start",
            "end",
            "kind",
            "rank",
            "role",
            "weak",
        )
    )


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Extract the detector's matches from `text`, each with its end offset from the previous match's end."""
    text = col("text")
    pattern = lit(detector.pattern)
    parts = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
        split(text, pattern).alias("gap"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        value_length = length(part["value"])
        is_weak = (
            lit(True)
            if detector.strong_from is None
            else value_length < detector.strong_from
        )
        # A bare number, such as a card or order number, gets no role, so it can't confirm weak candidates.
        is_bare_number = lit(detector.group == 0) & ~part["value"].rlike(r"\D")
        return struct(
            lit(detector.kind).alias("kind"),
            lit(rank).alias("rank"),
            when(~is_bare_number, lit(detector.role).cast("string")).alias("role"),
            index.alias("number"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("length"),
            value_length.alias("value_length"),
            (value_length >= detector.min_length).alias("long_enough"),
            is_weak.alias("weak"),
        )

    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(detector.pattern), matches).otherwise(array())


def _confirm_weak_candidates(candidates_df: DataFrame, distance: int) -> DataFrame:
    """Return the weak candidates near a complementary one. Secrets pair with any other role."""
    bin_width = max(distance, 1)

    def explode_into_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_sql = f"sequence(greatest(start - {margin}, 0) DIV {bin_width}, (end + {margin}) DIV {bin_width})"
        return df.selectExpr(
            "*", f"role = '{SECRET}' AS is_secret", f"explode({bins_sql}) AS bin"
        )

    # A candidate's search range is wider than a bin, so it overlaps a bin's bounding interval only
    # if it overlaps a candidate in that bin.
    bin_bounds_df = (
        explode_into_bins(candidates_df.where("role IS NOT NULL"), 0)
        .groupBy("row", "scope", "bin", expr("NOT is_secret").alias("is_secret"))
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    return (
        explode_into_bins(candidates_df.where("weak"), distance)
        .join(bin_bounds_df, ["row", "scope", "bin", "is_secret"])
        .where(f"hull_start <= end + {distance} AND hull_end >= start - {distance}")
        .select(*candidates_df.columns)
        .distinct()
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent value ranges within each row (gaps and islands)."""
    window = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.select("row", inline("spans"))
        .withColumn("start", col("value_start"))
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("island", count_if("after_gap").over(window))
        .groupBy("row", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(expr("sort_array(collect_list(struct(start, end)))"))
    )
