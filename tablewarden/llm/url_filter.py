"""Filter URLs using explicit rules and a learned per-host tree of path templates.

Numbers and ids in a path are masked first. The tree is then built one level at a time. Under each
node, rare segments collapse into the wildcard `*`. Branches whose bad-page rate doesn't differ
significantly from that of their siblings merge into `{alike}`. The better and the worse branches
are each retested within their own group, and may also merge. Merged branches share their subtrees.

A node's purity is the fraction of its labelled pages that are good, smoothed towards its parent's
purity so that a few labels can't block a template. Templates with too low a purity are blocked.

Each step is an aggregation or a salted join, so no task handles all pages or branches of a host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablewarden.frames import union_all
from tablewarden.llm.corpus import ascii_lower, store
from tablewarden.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = (
    r"(?<![0-9A-Za-z])(?=[A-Fa-f-]*+\d)[0-9A-Fa-f][0-9A-Fa-f-]{15,}+(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ("pages", "good", "bad")
_NODE_KEY = ("host", "template")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """How the rule is written, such as `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building and scoring the template tree.

    Attributes:
        min_pages: a segment with fewer pages under its node is replaced by the wildcard.
        min_z: siblings merge unless their bad-page rates differ by this many standard errors.
        smoothing: the weight of the parent's purity, as a pseudo-count of labels.
        min_purity: templates with a lower purity are blocked.
        levels: the maximum tree depth. The last level treats the rest of the path as one segment.
    """

    min_pages: int = 5
    min_z: float = 3.0
    smoothing: float = 10.0
    min_purity: float = 0.4
    levels: int = 6


DEFAULT_TREE_CONFIG = TreeConfig()


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    tree: TreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Allow or block each page, given its `page_id`, `url` and `is_bad` label (null if unknown).

    The longest matching rule applies, with ties going to the first. If no rule matches, the page's
    template determines the verdict. The tree is trained on labels only, so rules can't bias it.

    A URL that is null or lacks `://` has an empty host and path. Duplicate rows are each counted
    and each get a verdict. Without any labels the tree blocks nothing. Extra columns are ignored.

    Returns:
        `page_id`, `host`, `path`, `rule` (nullable), `verdict`, `template` and its `purity`.
    """
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        "is_bad",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    masked_path = regexp_replace(
        regexp_replace("path", _LONG_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    annotated = store(
        parsed.withColumns({"fit": _match_longest_rule(rules), "shape": masked_path})
    )

    shape_counts = annotated.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count_if(~col("is_bad")).alias("good"),
        count_if("is_bad").alias("bad"),
    )
    template_verdict = when(col("purity") < tree.min_purity, BLOCK).otherwise(ALLOW)
    return lookup_join(
        annotated, learn_templates(shape_counts, tree), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(
    shape_counts: DataFrame, tree: TreeConfig = DEFAULT_TREE_CONFIG
) -> DataFrame:
    """Learn the `template` and `purity` per `host` and `shape` from `pages`, `good` and `bad`."""
    segments = split("shape", "/", tree.levels + 1)
    paths = store(shape_counts.withColumns({"segments": segments, "template": lit("")}))
    agg_exprs = (
        "coalesce(try_divide(sum(good), sum(good + bad)), 1D)",
        "max(size(segments))",
    )
    global_purity, max_depth = paths.selectExpr(*agg_exprs).first()
    hosts = _sum_counts(paths, "host").select(
        "host", _smoothed_purity(lit(global_purity), tree).alias("purity")
    )
    paths = lookup_join(paths, store(hosts), "host")

    leaves = []
    for level in range(1, max_depth or 0):
        has_segment = size("segments") > level
        leaves.append(paths.where(~has_segment))
        paths = _descend_one_level(
            paths.where(has_segment).withColumn("segment", col("segments")[level]), tree
        )
    return store(
        union_all([*leaves, paths]).select("host", "shape", "template", "purity")
    )


def _descend_one_level(paths: DataFrame, tree: TreeConfig) -> DataFrame:
    """Advance each path from its current node to the child node for its `segment`."""
    branch = when(col("pages") >= tree.min_pages, col("segment")).otherwise(WILDCARD)
    segments = store(
        _sum_counts(paths, *_NODE_KEY, "segment", "purity").withColumn("branch", branch)
    )
    branches = _merge_similar_branches(
        _sum_counts(segments, *_NODE_KEY, "branch", "purity"), tree
    )
    children = _sum_counts(branches, *_NODE_KEY, "child", "purity").select(
        *_NODE_KEY, "child", _smoothed_purity(col("purity"), tree).alias("child_purity")
    )
    branch_to_child = lookup_join(
        branches.select(*_NODE_KEY, "branch", "child"),
        store(children),
        [*_NODE_KEY, "child"],
    )
    segment_to_child = lookup_join(
        segments, store(branch_to_child), [*_NODE_KEY, "branch"]
    )
    segment_to_child = store(
        segment_to_child.select(*_NODE_KEY, "segment", "child", "child_purity")
    )
    child_paths = lookup_join(
        paths, segment_to_child, [*_NODE_KEY, "segment"]
    ).withColumns(
        {"template": concat_ws("/", "template", "child"), "purity": col("child_purity")}
    )
    return store(child_paths.drop("segment", "child", "child_purity"))


def _merge_similar_branches(branches: DataFrame, tree: TreeConfig) -> DataFrame:
    """Add `child`: the branch's group name, or its own name if it is a singleton or an outlier."""
    group_key = [*_NODE_KEY, "group"]
    z_score = _sibling_z_score()

    def with_group_totals(df: DataFrame) -> DataFrame:
        totals = _sum_counts(df, *group_key).toDF(
            *group_key, *(f"all_{name}" for name in _COUNT_COLUMNS)
        )
        return lookup_join(df, store(totals), group_key)

    outlier_group = when(z_score >= tree.min_z, "{worse}").when(
        z_score <= -tree.min_z, "{better}"
    )
    with_totals = with_group_totals(store(branches.withColumn("group", lit(""))))
    grouped = store(
        with_totals.select(
            *branches.columns, outlier_group.otherwise("{alike}").alias("group")
        )
    )
    keep_separate = (col("pages") == col("all_pages")) | (F.abs(z_score) >= tree.min_z)
    child = when(keep_separate, col("branch")).otherwise(col("group"))
    return with_group_totals(grouped).select(*branches.columns, child.alias("child"))


def _sibling_z_score() -> Column:
    """Return a branch's two-proportion z-score against the rest of its group, null if unlabelled."""
    n_branch = expr("good + bad")
    n_group = expr("all_good + all_bad")
    n_siblings = n_group - n_branch
    rate_diff = try_divide("bad", n_branch) - try_divide(
        expr("all_bad - bad"), n_siblings
    )
    pooled_rate = try_divide("all_bad", n_group)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(n_group, n_branch.cast("double") * n_siblings)
    )
    return try_divide(rate_diff, sqrt(variance))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _smoothed_purity(prior: Column, tree: TreeConfig) -> Column:
    total_weight = col("good") + col("bad") + tree.smoothing
    return coalesce(
        try_divide(col("good") + tree.smoothing * prior, total_weight), prior
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
