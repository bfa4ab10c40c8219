"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    bool_or,
    col,
    crc32,
    expr,
    lit,
    nullif,
    regexp_extract,
    sha2,
    sort_array,
)

from tablewarden.llm.classifier import classify_quality
from tablewarden.llm.corpus import store, word_count
from tablewarden.llm.jaccard import jaccard_join
from tablewarden.llm.katz import fit_and_score
from tablewarden.llm.licenses import scan_licenses
from tablewarden.llm.mixing import (
    MixtureTarget,
    with_sample_counts,
    classify_topic,
    fit_sampling_rates,
)
from tablewarden.llm.packing import pack_documents
from tablewarden.llm.quality_rules import apply_quality_rules
from tablewarden.llm.secrets import find_secrets
from tablewarden.llm.top_k import quantize, top_k_search
from tablewarden.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tablewarden.operators.joins import lookup_join
from tablewarden.sources.store import TableStore

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Downweight large sources, upweight lower-resource languages and slightly upweight rare topics.
MIX_TARGETS = {
    "source": MixtureTarget(exponent=0.5),
    "lang": MixtureTarget({"en": 0.54, "de": 0.17, "fr": 0.17, "es": 0.12}),
    "topic": MixtureTarget(exponent=0.9),
}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's words, plus an end token, into training sequences."""
    return pack_documents(_read_documents(spark, data_dir), training_token_count())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard_join(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL.

    A page whose path ends in the id of a labelled document, such as `/en/17.html`, is used as a
    labelled example. It is marked as bad if that document is toxic or low quality.
    """
    tables = TableStore(spark, data_dir)
    is_bad = bool_or(expr("quality = 0 OR toxic = 1")).alias("is_bad")
    labels = store(tables.read("labels").groupBy("doc_id").agg(is_bad))
    url_doc_id = regexp_extract("url", r"://[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1)
    pages = tables.read("pages").select(
        "page_id", "url", url_doc_id.try_cast("long").alias("doc_id")
    )
    return filter_urls(lookup_join(pages, labels, "doc_id"), URL_RULES)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses in each document, with the coverage and span of every match."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        array_max("matches.coverage").alias("best_coverage"),
        "matches",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    The counts and the digest cover strong spans only. `spans` also includes linked weak spans, and
    `value_spans` lists the same spans without the label that precedes each value.
    """

    def format_spans(spans_col: str, start_field: str = "start") -> Column:
        entries = f"transform({spans_col}, span -> concat_ws(':', span.kind, span.{start_field}, span.end))"
        return array_join(expr(entries), ",")

    def count_strong_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(strong, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    findings = find_secrets(_read_documents(spark, data_dir))
    return findings.selectExpr(
        "*", "filter(spans, span -> NOT span.weak) AS strong"
    ).select(
        "doc_id",
        *map(count_strong_spans, ("assign", "access", "hex")),
        sha2(format_spans("strong"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        format_spans("spans", "value_start").alias("value_spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches by inner product for every 20th embedding, quantized to 1/64."""
    embeddings = TableStore(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier co-trained on the quality labels."""
    return classify_quality(
        _read_documents(spark, data_dir), TableStore(spark, data_dir).read("labels")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on a 6/7 split of the corpus."""
    is_training = crc32(col("doc_id").cast("string")) % 7 != 2
    model, scores = fit_and_score(_read_documents(spark, data_dir), is_training)
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.counts.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens at the target mixture and return each document's rate and count."""
    return with_sample_counts(*fit_mixture(_read_documents(spark, data_dir)))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using thresholds specific to its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_results = apply_quality_rules(_read_documents(spark, data_dir))
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def training_token_count() -> Column:
    """Return a document's word count plus one for the end token, or null if it has no words."""
    return nullif(word_count(), lit(0)) + 1


def fit_mixture(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return document profiles and the sampling rates that meet `MIX_TARGETS`.

    A profile holds a document's source, language, topic and token count.
    """
    derived_cols = [classify_topic().alias("topic"), word_count().alias("n_tokens")]
    profiles = store(docs.select("doc_id", "source", "lang", *derived_cols))
    return profiles, fit_sampling_rates(profiles, col("n_tokens"), MIX_TARGETS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("documents")
