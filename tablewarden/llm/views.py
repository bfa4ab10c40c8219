"""Two separate feature views of a document for the quality classifier, as compact byte vectors.

The content view holds word features: hashed bag-of-words frequencies, and a few word-type and
repetition ratios. The page view has no word features: only page metadata, such as source and
language, plus the text's size, line layout and compression ratio.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tablewarden.llm.arrays import assign_hash_buckets
from tablewarden.llm.corpus import row_key, sanitized_text
from tablewarden.llm.quality_rules import compute_text_counts
from tablewarden.llm.words import (
    Words,
    count_distinct_per_row,
    hash_strings,
    split_words,
    iter_text_blocks,
)

VIEWS = ("content", "page")

_WORD_BUCKETS = 192
_NUM_CONTENT_RATIOS = 8
_METADATA_BUCKETS = 64
_NUM_LAYOUT_FEATURES = 5
_NUM_LAYOUT_BINS = 16

VIEW_DIMENSIONS = {
    "content": _WORD_BUCKETS + _NUM_CONTENT_RATIOS,
    "page": _METADATA_BUCKETS + _NUM_LAYOUT_FEATURES * _NUM_LAYOUT_BINS,
}


def extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return each document's `row` key, a `has_words` flag and one feature column per view."""
    inputs = docs.select(
        row_key().alias("row"), *get_view_input_columns(metadata_columns)
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(describe_block, iter_text_blocks(batches))

    feature_schema = StructType.fromDDL(
        "has_words boolean, content binary, page binary"
    )
    return inputs.mapInArrow(
        featurize_batches, StructType([inputs.schema["row"], *feature_schema])
    )


def get_view_input_columns(metadata_columns: Sequence[str]) -> list[Column]:
    """Return the feature inputs: `text`, and the metadata columns' hash buckets as `slots`."""
    buckets = [
        pmod(xxhash64(lit(name), name), lit(_METADATA_BUCKETS))
        for name in metadata_columns
    ]
    return [sanitized_text(), array(*buckets).cast("array<long>").alias("slots")]


def describe_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Replace `text` and `slots` with `has_words` and one feature column per view."""
    texts = block["text"]
    words = split_words(texts)
    return (
        block.drop_columns(["text", "slots"])
        .append_column("has_words", pa.array(words.per_row() > 0))
        .append_column("content", _to_bytes(_compute_content_features(texts, words)))
        .append_column("page", _to_bytes(_compute_page_features(texts, block["slots"])))
    )


def to_feature_matrix(features: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Decode one view's byte vectors into a feature matrix with values from 0 to 1."""
    quantized = np.frombuffer(b"".join(features[view].to_pylist()), np.uint8)
    return quantized.reshape(-1, VIEW_DIMENSIONS[view]) / 255


def _compute_content_features(texts: pa.Array, words: Words) -> np.ndarray:
    counts = compute_text_counts(texts, words)
    n_words = np.maximum(counts["n_words"], 1)
    buckets = assign_hash_buckets(hash_strings(words.vocabulary), _WORD_BUCKETS)[
        words.codes
    ]
    bag_of_words = np.bincount(
        words.rows * _WORD_BUCKETS + buckets, minlength=len(texts) * _WORD_BUCKETS
    )
    ratios = [
        counts["word_chars"] / n_words / 16,
        counts["n_symbols"] / n_words,
        counts["n_upper_words"] / n_words,
        counts["n_letter_words"] / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        count_distinct_per_row(words) / n_words,
        counts["n_echoes"] / n_words,
    ]
    return np.column_stack(
        [np.sqrt(bag_of_words.reshape(len(texts), -1) / n_words[:, None]), *ratios]
    )


def _compute_page_features(texts: pa.Array, buckets: pa.ListArray) -> np.ndarray:
    metadata_features = np.zeros((len(texts), _METADATA_BUCKETS))
    np.put_along_axis(
        metadata_features,
        buckets.flatten().to_numpy().reshape(len(texts), -1),
        1,
        axis=1,
    )

    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_size = np.array([len(compress(text.as_buffer())) for text in texts])
    size = pc.binary_length(texts).to_numpy() + 1.0
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1.0
    layout_features = [
        np.log2(size) / 20,
        np.log2(n_lines) / 12,
        np.log2(size / n_lines) / 16,
        pc.utf8_length(texts).to_numpy() / size,
        compressed_size / size,
    ]
    # Thermometer-encode each feature so that a linear model can fit a nonlinear response to it.
    encoded = [
        feature[:, None] * _NUM_LAYOUT_BINS - np.arange(_NUM_LAYOUT_BINS)
        for feature in layout_features
    ]
    return np.hstack([metadata_features, *encoded])


def _to_bytes(matrix: np.ndarray) -> pa.Array:
    quantized = np.rint(matrix.clip(0, 1) * 255).astype(np.uint8)
    return pa.array([row.tobytes() for row in quantized], pa.binary())
