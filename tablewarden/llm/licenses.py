"""Detect license texts using winnowing fingerprints and banded alignment.

Texts and templates are normalized to lowercase words without punctuation. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) keeps the minimum hash in each sliding window of word n-grams, so a
shared run of `gram + window - 1` words always yields a shared fingerprint. An inverted index of
template fingerprints provides the candidate templates and their alignment diagonals. A local
alignment in a band around each diagonal then determines the match's coverage and position.

The scan is a single pass with no shuffle. The index is size-limited and shipped in the task
closure.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewarden.llm.arrays import find_known_hashes, rank_within_runs, sum_by_key
from tablewarden.llm.corpus import WORD_PATTERN, sanitized_text
from tablewarden.llm.license_texts import COMMON_LICENSES, LicenseTemplate
from tablewarden.llm.words import (
    hash_strings,
    split_words,
    iter_text_blocks,
    hash_word_windows,
)

MAX_TEMPLATE_CHARS = 10_000_000

_MATCHES_SCHEMA = "matches array<struct<license: string, form: string, coverage: double, start: long, end: long>>"
_MATCH_SCORE, _EDIT_SCORE = 2, -1


@dataclass(frozen=True)
class MatchConfig:
    """Settings that control how closely a text must match a template.

    Attributes:
        gram: number of words per fingerprinted n-gram.
        window: winnowing window size. One fingerprint is kept per window of consecutive n-grams.
        band: maximum number of words the alignment may deviate from the fingerprint diagonals.
        min_coverage: minimum fraction of a template's words that must align. The default requires
            every word of a short notice, where a single word can indicate a different license.
        min_shared: minimum fraction of a template's fingerprints needed to make it a candidate.
            About two thirds of them remain if every tenth word is changed.
    """

    gram: int = 2
    window: int = 2
    band: int = 16
    min_coverage: float = 0.9
    min_shared: float = 0.2


DEFAULT_MATCH_CONFIG = MatchConfig()


class Alignment(NamedTuple):
    """A local alignment of `matched` template words to text words `first` through `last`."""

    score: int
    matched: int
    first: int
    last: int


class _FingerprintedBlock(NamedTuple):
    """A block's words that contain a letter or digit, and their winnowed fingerprints."""

    words: np.ndarray
    row_starts: np.ndarray
    ordinals: np.ndarray
    print_places: np.ndarray
    prints: np.ndarray


class _TemplateIndex(NamedTuple):
    """Inverted index of template fingerprints.

    `words` holds each template's word hashes, and `min_hits` the number of distinct fingerprints
    needed to make it a candidate. Each fingerprint in the sorted `prints` maps to a range of
    `postings`, which are (template id, word position) pairs.
    """

    words: list[list[int]]
    min_hits: np.ndarray
    prints: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return the license `matches` for each (`doc_id`, `text`) row, ordered by position.

    Each match has the template's `license` and `form`, the fraction of template words aligned as
    `coverage`, and `start` and exclusive `end` offsets in code points. When matches overlap, the
    highest-scoring one is kept, with ties going to the earlier template.

    Null or empty texts have no matches. Rows are scanned independently, regardless of id and
    including duplicates. Other columns are ignored.
    """
    labels = [(template.license, template.form) for template in templates]
    index = _build_index(templates, config)
    (field,) = StructType.fromDDL(_MATCHES_SCHEMA)
    matches_type = to_arrow_type(field.dataType)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fingerprinted = _fingerprint_texts(block["text"], config)
            matches = [[] for _ in range(block.num_rows)]
            for row, diagonals in _find_candidates(fingerprinted, index).items():
                row_slice = slice(
                    fingerprinted.row_starts[row], fingerprinted.row_starts[row + 1]
                )
                if results := _align_candidates(
                    fingerprinted.words[row_slice], diagonals, index, config
                ):
                    spans = [
                        word.span()
                        for word in re.finditer(
                            WORD_PATTERN, block["text"][row].as_py()
                        )
                    ]
                    positions = fingerprinted.ordinals[row_slice]
                    for template_id, alignment in results:
                        start = spans[positions[alignment.first]][0]
                        end = spans[positions[alignment.last]][1]
                        coverage = alignment.matched / len(index.words[template_id])
                        matches[row].append(
                            (*labels[template_id], coverage, start, end)
                        )
            results = pa.array(matches, matches_type)
            yield pa.record_batch({"doc_id": block["doc_id"], "matches": results})

    schema = StructType([docs.schema["doc_id"], field]).toNullable()
    return docs.select("doc_id", sanitized_text()).mapInArrow(scan_partition, schema)


def winnow(hashes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash (rightmost on ties) in each window within a row."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    num_windows = len(hashes) - window + 1
    min_hashes = hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, window):
        min_offsets[hashes[offset : offset + num_windows] <= min_hashes] = offset
        min_hashes = np.minimum(min_hashes, hashes[offset : offset + num_windows])
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        (np.arange(num_windows) + min_offsets)[rows[:num_windows] == rows[window - 1 :]]
    ] = True
    return np.flatnonzero(is_selected)


def align_banded(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Find the best local alignment, limiting template word i to text words i + low to i + high."""
    empty_cell = (0, 0, 0)
    best = Alignment(0, 0, 0, 0)
    prev_row = [empty_cell] * (high - low + 2)
    for i, template_word in enumerate(template):
        row = [empty_cell] * len(prev_row)
        for j in range(max(i + low, 0), min(i + high + 1, len(text))):
            band_idx = j - i - low
            score, matched, first = max(
                prev_row[band_idx], prev_row[band_idx + 1], row[band_idx - 1]
            )
            cell = (
                (score + _EDIT_SCORE, matched, first)
                if score + _EDIT_SCORE > 0
                else empty_cell
            )
            if text[j] == template_word:
                score, matched, first = prev_row[band_idx]
                cell = max(
                    cell, (score + _MATCH_SCORE, matched + 1, first if score else j)
                )
                if cell[0] > best.score:
                    best = Alignment(*cell, j)
            row[band_idx] = cell
        prev_row = row
    return best


def _fingerprint_texts(texts: pa.Array, config: MatchConfig) -> _FingerprintedBlock:
    raw_words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pN]+", ""
    )
    is_word = np.asarray(pc.not_equal(normalized, ""))
    hashes = hash_strings(normalized)
    words = raw_words.where(is_word)
    raw_starts = np.cumsum(np.append(0, raw_words.per_row()))
    starts, ngram_hashes = hash_word_windows(words, hashes, config.gram)
    selected = winnow(ngram_hashes, words.rows[starts], config.window)
    return _FingerprintedBlock(
        words=hashes[words.codes],
        row_starts=np.cumsum(np.append(0, words.per_row())),
        ordinals=np.flatnonzero(is_word[raw_words.codes]) - raw_starts[words.rows],
        print_places=starts[selected],
        prints=ngram_hashes[selected],
    )


def _build_index(
    templates: Sequence[LicenseTemplate], config: MatchConfig
) -> _TemplateIndex:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARS} characters")
    min_words = config.gram + config.window - 1
    words = []
    min_hits = []
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        fingerprinted = _fingerprint_texts(pa.array([template.text]), config)
        if len(fingerprinted.words) < min_words:
            raise ValueError(
                f"The {template.form} of {template.license} has under {min_words} words"
            )
        for fingerprint, position in zip(
            fingerprinted.prints.tolist(), fingerprinted.print_places.tolist()
        ):
            postings[fingerprint].append((template_id, position))
        words.append(fingerprinted.words.tolist())
        min_hits.append(max(1, int(config.min_shared * len(set(fingerprinted.prints)))))
    fingerprints = sorted(postings)
    bounds = np.cumsum([0, *(len(postings[key]) for key in fingerprints)])
    flat_postings = np.array(
        [entry for key in fingerprints for entry in postings[key]], np.int64
    ).reshape(-1, 2)
    return _TemplateIndex(
        words,
        np.array(min_hits),
        np.array(fingerprints, np.uint64),
        bounds,
        flat_postings,
    )


def _find_candidates(
    fingerprinted: _FingerprintedBlock, index: _TemplateIndex
) -> dict[int, dict[int, list[int]]]:
    """Return the template start offset implied by each shared fingerprint, by row and template.

    Common phrases produce many hits, so templates with too few distinct hits are pruned early.
    """
    hits, list_ids = find_known_hashes(index.prints, fingerprinted.prints)
    lengths = np.diff(index.bounds)[list_ids]
    positions = np.repeat(fingerprinted.print_places[hits], lengths)
    list_ids = np.repeat(list_ids, lengths)
    template_ids, template_positions = index.postings[
        index.bounds[list_ids] + rank_within_runs(lengths)
    ].T
    rows = np.searchsorted(fingerprinted.row_starts, positions, side="right") - 1
    starts = positions - fingerprinted.row_starts[rows] - template_positions

    _, pair_ids = np.unique(rows * len(index.words) + template_ids, return_inverse=True)
    (distinct_hits,) = sum_by_key(pair_ids * len(index.prints) + list_ids)
    is_candidate = (
        np.bincount(pair_ids[distinct_hits])[pair_ids] >= index.min_hits[template_ids]
    )
    diagonals = defaultdict(lambda: defaultdict(list))
    for row, template_id, start in np.column_stack([rows, template_ids, starts])[
        is_candidate
    ].tolist():
        diagonals[row][template_id].append(start)
    return diagonals


def _align_candidates(
    words: np.ndarray,
    diagonals: dict[int, list[int]],
    index: _TemplateIndex,
    config: MatchConfig,
) -> list[tuple[int, Alignment]]:
    """Return a text's best non-overlapping alignments that meet `min_coverage`, by position."""
    text, alignments = words.tolist(), []
    for template_id, starts in diagonals.items():
        template = index.words[template_id]
        starts = sorted(starts)
        # Keep the band under half the template length so it can't span two consecutive copies.
        band = min(config.band, (len(template) - 1) // 2)
        for low, high in _merge_diagonals_into_bands(starts, band, len(template) // 2):
            hits_in_band = bisect_right(starts, high + band) - bisect_left(
                starts, low - band
            )
            if hits_in_band < index.min_hits[template_id]:
                continue
            alignment = align_banded(template, text, low - band, high + band)
            if alignment.matched >= config.min_coverage * len(template):
                alignments.append((template_id, alignment))

    is_covered = np.zeros(len(text), bool)
    selected = []
    for template_id, alignment in sorted(
        alignments, key=lambda item: (-item[1].score, item[0], item[1].first)
    ):
        if not is_covered[alignment.first : alignment.last + 1].any():
            is_covered[alignment.first : alignment.last + 1] = True
            selected.append((template_id, alignment))
    return sorted(selected, key=lambda item: item[1].first)


def _merge_diagonals_into_bands(
    diagonals: list[int], max_gap: int, max_width: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted diagonals at most `max_gap` apart into ranges no wider than `max_width`."""
    low = high = diagonals[0]
    for diagonal in diagonals[1:]:
        if diagonal - high > max_gap or diagonal - low > max_width:
            yield low, high
            low = diagonal
        high = diagonal
    yield low, high
