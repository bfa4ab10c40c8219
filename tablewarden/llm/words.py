"""Splitting texts into words inside a task, a bounded block of whole texts at a time."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from tablewarden.llm.arrays import chain, rank_within_runs, find_run_starts

# By default a block holds about this much text, plus one text of any length. Working on it takes
# some thirty times as much memory.
BLOCK_BYTES = 4 << 20

# A row's number in its block, and a block's number in its task, fit in so many bits.
ROW_BITS = 20
_BLOCK_BITS = 16
_MIN_ROW_BYTES = 128


class Words(NamedTuple):
    """The words of a block in reading order, as `codes` into a `vocabulary` and their `rows`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_rows: int

    def per_row(self, measure: pa.Array | np.ndarray | None = None) -> np.ndarray:
        """Sum a measure of the vocabulary over the words of each row. Without one, count them."""
        weights = (
            None if measure is None else np.asarray(measure, np.float64)[self.codes]
        )
        return np.bincount(self.rows, weights, self.n_rows).astype(np.int64)

    def where(self, wanted: pa.Array | np.ndarray) -> "Words":
        """Keep the words whose entry in the vocabulary is wanted."""
        kept = np.asarray(wanted, bool)[self.codes]
        return self._replace(codes=self.codes[kept], rows=self.rows[kept])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches with a non-null `text` into blocks. The same rows give the same blocks."""
    row_bytes = max(_MIN_ROW_BYTES, 2 * block_bytes >> ROW_BITS)

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        passed = 0
        for batch in filter(len, batches):
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_bytes
            )
            blocks = (passed + np.cumsum(sizes)) // block_bytes
            passed += sizes.sum()
            for start, stop in pairwise([*find_run_starts(blocks), len(batch)]):
                yield blocks[start], batch[start:stop]

    for _, parts in groupby(pieces(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The blocks of this task, each with a number that no other block of the stage has."""
    first = TaskContext.get().partitionId() << _BLOCK_BITS
    return enumerate(iter_text_blocks(batches, block_bytes), first)


def split_words(texts: pa.Array) -> Words:
    """The runs of characters between ASCII white space."""
    words = _dictionary_encode(pc.ascii_split_whitespace(texts))
    return words.where(pc.not_equal(words.vocabulary, ""))


def split_lines(texts: pa.Array) -> Words:
    """The lines that hold a word, each taken as one unit. Only a line feed ends a line."""
    lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    return lines.where(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))


def count_distinct_per_row(words: Words) -> np.ndarray:
    """How many different words each row has."""
    pairs = np.sort(words.rows << 32 | words.codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=words.n_rows
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_word_windows(
    words: Words, hashes: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `width` words within a row: the index of its first word, and its hash.

    `hashes` belong to the vocabulary. With `keep_short`, a row of fewer words is one window.
    """
    place = np.arange(len(words.codes)) + words.rows * (width - 1)
    spaced = np.zeros(len(words.codes) + (words.n_rows + 1) * (width - 1), np.uint64)
    spaced[place] = hashes[words.codes]
    joined = chain(
        spaced[shift : len(spaced) - width + 1 + shift] for shift in range(width)
    )

    counts = words.per_row()
    last_start = np.maximum(counts - width, 0) if keep_short else counts - width
    starts = np.flatnonzero(rank_within_runs(counts) <= last_start[words.rows])
    return starts, joined[place[starts]]


def _dictionary_encode(pieces: pa.ListArray) -> Words:
    encoded = pieces.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, len(pieces))
