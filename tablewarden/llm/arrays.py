"""NumPy steps that several operators take inside their tasks. Hashes are uint64 and wrap around."""

from collections.abc import Iterable

import numpy as np

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into hashes."""
    hashes = values.astype(np.uint64) + _GAMMA
    hashes ^= hashes >> np.uint64(30)
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> np.uint64(27)
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> np.uint64(31)
    return hashes


def chain(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of several columns of hashes. Their order matters."""
    first, *others = columns
    hashes = first.copy()
    for column in others:
        hashes *= _GAMMA
        hashes += column
    return hashes


def assign_hash_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Cut the range of hashes into equal buckets, so that sorted hashes give sorted buckets."""
    half = np.uint64(32)
    return ((hashes >> half) * np.uint64(buckets) >> half).view(np.int64)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def compute_run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of the runs that begin at `starts` and together cover `total` rows."""
    return np.diff(starts, append=total)


def rank_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Count from 0 within each of several consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct key in ascending order: one of its rows, and the sum of each value."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order[starts], *(np.add.reduceat(value[order], starts) for value in values)


def find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted 64-bit key is in `known`, or -1.

    The known keys are hashed into slots. Those that lose their slot to another key go into a
    further round with other slots, together with the wanted keys that they might answer.
    """
    at = np.full(len(wanted), -1)
    places = np.arange(len(known))
    asking = np.arange(len(wanted))
    while len(known) and len(wanted):
        known, wanted = known.view(np.uint64) * _GAMMA, wanted.view(np.uint64) * _GAMMA
        bits = len(known).bit_length() + 1
        slots, probes = (
            (keys >> np.uint64(64 - bits)).view(np.int64) for keys in (known, wanted)
        )
        holders = np.zeros(1 << bits, np.int32)
        holders[slots] = np.arange(len(known), dtype=np.int32)
        met = holders[probes]
        answered = known[met] == wanted
        at[asking] = np.where(answered, places[met], -1)

        lost = np.flatnonzero(known[holders[slots]] != known)
        contested = np.zeros(1 << bits, bool)
        contested[slots[lost]] = True
        again = np.flatnonzero(contested[probes] & ~answered)
        known, places, wanted, asking = (
            known[lost],
            places[lost],
            wanted[again],
            asking[again],
        )
    return at


def find_known_hashes(
    known: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of many hashes are among a few known ones, and where. A bitmap rules most out."""
    slots = 64 * len(known) + 1
    occupied = np.zeros(slots, bool)
    occupied[assign_hash_buckets(known, slots)] = True
    possible = np.flatnonzero(occupied[assign_hash_buckets(wanted, slots)])
    at = find(known, wanted[possible])
    return possible[at >= 0], at[at >= 0]
