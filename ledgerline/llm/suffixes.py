"""Suffix arrays by induced sorting, with array arithmetic instead of a loop per suffix.

Suffixes are classified as smaller or larger than their right neighbour. The
leftmost smaller ones of each run come first: their substrings are sorted by
inducing and named by rank, and the string of names is sorted recursively. The
order of all suffixes then follows by inducing once more. A string of very many
different names is sorted by doubling instead, as inducing would take small steps.

Inducing scans the array in order and puts the left neighbour of each suffix at
the next free slot of its own bucket. All suffixes up to the first slot that is
still free are settled, so they are done in one step.
"""

from __future__ import annotations

import numpy as np

#: A string with fewer places than this per different symbol is sorted by doubling.
MANY = 64


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The suffixes of ``s`` in order; its last symbol is 0 and stands nowhere else."""
    n, symbols = len(s), int(s.max()) + 1
    if symbols * MANY > n:
        return _doubled(s)
    smaller = _smaller(s)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    chosen = np.zeros(n, bool)
    chosen[leftmost] = True
    order = _induced(s, symbols, smaller, leftmost)
    order = order[chosen[order]]
    names = np.empty(n, np.int32)
    names[order] = np.cumsum(_differs(s, leftmost, order)) - 1
    return _induced(s, symbols, smaller, leftmost[suffix_array(names[leftmost])])


def _doubled(s: np.ndarray) -> np.ndarray:
    """The suffixes in order, ranked by their first 1, 2, 4 ... symbols."""
    rank, length = s.astype(np.int64), 1
    width = max(len(s), int(s.max()) + 1) + 1
    while True:
        key = rank * width
        key[:-length] += rank[length:] + 1
        order = np.argsort(key)
        key = key[order]
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        length *= 2
        if rank[order[-1]] == len(s) - 1:
            return order.astype(np.int32)


def _smaller(s: np.ndarray) -> np.ndarray:
    """Is each suffix smaller than its right neighbour? Equal symbols are decided by what follows their run."""
    last = np.flatnonzero(s[1:] != s[:-1])
    out = np.ones(len(s), bool)
    out[:last[-1] + 1] = np.repeat(s[last + 1] > s[last], np.diff(last, prepend=-1))
    return out


def _differs(s: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Does each substring from one leftmost smaller suffix to the next differ from the one sorted before it?"""
    length = np.zeros(len(s), np.int32)
    length[leftmost[:-1]] = np.diff(leftmost)
    differs = np.ones(len(order), bool)
    length = length[order]
    alive, offset = np.flatnonzero(length[1:] == length[:-1]) + 1, 0
    while len(alive):
        alive = alive[s[order[alive] + offset] == s[order[alive - 1] + offset]]
        ended = length[alive] == offset
        differs[alive[ended]] = False
        alive, offset = alive[~ended], offset + 1
    return differs


def _induced(s: np.ndarray, symbols: int, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes, induced from the leftmost smaller ones in the order given."""
    n = len(s)
    larger = np.bincount(s[~smaller], minlength=symbols)
    seeded = np.bincount(s[seeds], minlength=symbols)
    # Each bucket holds its larger suffixes and then its seeds.
    starts = _before(larger + seeded)
    out = np.full(int((larger + seeded).sum()), -1, np.int32)
    seeds = seeds[np.argsort(s[seeds], kind="stable")]
    out[_slots(starts + larger, seeded)] = seeds
    _scan(out, s, ~smaller, starts)
    found = out[~smaller[out]]
    # Each bucket holds its larger suffixes and then its smaller ones, which are induced from the right.
    total = np.bincount(s, minlength=symbols)
    starts = _before(total)
    out = np.full(n, -1, np.int32)
    out[_slots(starts, larger)] = found
    out[0] = n - 1
    _scan(out[::-1], (symbols - 1 - s).astype(s.dtype), smaller, (n - starts - total)[::-1].copy())
    return out


def _before(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _slots(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` slots from each of the starts on."""
    return np.repeat(starts - _before(counts), counts) + np.arange(int(counts.sum()))


def _scan(out: np.ndarray, s: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Fill ``out`` from left to right; ``free`` is the next free slot of each bucket."""
    begin = 0
    while begin < len(out):
        end = _first_free(out, begin)
        left = out[begin:end] - 1
        begin = end
        left = left[left >= 0]
        left = left[wanted[left]]
        if len(left):
            order = np.argsort(s[left], kind="stable")
            left = left[order]
            bucket = s[left]
            first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            counts = np.diff(first, append=len(left))
            out[_slots(free[bucket[first]], counts)] = left
            free[bucket[first]] += counts


def _first_free(out: np.ndarray, begin: int) -> int:
    step = 256
    while begin < len(out):
        unset = out[begin:begin + step] < 0
        at = int(unset.argmax())
        if unset[at]:
            return begin + at
        begin, step = begin + len(unset), 4 * step
    return len(out)
