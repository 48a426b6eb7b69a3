"""Two-stage suffix sorting of a byte text, and equal windows among neighbouring suffixes."""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of their suffixes, told apart by at least ``depth`` bytes.

    Suffixes smaller than their successor are sorted directly.  All others follow: going
    through the buckets of first bytes in order, each sorted suffix puts the one that
    starts a byte earlier at the next free place of that one's bucket.
    """
    end = len(text)
    text += b"\x00\xff"  # a last suffix that is smaller than its successor
    t = np.frombuffer(text, np.uint8)
    change = np.flatnonzero(t[1:] != t[:-1])
    following = change[np.searchsorted(change, np.arange(end + 1))]
    smaller = t[following] < t[following + 1]
    # Starts, and behind each one the suffixes up to the next that is sorted directly.
    direct = np.flatnonzero(smaller)
    reach = np.zeros(end + 2, np.int64)
    np.add.at(reach, starts, 1)
    np.add.at(reach, direct[np.searchsorted(direct, starts)] + 1, -1)
    used = np.cumsum(reach[:-1]) > 0
    induced = used & ~smaller

    first = np.concatenate(([0], np.cumsum(np.bincount(t[:-1][used], minlength=256))))
    order = np.empty(first[-1], np.int64)
    straight = sorted(np.flatnonzero(used & smaller).tolist(), key=lambda i: text[i : i + depth])
    by_byte = np.bincount(t[straight], minlength=256) if straight else np.zeros(256, np.int64)
    straight, taken = np.array(straight, np.int64), 0
    for byte, n in enumerate(by_byte.tolist()):
        order[first[byte + 1] - n : first[byte + 1]] = straight[taken : taken + n]
        taken += n

    free = first[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        earlier = suffixes[suffixes > 0] - 1
        earlier = earlier[induced[earlier]]
        bytes_ = t[earlier]
        by_bucket = np.argsort(bytes_, kind="stable")
        counts = np.bincount(bytes_, minlength=256)
        buckets = np.flatnonzero(counts)
        places = np.repeat(free[buckets] - np.concatenate(([0], np.cumsum(counts[buckets])[:-1])), counts[buckets])
        order[places + np.arange(len(earlier))] = earlier[by_bucket]
        free[buckets] += counts[buckets]

    for byte in np.flatnonzero(np.diff(first)).tolist():
        at = first[byte]
        while at < free[byte]:  # a run of one byte adds to its own bucket
            at, block = free[byte], order[at : free[byte]]
            induce(block)
        induce(order[first[byte + 1] - by_byte[byte] : first[byte + 1]])
    wanted = np.zeros(end + 1, bool)
    wanted[starts] = True
    return order[wanted[order]]


def repeated_windows(text: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Those of ``starts`` whose window of ``size`` bytes (8 at least) also begins at another of them.

    Equal windows are neighbours in suffix order, so only the common prefixes of
    neighbours are measured, eight bytes at a time.
    """
    if len(starts) < 2:
        return starts[:0]
    order = sort_suffixes(text, starts, size)
    eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    left, right = order[:-1], order[1:]
    for i in [*range(0, size - 8, 8), size - 8]:
        same = eights[left + i] == eights[right + i]
        left, right = left[same], right[same]
    return np.unique(np.concatenate((left, right)))
