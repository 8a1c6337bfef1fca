"""Suffix order of a byte text by two-stage sorting."""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it.

    That is decided by the next byte that differs; the end of the text is smaller than any.
    """
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    rises = np.append(text[change] < text[change + 1], False)
    return np.repeat(rises, np.diff(np.concatenate([[-1], change, [len(text) - 1]])))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the next ``depth`` bytes at least.

    Only suffixes smaller than their successors are compared.  All others follow
    from a scan over the buckets of first bytes in ascending order: when a suffix
    is passed, the larger one that begins a byte earlier gets the next place in its
    own bucket.
    """
    rising = _rising(text)
    direct = np.flatnonzero(rising)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(prefixes.reshape(-1).view(f"S{depth}"), kind="stable")] if len(direct) else direct
    del prefixes
    bounds = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for first in range(256):
        passed = induced[first]
        newest = np.concatenate(passed) if passed else np.empty(0, np.int64)
        passed = [newest]
        while len(newest):
            # Repeats of the same byte enter the bucket while it is being scanned.
            newest = newest[newest > 0] - 1
            newest = newest[(text[newest] == first) & ~rising[newest]]
            passed.append(newest)
        bucket = np.concatenate([*passed, direct[bounds[first]:bounds[first + 1]]])
        buckets.append(bucket)
        earlier = bucket[bucket > 0] - 1
        earlier = earlier[(text[earlier] > first) & ~rising[earlier]]
        if len(earlier):
            earlier = earlier[np.argsort(text[earlier], kind="stable")]
            heads = text[earlier]
            for part in np.split(earlier, np.flatnonzero(np.diff(heads)) + 1):
                induced[text[part[0]]].append(part)
    return np.concatenate(buckets)


def share_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` have their first ``length`` bytes in common."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))
    same = np.arange(len(left))
    # Steps of eight bytes; the last one may overlap the one before.
    for step in [*range(0, length - 8, 8), length - 8]:
        same = same[words[left[same] + step] == words[right[same] + step]]
    found = np.zeros(len(left), bool)
    found[same] = True
    return found
