"""Context-tree weighting of bytes, with the contexts of the corpus spread over shards.

A byte is eight binary decisions, and every decision has its own tree of contexts: the
bytes before, nearest first. A context predicts with the Krichevsky-Trofimov estimate of
its counts or leaves it to the contexts a byte longer; the counts of the corpus weigh the two.
A decision's key is the context above the lowest byte and the decision's number in it.

No context is dropped or merged, so the trees grow with the corpus. Contexts of up to two
bytes, at most 65,793, are known to every task; all longer ones that share their three nearest bytes lie in one shard.
"""

from __future__ import annotations

import numpy as np

from stationframe.llm.text_hashing import mix

TOP = 2
_BYTE, _LAST = np.uint64(8), np.uint64(255)
Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def shard_key(gram: np.ndarray) -> np.ndarray:
    """A hash of the three bytes before the last."""
    return mix(gram >> _BYTE & np.uint64(0xFFFFFF))


def _cut(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after only the ``depth`` nearest bytes."""
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """For x of 0.5 and more: Stirling's series after eight steps of the recurrence."""
    steps = np.ones_like(x)
    for k in range(8):
        steps *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def _decision(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the last byte's decision ``k`` (0 to 7), and what it was."""
    byte = gram & _LAST
    return gram ^ byte | (byte | np.uint64(256)) >> np.uint64(8 - k), byte >> np.uint64(7 - k) & np.uint64(1)


def decisions(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct decisions of counted byte sequences, with how often each was 0 and 1."""
    keys, ones = (np.concatenate(x) for x in zip(*(_decision(gram, k) for k in range(8))))
    keys, own = np.unique(keys, return_inverse=True)
    times = np.tile(n, 8)
    one = np.bincount(own, weights=times * ones, minlength=len(keys))
    return keys, np.bincount(own, weights=times, minlength=len(keys)) - one, one


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, depth: int, last: int) -> tuple[Levels, tuple]:
    """Weights and estimates of all contexts from ``depth`` down to ``last`` bytes, the shortest first.

    ``longer`` is the log probability that the contexts a byte longer give the counts; null for the longest. Also returns
    keys, zeros, ones and ``longer`` summed up for contexts of ``last`` - 1 bytes.
    """
    levels: Levels = []
    for d in range(depth, last - 1, -1):
        log = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        share = np.ones(len(keys))
        if longer is not None:
            both = np.logaddexp(log, longer)
            share, log = np.exp(log - both), both - np.log(2)
        levels.insert(0, (keys, share, (ones + 0.5) / (zeros + ones + 1)))
        if d:
            keys, own = np.unique(_cut(keys, d - 1), return_inverse=True)
            zeros, ones, longer = (np.bincount(own, weights=x, minlength=len(keys)) for x in (zeros, ones, log))
    return levels, (keys, zeros, ones, longer)


def code_lengths(gram: np.ndarray, levels: Levels) -> np.ndarray:
    """Bits for the last byte of each sequence; a context never seen says nothing, so a decision there costs one bit."""
    bits = np.zeros(len(gram))
    for k in range(8):
        keys, was = _decision(gram, k)
        said, left, found = np.zeros(len(gram)), np.ones(len(gram)), np.ones(len(gram), bool)
        for d, (held, share, one) in enumerate(levels):
            if not len(held):
                break
            key = _cut(keys, d)
            at = np.minimum(np.searchsorted(held, key), len(held) - 1)
            found &= held[at] == key
            own = np.where(found, share[at], 0)
            said += left * own * one[at]
            left *= 1 - own
        one = said + left / 2
        bits -= np.log2(np.where(was == 1, one, 1 - one))
    return bits
