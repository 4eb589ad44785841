"""Suffix sorting in two stages, for buffers of some hundred kilobytes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``data`` (bytes), ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. The others
    follow from one scan over the buckets of first bytes: a suffix stands in its
    bucket in the order in which its successors stand in the whole. Suffixes that
    agree in their first ``depth`` bytes may stand in any order.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as the first two unequal bytes from its start on do.
    ends = np.flatnonzero(data[1:] != data[:-1])
    rises = np.append(data[ends] < data[ends + 1], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], ends, [n - 1]])))
    direct = np.flatnonzero(smaller)
    heads = sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)[direct]
    direct = direct[np.argsort(heads.view(f"S{depth}").ravel(), kind="stable")]
    borders = np.searchsorted(data[direct], np.arange(257))
    induced: dict[int, list[np.ndarray]] = {int(data[-1]): [np.array([n - 1])]}
    order = []
    for byte in range(256):
        wave = np.concatenate(induced.pop(byte, [np.zeros(0, np.int64)]))
        bucket = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
            bucket.append(wave)
        bucket.append(direct[borders[byte] : borders[byte + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            first = data[before]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cuts):
                induced.setdefault(int(data[part[0]]), []).append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, ``most`` at the most, each suffix in ``order`` shares with the next one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.zeros(len(data), np.uint64)
    for k in range(8):
        eights |= padded[k : k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    a, b = order[:-1], order[1:]
    # A suffix ends with the buffer, whatever the padding says.
    room = np.minimum(len(data) - np.maximum(a, b), most)
    shared = np.zeros(len(a), np.int64)
    alive = np.flatnonzero(room > 0)
    while len(alive):
        step = shared[alive]
        differ = eights[a[alive] + step] ^ eights[b[alive] + step]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[alive] += same
        alive = alive[(same == 8) & (shared[alive] < room[alive])]
    return np.minimum(shared, room)
