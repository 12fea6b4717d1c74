"""Sort and compare text positions through polynomial prefix hashes."""

import numpy as np


class PrefixHash:
    """Hashes any span of a text in constant time, from one pass over it.

    Bytes stand for random 64-bit numbers, which are the coefficients of a
    polynomial over integers modulo 2**64; `seed` chooses them and the base.
    """

    def __init__(self, text: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        values = rng.integers(0, 1 << 64, 256, dtype=np.uint64)
        base = int(rng.integers(0, 1 << 61)) * 8 + 5
        self.inverse = _powers(pow(base, -1, 1 << 64), len(text) + 1)
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(values[text] * _powers(base, len(text)), out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


_kept: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _kept or len(_kept[base]) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        _kept[base] = np.cumprod(factors)
    return _kept[base][:n]


def sort_positions(text: np.ndarray, starts: np.ndarray, groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by group, then by the `size` bytes that start there.

    Returns the order and, for each place in it, whether the bytes and group
    equal those of the place before. All runs of a mergesort level are merged
    at once: each position finds its rank in the neighbouring run by binary
    search, and two positions compare by a binary search for the length of
    their common bytes, which prefix hashes decide. Equal neighbours are
    checked byte by byte in the end; should a hash have misled, other hashes
    are taken.
    """
    seed = 1
    while True:
        prefix = PrefixHash(text, seed)
        whole = prefix.spans(starts, starts + size)
        order = _mergesort(prefix, text, starts, whole, groups, size)
        left, right = order[:-1], order[1:]
        same = (groups[left] == groups[right]) & (whole[left] == whole[right])
        a, b = starts[left[same]], starts[right[same]]
        if all(np.array_equal(text[a + i], text[b + i]) for i in range(size)):
            return order, np.concatenate([[False], same])[: len(order)]
        seed += 1


def _mergesort(prefix, text, starts, whole, groups, size: int) -> np.ndarray:
    """Order by group and bytes. Positions are first dealt by up to eight bytes, then each part is merged."""
    head = np.zeros(len(starts), dtype=np.uint64)
    for i in range(min(8, size)):
        head = head << np.uint64(8) | text[starts + i]
    order = np.lexsort((head, groups))
    n = len(order)
    if n == 0:
        return order
    a, b = order[1:], order[:-1]
    first = np.flatnonzero(np.concatenate([[True], (groups[a] != groups[b]) | (head[a] != head[b])]))
    lengths = np.diff(np.append(first, n))
    begins, sizes = np.repeat(first, lengths), np.repeat(lengths, lengths)
    width = 1
    while width < lengths.max():
        active = np.flatnonzero(sizes > width)
        begin, end = begins[active], begins[active] + sizes[active]
        own = begin + (active - begin) // width * width
        is_left = (active - begin) // width % 2 == 0
        other = np.where(is_left, own + width, own - width)
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        other, items = low.copy(), order[active]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            sign = _compare(prefix, text, starts, whole, order[middle], items[open_], size)
            before = np.where(is_left[open_], sign < 0, sign <= 0)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[np.where(is_left, own, own - width) + (active - own) + (low - other)] = items
        order = merged
        width *= 2
    return order


def _compare(prefix, text, starts, whole, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Negative, zero or positive as the bytes of `left` come before, equal or follow those of `right`."""
    sign = np.zeros(len(left), dtype=np.int64)
    unequal = np.flatnonzero(whole[left] != whole[right])
    a, b = starts[left[unequal]], starts[right[unequal]]
    common, most = np.zeros(len(a), dtype=np.int64), np.full(len(a), size - 1, dtype=np.int64)
    for _ in range((size - 1).bit_length()):
        middle = (common + most + 1) // 2
        equal = prefix.spans(a, a + middle) == prefix.spans(b, b + middle)
        common, most = np.where(equal, middle, common), np.where(equal, most, middle - 1)
    sign[unequal] = text[a + common].astype(np.int64) - text[b + common]
    return sign
