"""Byte-pair merging over a heap and a linked list, shared by the token counter and the encoder.

Symbols are integers.  ``merge_of`` says for two neighbouring symbols whether
they merge, with the merge's rank and the symbol it makes.  The pair of lowest
rank merges first, the leftmost one among equals; each merge only looks at its
two new neighbour pairs, so a word of ``n`` symbols takes O(n log n) steps.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

MergeOf = Callable[[tuple[int, int]], "tuple[int, int] | None"]


def merge_pairs(symbols: list[int], merge_of: MergeOf) -> int:
    """Merge ``symbols`` in place until no pair is left that merges; return the number of merges.

    A symbol that was merged into its left neighbour is left as -1.
    """
    n = len(symbols)
    if n < 2:
        return 0
    following = list(range(1, n + 1))
    previous = list(range(-1, n - 1))
    heap = []
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if (m := merge_of(pair)) is not None:
            heap.append((m[0], i, *pair, m[1]))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right, made = heapq.heappop(heap)
        j = following[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one side has merged with another neighbour meanwhile
        symbols[i], symbols[j] = made, -1
        merges += 1
        k = following[i] = following[j]
        if k < n:
            previous[k] = i
            if (m := merge_of((made, symbols[k]))) is not None:
                heapq.heappush(heap, (m[0], i, made, symbols[k], m[1]))
        h = previous[i]
        if h >= 0 and (m := merge_of((symbols[h], made))) is not None:
            heapq.heappush(heap, (m[0], h, symbols[h], made, m[1]))
    return merges


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}
