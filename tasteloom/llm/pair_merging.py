"""Count byte-pair encoding (BPE) merges with a heap and linked list, without emitting tokens."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

# Maximum number of recently seen words whose counts are cached per task.
SEGMENT_CACHE_SIZE = 2**18


def count_merges[S: (str, bytes)](segment: S, ranks: Mapping[S, int]) -> int:
    """Count merges of adjacent symbols, applied lowest rank first with ties going to the leftmost.

    Symbols form a linked list indexed by start offset. The heap holds (rank, start, middle, stop)
    for every pair that has been adjacent; stale entries, whose symbols have changed, are skipped.
    Ranks must start at 1.
    """
    size, get_rank = len(segment), ranks.get
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(segment[start : start + 2]))
    ]
    heapify(heap)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    num_merges = 0
    while heap:
        _, start, middle, stop = heappop(heap)
        if next_start[start] != middle or next_start[middle] != stop:
            continue
        num_merges += 1
        next_start[start], next_start[middle], prev_start[stop] = stop, -1, start
        if start and (rank := get_rank(segment[prev_start[start] : stop])):
            heappush(heap, (rank, prev_start[start], start, stop))
        if stop < size and (rank := get_rank(segment[start : next_start[stop]])):
            heappush(heap, (rank, start, stop, next_start[stop]))
    return num_merges
