"""Find the sets that occur in at least T of a query's inverted lists.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(ICDE 2008). DivideSkip separates out the L longest lists. A match must occur at least T - L times
in the remaining lists, which MergeSkip merges with a heap. Only the resulting candidates are looked
up in the long lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Probe-to-merge cost ratio from the paper. Determines how many lists are treated as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """An inverted index over sets given as flat elements and offsets. Set ids are positional."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._lists = np.unique(elements, return_inverse=True)[1] << 32
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        # Each posting packs a list id (high 32 bits) and a set id (low 32). The last is a sentinel.
        self._postings = np.append(
            np.sort(self._lists | set_ids), np.iinfo(np.int64).max
        )
        self._members = memoryview(self._postings & 0xFFFFFFFF)

    def search(
        self, query_id: int, candidates: list[int], threshold: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each candidate that shares at least `threshold` elements with
        set `query_id`. `candidates` must be sorted ascending, and `threshold` must be at least 1.
        """
        list_keys = self._lists[self._offsets[query_id] : self._offsets[query_id + 1]]
        starts = self._postings.searchsorted(list_keys | candidates[0])
        ends = self._postings.searchsorted(list_keys | candidates[-1], "right")
        lengths = ends - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(by_length) < threshold:
            return

        n_long = int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        long_indices, short_indices = np.split(by_length, [min(n_long, threshold - 1)])
        long_list_keys = np.sort(list_keys[long_indices])
        spans = zip(starts[short_indices].tolist(), ends[short_indices].tolist())
        for candidate, count in merge_skip(
            self._members, spans, threshold - len(long_indices), candidates
        ):
            probes = long_list_keys | candidate
            count += np.count_nonzero(
                self._postings[self._postings.searchsorted(probes)] == probes
            )
            if count >= threshold:
                yield candidate, count


def merge_skip(
    postings: Sequence[int],
    spans: Iterable[tuple[int, int]],
    threshold: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield (value, list count) for each candidate that occurs in at least `threshold` lists.

    Each list is a non-empty, ascending span of `postings`. If the minimum value misses the
    threshold, so does every value below the head of the threshold-th list, so the preceding lists
    skip ahead to that head.
    """
    heap = [(postings[start], start, end) for start, end in spans]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_value = heap[0][0]
        popped = [heapq.heappop(heap) for _ in range(threshold)]
        target = popped[-1][0]
        if target == min_value:
            while heap and heap[0][0] == min_value:
                popped.append(heapq.heappop(heap))
        index = bisect_left(candidates, target)
        if index < len(candidates) and candidates[index] == min_value:
            yield min_value, len(popped)
            index += 1
        if index == len(candidates):
            return
        for _, start, end in popped:
            if (start := bisect_left(postings, candidates[index], start, end)) < end:
                heapq.heappush(heap, (postings[start], start, end))
