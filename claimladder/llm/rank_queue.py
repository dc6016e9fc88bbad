"""Apply byte-pair encoding (BPE) merges to a single pre-token in near-linear time."""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

_WORD_BITS = 8


class RankQueue:
    """Priority queue of positions, with one bucket per rank and a two-level bitmap of the non-empty buckets.

    Each bit of `_summary` maps to a 256-bit word, and each bit of that word maps to a bucket. Finding the lowest
    rank therefore takes two find-first-set operations, regardless of queue size.
    """

    def __init__(self, n_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._words = [0] * ((n_ranks >> _WORD_BITS) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            word_index = rank >> _WORD_BITS
            if not self._words[word_index]:
                self._summary |= 1 << word_index
            self._words[word_index] |= 1 << (rank & 255)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest (rank, position) until empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_bit = summary & -summary
            word_index = word_bit.bit_length() - 1
            bits = words[word_index]
            lowest_bit = bits & -bits
            rank = (word_index << _WORD_BITS) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] = bits ^ lowest_bit
                if bits == lowest_bit:
                    self._summary = summary ^ word_bit
            yield rank, position


def merge_pairs(
    pretoken: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token, and return the token ids.

    Tokens are stored as a doubly linked list indexed by start offset. A merge invalidates the pairs on both sides.
    Their stale entries stay in the queue and are skipped when their rank no longer matches the position's current rank.
    """
    get_rank = ranks.get
    push = queue.push
    size = len(pretoken)
    if pretoken in ranks:
        return [ranks[pretoken]]
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pair_rank: list[int | None] = [None] * size
    for start in range(size - 1):
        pair_rank[start] = rank = get_rank(pretoken[start : start + 2])
        if rank is not None:
            push(rank, start)
    for rank, start in queue.drain():
        if pair_rank[start] != rank:
            continue
        middle = next_start[start]
        next_start[start] = end = next_start[middle]
        prev_start[end] = start
        pair_rank[middle] = None
        pair_rank[start] = rank = (
            get_rank(pretoken[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if start:
            start = prev_start[start]
            pair_rank[start] = rank = get_rank(pretoken[start:end])
            if rank is not None:
                push(rank, start)
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return token_ids
