"""Deep-shallow suffix sorting (Manzini and Ferragina 2004), vectorized across all groups in a batch.

Multikey quicksort orders the suffixes by their first few bytes. Groups that remain tied share a long prefix, which
quicksort would rescan repeatedly. They are sorted with a blind trie, which reads each suffix in full only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.functions.arrays import run_starts
from reelkin.llm.kernels.batches import run_lengths
from reelkin.llm.kernels.words import uint64_windows

KEY_BYTES = 8
SHALLOW_DEPTH = 16
# Quicksort keeps partitioning larger groups until they are at most this size.
MAX_TRIE_SIZE = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    data: bytes, starts: np.ndarray, group_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, sorted within each run of ``group_sizes``.

    Suffixes are compared on their first ``depth`` bytes (at least ``KEY_BYTES``), which must all lie within ``data``.
    Tied suffixes share their minimum rank.
    """
    ranks, is_unresolved = _multikey_quicksort(data, starts, group_sizes, depth)
    tied = np.flatnonzero(is_unresolved)
    if len(tied):
        tied = tied[np.argsort(ranks[tied])]
        ranks[tied] += _BlindTries(
            data, starts[tied], run_lengths(ranks[tied]), depth
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, group_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return partial ranks and a mask of the suffixes that remain in small tied groups.

    Each round does a three-way partition of every group around a pivot. The equal partition advances to the next key.
    """
    keys_by_offset = uint64_windows(data, ">").astype(np.uint64)
    ranks = np.empty(len(starts), np.int64)
    is_unresolved = np.empty(len(starts), bool)
    # The last member of each group becomes its pivot, so a seeded permutation randomizes the pivots.
    members = np.random.default_rng(0).permutation(len(starts))
    groups = np.repeat(np.arange(len(group_sizes)), group_sizes)[members]
    group_ranks = run_starts(group_sizes)
    group_depths = np.zeros(len(group_sizes), np.int64)
    while len(members):
        keys = keys_by_offset[
            starts[members] + np.minimum(group_depths, depth - KEY_BYTES)[groups]
        ]
        pivots = np.empty(len(group_ranks), np.uint64)
        pivots[groups] = keys
        pivots = pivots[groups]
        partitions = 3 * groups + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(partitions, minlength=3 * len(group_ranks))
        partition_ranks = run_starts(sizes)
        partition_ranks += np.repeat(group_ranks - partition_ranks[::3], 3)
        partition_depths = np.repeat(group_depths, 3)
        partition_depths[1::3] += KEY_BYTES
        is_tied = (sizes > 1) & (partition_depths < depth)
        needs_split = is_tied & (
            (partition_depths < SHALLOW_DEPTH) | (sizes > MAX_TRIE_SIZE)
        )

        is_active = needs_split[partitions]
        done = np.flatnonzero(~is_active)
        active = np.flatnonzero(is_active)
        ranks[members[done]], is_unresolved[members[done]] = (
            partition_ranks[partitions[done]],
            is_tied[partitions[done]],
        )
        members = members[active]
        groups = (np.cumsum(needs_split) - 1)[partitions[active]]
        group_ranks = partition_ranks[needs_split]
        group_depths = partition_depths[needs_split]
    return ranks, is_unresolved


class _BlindTries:
    """One binary trie per group. Internal nodes store only the index of the bit at which their subtrees differ.

    Inserting suffix i may create internal node i, whose children are ``links[2 * i]`` and ``links[2 * i + 1]``. Root
    links are stored after the child links. A link holds an internal node's index, or ``~i`` for the leaf of suffix i.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, group_sizes: np.ndarray, depth: int
    ) -> None:
        n = len(starts)
        group_starts = run_starts(group_sizes)
        self._bytes = np.frombuffer(data, np.uint8)
        self._starts = starts
        self._n_bits = 8 * depth
        self._prefixes = sliding_window_view(self._bytes, depth)
        self._roots = 2 * n + np.repeat(np.arange(len(group_starts)), group_sizes)
        self._links = np.concatenate([np.zeros(2 * n, np.int64), ~group_starts])
        self._branch_bits = np.zeros(n, np.int64)
        for offset in range(1, group_sizes.max()):
            self._insert(group_starts[group_sizes > offset] + offset)

    def _bits(self, suffixes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._bytes[self._starts[suffixes] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
            & 1
        )

    def _walk(
        self, suffixes: np.ndarray, stop_bits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse nodes that branch before ``stop_bits``, yielding each level's active indices and followed links."""
        active = np.arange(len(suffixes))
        links = self._roots[suffixes]
        while len(active):
            nodes = self._links[links]
            advancing = np.flatnonzero(
                (nodes >= 0) & (self._branch_bits[nodes] < stop_bits[active])
            )
            active = active[advancing]
            nodes = nodes[advancing]
            links = 2 * nodes + self._bits(suffixes[active], self._branch_bits[nodes])
            yield active, links

    def _last_links(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        last_links = self._roots[suffixes]
        for active, links in self._walk(suffixes, stop_bits):
            last_links[active] = links
        return last_links

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert at most one suffix per trie. A duplicate resolves to the existing leaf and needs no new node."""
        leaves = ~self._links[
            self._last_links(suffixes, np.full(len(suffixes), self._n_bits))
        ]
        differences = (
            self._prefixes[self._starts[suffixes]]
            ^ self._prefixes[self._starts[leaves]]
        )
        mismatch_offsets = (differences != 0).argmax(axis=1)
        first_differences = differences[np.arange(len(suffixes)), mismatch_offsets]
        is_new = first_differences != 0
        suffixes = suffixes[is_new]
        branch_bits = (8 * mismatch_offsets + _LEADING_ZEROS[first_differences])[is_new]

        parent_links = self._last_links(suffixes, branch_bits)
        sides = self._bits(suffixes, branch_bits)
        self._branch_bits[suffixes] = branch_bits
        self._links[2 * suffixes + sides], self._links[2 * suffixes + 1 - sides] = (
            ~suffixes,
            self._links[parent_links],
        )
        self._links[parent_links] = suffixes

    def ranks(self) -> np.ndarray:
        """Rank each suffix within its group by counting the suffixes that branch left where it branches right."""
        n = len(self._starts)
        ranks = np.zeros(n, np.int64)
        link_counts = np.zeros(2 * n, np.int64)
        for active, links in self._walk(np.arange(n), np.full(n, self._n_bits)):
            np.add.at(link_counts, links, 1)
            ranks[active] += (links & 1) * link_counts[links - 1]
        return ranks
