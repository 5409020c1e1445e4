"""A trie of word ids with each level encoded as Elias-Fano sequences.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).
Each level stores its nodes grouped by parent. ``pointers`` holds the offset of each parent's first
child. ``ids`` holds each child's word id, offset by the last entry before its sibling group, so the
whole level is monotonically increasing. Finding a child then takes a single successor search.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from pacewatch.llm.lm.elias_fano import EliasFano, PackedInts
from pacewatch.llm.lm.tokens import ORDER, Paths, pack_ids, flag_run_starts

# Log values are quantised to a fixed grid, so scores do not depend on how a model is sharded.
VALUE_BITS = 12
VALUE_STEP = 1 / 64

_ZERO_POINT = 2 ** (VALUE_BITS - 1)

# Small enough for a lookup's working arrays to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 16_384


def quantise(log_values: np.ndarray) -> np.ndarray:
    """Quantise log values to multiples of ``VALUE_STEP`` and bit-pack them."""
    steps = np.rint(log_values / VALUE_STEP).clip(-_ZERO_POINT, _ZERO_POINT - 1)
    return PackedInts.encode(steps + _ZERO_POINT, VALUE_BITS)


def unpack_quantised(quantised: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Unpack the output of ``quantise`` at ``indices``, in signed units of ``VALUE_STEP``."""
    return PackedInts(quantised)[indices] - _ZERO_POINT


def encode_trie(levels: Sequence[tuple[Paths, np.ndarray]]) -> dict[str, np.ndarray]:
    """Encode a trie as named arrays, given each level's sorted, distinct paths and log values.

    A path holds one word id per level, and its prefix must exist in the previous level.
    """
    arrays, ancestor_keys, n_parents = {}, [], 1
    for depth, (paths, log_values) in enumerate(levels):
        parents = np.zeros(len(log_values), np.int64)
        ids = paths[-1].astype(np.int64)
        for level_keys, word_ids in zip(ancestor_keys, paths):
            parents = np.searchsorted(level_keys, pack_ids(parents, word_ids))
        gaps = np.where(flag_run_starts(parents), ids + 1, np.diff(ids, prepend=0))
        sequences = {
            "pointers": np.searchsorted(parents, np.arange(n_parents + 1)),
            "ids": np.append(0, np.cumsum(gaps)),
        }
        for name, sequence in sequences.items():
            low, high = EliasFano.encode(sequence)
            arrays |= {f"{name}{depth}_low": low, f"{name}{depth}_high": high}
        arrays[f"values{depth}"], n_parents = quantise(log_values), len(ids)
        ancestor_keys.append(pack_ids(parents, ids))
    return arrays


class Trie:
    """A read-only view over the ``encode_trie`` arrays of a trie with ``ORDER`` levels."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        def load_sequence(name: str) -> EliasFano:
            return EliasFano(arrays[f"{name}_low"], arrays[f"{name}_high"])

        self._levels = [
            (
                load_sequence(f"pointers{depth}"),
                load_sequence(f"ids{depth}"),
                arrays[f"values{depth}"],
            )
            for depth in range(ORDER)
        ]

    def longest_match(self, paths: Paths, defaults: np.ndarray) -> np.ndarray:
        """Return the quantised score of each path's longest matching prefix.

        ``paths`` must be sorted. Paths with no match get their value from ``defaults``.
        """
        scores = defaults.copy()
        for start in range(0, len(scores), _LOOKUP_BATCH_SIZE):
            batch_slice = slice(start, start + _LOOKUP_BATCH_SIZE)
            self._descend(
                [word_ids[batch_slice] for word_ids in paths], scores[batch_slice]
            )
        return scores

    def _descend(self, paths: Paths, scores: np.ndarray) -> None:
        active_rows = np.arange(len(scores))
        nodes = np.zeros(len(scores), np.int64)
        for (pointers, ids, values), word_ids in zip(self._levels, paths):
            word_ids = word_ids.take(active_rows)
            run_starts, run_ids = _find_runs(nodes, word_ids)
            children = _children(
                pointers, ids, nodes.take(run_starts), word_ids.take(run_starts)
            )
            matched = np.flatnonzero((children >= 0).take(run_ids))
            active_rows = active_rows.take(matched)
            run_ids = run_ids.take(matched)
            nodes = children.take(run_ids)
            scores[active_rows] = unpack_quantised(values, children.clip(min=0)).take(
                run_ids
            )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal rows, and the run id of each row."""
    is_run_start = flag_run_starts(*columns)
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _children(
    pointers: EliasFano, ids: EliasFano, parents: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the child node index for each (parent, word id) pair, or -1 if there is none."""
    run_starts, run_ids = _find_runs(parents)
    contexts = parents.take(run_starts)
    positions = ids.find(ids[pointers[contexts]].take(run_ids) + word_ids + 1)
    is_child = (positions > 0) & (positions <= pointers[contexts + 1].take(run_ids))
    return np.where(is_child, positions - 1, -1)
