"""Split Arrow batches of text into words and compute per-word results once per distinct word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacewatch.llm.workers import BATCH_BYTES

CACHE_BYTES = 32 * 1024 * 1024

_WORDS_PER_CALL = 5_000


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_slices(texts: pa.Array, target_bytes: int | None = None) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` (default: ``BATCH_BYTES``).

    Individual texts are never split.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    num_slices = max(1, round(offsets[-1] / (target_bytes or BATCH_BYTES)))
    boundaries = np.unique(
        np.searchsorted(offsets, offsets[-1] * np.arange(1, num_slices) // num_slices)
    )
    boundaries = boundaries[boundaries < len(texts)].tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_code = distinct.index("").as_py()
    if empty_code >= 0:
        empty_positions = np.flatnonzero(codes == empty_code)
        offsets -= np.searchsorted(empty_positions, offsets)
        codes = np.delete(codes, empty_positions)
        codes -= codes > empty_code
        distinct = pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]])
    return Words(distinct, codes, offsets)


class WordCache:
    """Size-bounded cache of per-word results, backed by Arrow arrays.

    When full, it evicts the newer half of its entries, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def values_of(self, distinct: pa.Array) -> pa.Array:
        """Return the value for each word in ``distinct``, computing it on a cache miss."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct.take(misses)
        computed = [
            self._compute(
                new_words[start : start + _WORDS_PER_CALL].to_numpy(False).tolist()
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, new_words])
        values = pa.concat_arrays([self._values, *computed])
        result = values.take(cache_indices)
        while len(words) and words.nbytes + values.nbytes > self._max_bytes:
            words, values = words[: len(words) // 2], values[: len(words) // 2]
        self._words, self._values = words, values
        return result
