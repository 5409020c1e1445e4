"""Tokenization and helpers for n-grams of token ids.

A path is an n-gram ``u v w`` in reverse order. Paths are stored as one array of ids per position,
and in tables as the columns ``w``, ``v`` and ``u``.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacewatch.llm.words import Words, bounded_slices, split_words

ORDER = 3
ID_BITS = 32
PATH_FIELDS = dict.fromkeys("wvu", pa.uint32())

# The id of all out-of-vocabulary words; it never appears in a model's n-grams.
UNSEEN_ID = 2**ID_BITS - 1

# The end-of-document token, which also precedes the first word of the next document.
END_WORD, END_ID = "", 0

Paths = Sequence[np.ndarray]


def tokenize(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield size-bounded chunks of rows with each ``text`` as lowercase words plus an end token."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"])
    ):
        vocabulary, codes, offsets = split_words(pc.ascii_lower(chunk["text"]))
        terminated_codes = np.insert(codes, offsets[1:], len(vocabulary))
        vocabulary = pa.concat_arrays([vocabulary, pa.array([END_WORD])])
        yield chunk, Words(
            vocabulary, terminated_codes, offsets + np.arange(len(offsets))
        )


def build_trigrams(ids: np.ndarray) -> Paths:
    """Return the id of each token and the ids of the two tokens before it."""
    return ids, np.roll(ids, 1), np.roll(ids, 2)


def get_paths(table: pa.Table, columns: str = "wvu") -> Paths:
    """Return the given token id columns as NumPy arrays."""
    return [table[name].to_numpy() for name in columns]


def argsort_paths(paths: Paths) -> np.ndarray:
    """Return the indices that stably sort the paths in lexicographic order.

    Sorting values is several times faster than argsort, so this is an LSD radix sort: each pass
    packs as many id bits as fit above the row index into one integer, least significant first.
    """
    row_indices = np.arange(len(paths[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    order = None
    for digit in _iter_radix_digits(paths, 64 - index_bits):
        keys = digit if order is None else digit.take(order)
        keys <<= index_bits
        keys |= row_indices
        keys.sort()
        keys &= 2**index_bits - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


def _iter_radix_digits(paths: Paths, width: int) -> Iterator[np.ndarray]:
    """Yield the ``width``-bit digits of each path's concatenated ids, least significant first."""
    digit = np.zeros(len(paths[0]), np.uint64)
    filled_bits = 0
    for ids in reversed(paths):
        id_bits = int(ids.max(initial=0)).bit_length()
        digit |= np.left_shift(ids, filled_bits, dtype=np.uint64, casting="unsafe")
        filled_bits += id_bits
        while filled_bits > width:
            yield digit & (2**width - 1)
            filled_bits -= width
            digit = (ids >> (id_bits - filled_bits)).astype(np.uint64)
    yield digit


def pack_ids(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two ids into one 64-bit key that sorts by ``high``, then ``low``."""
    halves = np.empty((len(high), 2), "<u4")
    halves[:, 1], halves[:, 0] = high, low
    return halves.view("<u8").ravel()


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def by_word(table: pa.Table) -> np.ndarray:
    """Return a partition key that co-locates equal words. The end token's key is zero."""
    word_bytes = table["word"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(table))


def by_ending(table: pa.Table) -> np.ndarray:
    """Return a partition key on each n-gram's last two words, avoiding skew from frequent words."""
    return fibonacci_hash(pack_ids(*get_paths(table, "wv")))


def by_context(table: pa.Table) -> np.ndarray:
    """Return the ``by_ending`` partition key of the first two words of each trigram."""
    return fibonacci_hash(pack_ids(*get_paths(table, "vu")))


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each 64-bit integer using golden ratio multiplication."""
    return (values.view(np.uint64) * 0x9E3779B97F4A7C15 >> 32).view(np.int64)
