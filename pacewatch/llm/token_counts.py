"""Count WordPiece tokens in linear time, without materialising them.

Based on Song et al., "Fast WordPiece Tokenization" (EMNLP 2021). Greedy longest-match backtracks
whenever a longer piece fails to match. Here each node of the vocabulary trie stores how many
pieces to emit on failure (failure pops) and where to resume (failure link), so each character is
read once.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pacewatch.llm.words import WordCache, bounded_slices, split_words
from pacewatch.llm.workers import configure_workers

CONTINUATION = "##"
COUNTS = ("n_words", "n_tokens", "n_unknown")

# Unicode punctuation and all ASCII symbols; each counts as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_START, _WITHIN_WORD = 0, 1


class PieceCounter:
    """A trie over a WordPiece vocabulary, with failure links and failure pop counts.

    It has one root for word-initial pieces and one for continuation pieces.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure: list[int | None] = [None] * len(self._children)
        self._pops = [0] * len(self._children)
        self._link(terminal_nodes)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it cannot be tokenized."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                n_pieces += pops[node]
                if (node := failure[node]) is None:
                    return None
            node = children[node][character]
        while node != _WITHIN_WORD:
            n_pieces += pops[node]
            if (node := failure[node]) is None:
                return None
        return n_pieces

    def _insert(self, piece: str) -> int:
        node = _WORD_START
        if piece.startswith(CONTINUATION) and piece != CONTINUATION:
            node = _WITHIN_WORD
            piece = piece.removeprefix(CONTINUATION)
        for character in piece:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since each depends on those of shallower nodes."""
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _WITHIN_WORD, 1
                    continue
                fallback = self._failure[parent]
                n_pops = self._pops[parent]
                while (
                    fallback is not None and character not in self._children[fallback]
                ):
                    fallback, n_pops = (
                        self._failure[fallback],
                        n_pops + self._pops[fallback],
                    )
                if fallback is not None:
                    self._failure[node] = self._children[fallback][character]
                    self._pops[node] = n_pops


def sentencepiece_vocabulary(path: str) -> list[str]:
    """Load a SentencePiece model's vocabulary and convert it to WordPiece format.

    Pieces without the word-start marker become continuations. Single characters may also start
    a word.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith("▁") or len(piece) == 1:
            pieces.add(piece.lstrip("▁"))
        if not piece.startswith("▁"):
            pieces.add(CONTINUATION + piece)
    return sorted(pieces - {""})


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_words``, ``n_tokens`` and ``n_unknown`` of ``text``.

    Words are split on whitespace and punctuation, with no length limit. A word that cannot be
    tokenized counts as one unknown token. Null or empty text gives zero counts, and rows are not
    deduplicated. No shuffle is required.
    """
    configure_workers(documents.sparkSession)
    pieces = frozenset(vocabulary)

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count_udf(texts: pa.Array) -> pa.Array:
        cache = _worker_cache(pieces)
        return pa.concat_arrays(
            [_count_batch_tokens(texts[rows], cache) for rows in bounded_slices(texts)]
        )

    return documents.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def _count_batch_tokens(texts: pa.Array, cache: WordCache) -> pa.StructArray:
    spans = split_words(texts)
    span_counts = (
        cache.values_of(spans.distinct).flatten().to_numpy().reshape(-1, len(COUNTS))
    )
    return pa.StructArray.from_arrays(
        [spans.totals(column) for column in span_counts.T], COUNTS
    )


@lru_cache(maxsize=1)
def _worker_cache(pieces: frozenset[str]) -> WordCache:
    """Return the worker's cache of counts per space-delimited span, reused across tasks."""
    counter = PieceCounter(pieces)

    def compute_counts(spans: list[str]) -> pa.Array:
        counts = []
        for span in spans:
            lengths = [counter.count(word) for word in _WORD.findall(span)]
            n_unknown = lengths.count(None)
            counts += len(lengths), sum(filter(None, lengths)) + n_unknown, n_unknown
        return pa.FixedSizeListArray.from_arrays(
            np.array(counts, np.int32), len(COUNTS)
        )

    return WordCache(compute_counts)
