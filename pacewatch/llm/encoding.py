"""Encode text as token ids with the ``tokenizers`` library."""

import json
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from pacewatch.llm.words import (
    WordCache,
    bounded_slices,
    lengths_to_offsets,
    split_words,
)

IDS = pa.list_(pa.int32())

# Peak memory during encoding is over ten times the text size, and Arrow's pool would retain it.
_SLICE_BYTES = 2 * 1024 * 1024

_SPACING_PROBE = " It's  12 o'clock,\tn'est-ce pas ?\n\nNew York ́x\r\n"

# A plain word consists of Latin or Cyrillic letters that are unchanged by Unicode normalisation,
# optionally followed by one punctuation mark.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0134-\u017e\u0400-\u045f"
_MARKS = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]?$"

# CLIP's normalisation and pre-tokenization steps. For printable ASCII and _LETTERS, they reduce to
# lowercasing, extracting the matches of _PIECE and applying byte-level encoding.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PIECE = re.compile(f"[{_LETTERS}]+|{_CONTRACTIONS}|[0-9]|[^0-9{_LETTERS}]+")


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer definition and its end-of-document token id.

    The encoder is serialized with each task, so only the driver needs the tokenizer file.
    ``frugal`` trades speed for lower memory use without changing the ids. With ``by_stem``, "The",
    "the" and "the," share one cache entry, and the comma is encoded separately.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool
    largest_id: int
    frugal: bool = False
    by_stem: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "TextEncoder":
        """Create an encoder from a tokenizer JSON file.

        Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. The
        ids are the same, but each distinct word is encoded only once, which is much faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        text_ids, *ids_per_word = _encode(
            tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()]
        ).to_pylist()
        if by_word and text_ids != [
            token_id for word_ids in ids_per_word for token_id in word_ids
        ]:
            raise ValueError(
                f"{path} depends on white space and cannot be applied word by word"
            )
        largest_id = max(end_id, *tokenizer.get_vocab().values())
        by_stem = by_word and _supports_stem_encoding(tokenizer)
        return cls(definition, end_id, by_word, largest_id, by_stem=by_stem)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without special tokens and append ``end_id``. Null counts as empty."""
        if not self.frugal:
            return pa.concat_arrays(
                [self._encode_slice(texts[rows]) for rows in bounded_slices(texts)]
            )
        chunks = []
        for rows in bounded_slices(texts, _SLICE_BYTES):
            chunks.append(self._encode_slice(texts[rows]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        tokenizer, cache = _worker_state(self.definition)
        if self.by_word:
            words = split_words(texts)
            encode_words = (
                partial(_encode_by_stem, cache) if self.by_stem else cache.values_of
            )
            ids_per_word = encode_words(words.distinct)
            ids = ids_per_word.take(words.codes).flatten()
            lengths = words.totals(ids_per_word.value_lengths().to_numpy())
        else:
            ids_per_text = _encode(tokenizer, texts.fill_null("").to_pylist())
            ids = ids_per_text.flatten()
            lengths = ids_per_text.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.to_numpy(), lengths_to_offsets(lengths)[1:], self.end_id
        )
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths + 1), pa.int32()), terminated_ids
        )


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an array of ids encoded as little-endian 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return checksum(ids)


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], IDS)


def _split_stems(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into stem and suffix; return the distinct parts and each word's two indices.

    A plain word splits into its lowercased letters and its trailing punctuation mark. Any other
    word is left unchanged. The suffix is empty if no punctuation is split off.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    suffixes = pa.array(["", *_MARKS])
    stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), words)
    suffix_indices = pc.index_in(
        pc.utf8_slice_codeunits(words, -1), value_set=suffixes
    ).fill_null(0)
    parts = pa.concat_arrays([suffixes, stems]).dictionary_encode()
    suffix_codes, stem_codes = np.split(parts.indices.to_numpy(), [len(suffixes)])
    word_suffix_codes = suffix_codes[pc.if_else(is_plain, suffix_indices, 0).to_numpy()]
    return parts.dictionary, np.column_stack([stem_codes, word_suffix_codes])


def _encode_by_stem(cache: WordCache, words: pa.Array) -> pa.ListArray:
    parts, part_indices = _split_stems(words)
    ids = cache.values_of(parts).take(part_indices.ravel())
    return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)


def _supports_stem_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a word into stem and suffix preserves its pre-tokenization."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_occur_in_plain_word = re.compile(f"[{_LETTERS}]*[{_MARKS}]?").fullmatch
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(can_occur_in_plain_word, added_tokens))
    ):
        return False

    def pre_tokenize(*texts: str) -> list[str]:
        normalized = map(normalizer.normalize_str, filter(None, texts))
        return [
            piece
            for text in normalized
            for piece, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    probes = [
        f"{letter}e{letter}{suffix}"
        for letter in _list_letters()
        for suffix in ["", *_MARKS]
    ]
    parts, part_indices = _split_stems(pa.array(probes))
    split_probes = parts.to_numpy(zero_copy_only=False)[part_indices]
    return all(
        pre_tokenize(word) == pre_tokenize(*word_parts)
        for word, word_parts in zip(probes, split_probes)
    )


def _has_clip_preprocessing(definition: str) -> bool:
    """Return whether preprocessing matches CLIP's exactly and no added token is normalized."""
    config = json.loads(definition)
    return (
        (config.get("normalizer") or {}).get("normalizers") == _CLIP_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers") == _CLIP_SPLITTERS
        and not any(token["normalized"] for token in config.get("added_tokens", []))
    )


def _make_direct_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Build a faster word-level equivalent of ``_encode`` for a tokenizer with CLIP preprocessing.

    The library tracks every character's offset during preprocessing, which takes several times
    longer than the merges. This encoder passes pre-tokenized pieces directly to the model. It falls
    back to the full pipeline for words with added tokens or characters ``_PIECE`` does not support.
    """
    added_token_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    needs_fallback = re.compile(
        "|".join([f"[^!-~{_LETTERS}]", *added_token_patterns])
    ).search
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    byte_level_table = {
        ord(letter): pre_tokenize(letter)[0][0] for letter in _list_letters()
    }

    def encode_word(word: str) -> list[int]:
        lowercased = word.lower()
        return [
            token.id
            for piece in (
                [lowercased] if lowercased.isalpha() else _PIECE.findall(lowercased)
            )
            for token in tokenize(
                piece if piece.isascii() else piece.translate(byte_level_table)
            )
        ]

    def encode(words: list[str]) -> pa.ListArray:
        fallback_words = list(filter(needs_fallback, words))
        fallbacks = dict(
            zip(
                fallback_words,
                tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False),
            )
        )
        return pa.array(
            [
                fallbacks[word].ids if word in fallbacks else encode_word(word)
                for word in words
            ],
            IDS,
        )

    return encode


def _list_letters() -> list[str]:
    return re.findall(f"[{_LETTERS}]", "".join(map(chr, range(ord(max(_LETTERS)) + 1))))


@lru_cache(maxsize=1)
def _worker_state(definition: str) -> tuple[Tokenizer, WordCache]:
    """Return the tokenizer and word cache, which each worker reuses across tasks."""
    tokenizer = _load(definition)
    if _has_clip_preprocessing(definition):
        return tokenizer, WordCache(_make_direct_encoder(tokenizer))
    return tokenizer, WordCache(partial(_encode, tokenizer))
