"""Encode batches of texts as token ids, minimising tokenizer calls without changing the output.

A corpus has many rare words, and normalising and pre-tokenizing a word costs far more than its BPE
merges. Each distinct word is therefore encoded once and cached. Where the tokenizer's rules allow,
words are also pre-tokenized in bulk, so "Word," and "word!" reuse the merges for "word".
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.arrays import sizes_to_bounds
from tillworks.llm.batches import Kernel
from tillworks.llm.words import code_points, split_words

ID_TYPE = np.dtype("<u4")

_CACHED_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# The tokenizer rules that `_RunEncoder` implements: lowercase, then split into runs of letters,
# runs of symbols and single digits.
_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RUN_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _RUN_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_UNKNOWN, _LETTER, _SIGN, _ALONE = range(4)

# Byte-level models map printable bytes to themselves and the rest to code points from U+0100.
_BYTE_SYMBOLS = np.arange(256, dtype=np.uint32)
_BYTE_SYMBOLS[np.r_[:33, 127:161, 173]] = np.arange(256, 324)


def make_word_encoder(tokenizer: Tokenizer, config: Mapping) -> Kernel:
    """Build a kernel that encodes texts as packed token ids. The tokenizer must drop whitespace."""
    supports_runs = all(config.get(step) == rules for step, rules in _RUN_RULES.items())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if supports_runs and not any(token.normalized for token in added_tokens):
        return _CachedWordEncoder(
            _RunEncoder(tokenizer, [token.content for token in added_tokens])
        )
    return _CachedWordEncoder(partial(_encode_words, tokenizer))


class _CachedWordEncoder:
    """Concatenates the token ids of each text's words, calling `encode` only on cache misses."""

    def __init__(self, encode: Kernel):
        self.encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        encoded = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return pc.binary_join(pa.ListArray.from_arrays(words.bounds, encoded), b"")

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if self.known.nbytes + self.ids.nbytes > _CACHED_BYTES:
            self._forget()
        # Arrow builds a hash table of the second array on every call, so pass the smaller one there.
        vocab_indices = pc.index_in(self.known, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses], new_words = len(self.known) + np.arange(
                len(misses)
            ), vocabulary.take(misses)
            self.ids = pa.concat_arrays([self.ids, self.encode(new_words)])
            self.known = pa.concat_arrays([self.known, new_words])
        return self.ids.take(cache_indices)

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())


class _RunEncoder:
    """Encodes words by splitting them into runs of letters, runs of symbols and single digits.

    Contractions and added tokens span run boundaries, so words that may contain one go through
    the full tokenizer pipeline instead.
    """

    def __init__(self, tokenizer: Tokenizer, added_tokens: list[str]):
        self.tokenizer = tokenizer
        self.irregular = "|".join(map(re.escape, ["'", *added_tokens]))
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.runs = _CachedWordEncoder(partial(_encode_runs, tokenizer))

    def __call__(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, self.irregular)
        ids = self.runs(
            self._spaced(self._normalised(pc.if_else(needs_fallback, "", words)))
        )
        fallback_ids = _encode_words(self.tokenizer, words.filter(needs_fallback))
        return pc.replace_with_mask(ids, needs_fallback, fallback_ids)

    def _normalised(self, words: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(words))
        normalised = map(
            self.tokenizer.normalizer.normalize_str,
            _to_list(words.filter(is_non_ascii)),
        )
        return pc.replace_with_mask(
            pc.ascii_lower(words), is_non_ascii, pa.array(normalised, "string")
        )

    def _spaced(self, words: pa.Array) -> pa.Array:
        """Insert spaces between the runs of normalised words, which must not contain newlines."""
        chars = code_points(_join_words(words, "\n"))
        for code_point in np.unique(chars[self.kinds[chars] == _UNKNOWN]):
            self.kinds[code_point] = self._kind(chr(code_point))
        char_classes = self.kinds[chars]
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _ALONE)
            )
            + 1
        )
        return pc.split_pattern(
            _decode_code_points(np.insert(chars, boundaries, ord(" "))), "\n"
        ).values

    def _kind(self, character: str) -> int:
        """Classify a character using the tokenizer.

        The tokenizer's Unicode version may differ from Python's or Arrow's.
        """
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        if len(pre_tokenize(f"a{character}a")) == 1:
            return _LETTER
        return _SIGN if len(pre_tokenize(f".{character}.")) == 1 else _ALONE


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode each word with the full tokenizer pipeline."""
    encoded = []
    for batch in batched(_to_list(words), _WORDS_PER_CALL):
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        word_starts = sizes_to_bounds([len(word) + 1 for word in batch])
        first_tokens = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        spans = pairwise((first_tokens * ID_TYPE.itemsize).tolist())
        encoded += [ids[start:stop] for start, stop in spans]
    return pa.array(encoded, pa.binary())


def _encode_runs(tokenizer: Tokenizer, runs: pa.Array) -> pa.Array:
    """Encode each run with the tokenizer's model, skipping normalisation and pre-tokenization."""
    symbols = _decode_code_points(
        _BYTE_SYMBOLS[np.frombuffer(_join_words(runs, " ").encode(), np.uint8)]
    )
    tokenize = tokenizer.model.tokenize
    ids = []
    bounds = [0]
    for run in symbols.split(chr(_BYTE_SYMBOLS[ord(" ")])):
        ids += [token.id for token in tokenize(run)]
        bounds.append(len(ids))
    packed = (
        pa.array(np.array(ids, ID_TYPE))
        .view(pa.binary(ID_TYPE.itemsize))
        .cast(pa.binary())
    )
    return pc.binary_join(pa.ListArray.from_arrays(bounds, packed), b"")


def _to_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _join_words(words: pa.Array, separator: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), separator)[
        0
    ].as_py()


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")
