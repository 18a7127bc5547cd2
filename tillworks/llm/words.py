"""Dictionary-encode the words in a batch of texts, so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillworks.llm.arrays import sizes_to_bounds


class Words(NamedTuple):
    """Dictionary-encoded texts. Text `i` has vocabulary indices `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace. `texts` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    empty_code = encoded.dictionary.index("").as_py()
    if empty_code >= 0:
        is_word = codes != empty_code
        codes = codes[is_word]
        bounds = sizes_to_bounds(is_word)[bounds]
    return Words(encoded.dictionary, codes, bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
