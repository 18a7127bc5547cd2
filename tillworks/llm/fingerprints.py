"""Order MinHash fingerprints as native column expressions, with no Python UDFs or shuffles.

Based on Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). A text's k-mers
are numbered by occurrence so that repeats count. For each permutation, the lowest-ranked k-mers are
selected, restored to text order and hashed as a tuple. Two fingerprints match at a position only if
the texts share those k-mers *in the same order*, so, unlike with plain MinHash, reordering
paragraphs lowers similarity.

The permutations are rotations of a single random hash. Each one's lowest k-mers are therefore
adjacent in one sorted array, and a text needs two sorts regardless of fingerprint length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are words, or single characters from the Thai block upwards, where spaces may be rare.
_SYMBOL = r"[\x{21}-\x{DFF}]{1,32}|\S"

# An entry is a packed long: the k-mer's hash in the high bits, its text position in the low bits.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `permutations` hashes, each over `tuple_size` k-mers of `k` tokens."""

    k: int = 2
    tuple_size: int = 2
    permutations: int = 48

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a hex fingerprint of the full text, independent of other rows and columns.

        Null, empty and blank texts have the same fingerprint. Trailing k-mers are shorter than
        `k`, so even a single word produces one. Whitespace only separates tokens.
        """
        tokenized = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SYMBOL), 0)
        return _let(
            tokenized,
            lambda tokens: _let(
                _binary_search_steps(tokens), lambda steps: self._of(tokens, steps)
            ),
        )

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the fraction of positions at which two fingerprints match, from 0 to 1."""
        matches = F.zip_with(
            _split_fingerprint(fingerprint), _split_fingerprint(other), F.equal_null
        )
        return F.size(F.array_remove(matches, False)) / self.permutations

    def _of(self, tokens: Column, steps: Column) -> Column:
        def encode_k_mer(first_token: Column, position: Column) -> Column:
            next_tokens = (
                F.get(tokens, position + offset) for offset in range(1, self.k)
            )
            return _pack_entry(F.xxhash64(first_token, *next_tokens), position)

        k_mers = F.sort_array(F.transform(tokens, encode_k_mer))
        ranked = F.sort_array(
            _let(k_mers, lambda entries: _number_occurrences(entries, steps))
        )
        return _let(ranked, lambda entries: self._signature(entries, steps))

    def _signature(self, ranked: Column, steps: Column) -> Column:
        def hash_tuple(origin: Column) -> Column:
            lower_bound = _binary_search_max_count(
                steps, lambda count: F.get(ranked, count - 1) < origin
            )
            in_text_order = F.sort_array(
                _let(lower_bound, lambda start: self._lowest(ranked, start))
            )
            return F.lpad(
                F.hex(F.hash(in_text_order["k_mer"]) + (1 << 31)), _HEX_DIGITS, "0"
            )

        stride = ((1 << 64) // self.permutations) & ~_POSITION_MASK
        origins = F.array(
            *(F.lit(i * stride - (1 << 63)) for i in range(self.permutations))
        )
        return F.lower(F.array_join(F.transform(origins, hash_tuple), ""))

    def _lowest(self, ranked: Column, start: Column) -> Column:
        """Return `tuple_size` entries from `start`, wrapping around, as (place, k_mer) structs."""
        count = F.greatest(F.size(ranked), F.lit(1))
        entries = (
            F.get(ranked, (start + offset) % count) for offset in range(self.tuple_size)
        )
        return F.array(*(_unpack_entry(entry) for entry in entries))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`; Spark would otherwise recompute it per lambda element."""
    return F.transform(F.array(value), body)[0]


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return _get_entry_hash(hash_value).bitwiseOR(position)


def _get_entry_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _unpack_entry(entry: Column) -> Column:
    return F.struct(
        entry.bitwiseAND(_POSITION_MASK).alias("place"),
        _get_entry_hash(entry).alias("k_mer"),
    )


def _split_fingerprint(fingerprint: Column | str) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)


def _binary_search_steps(values: Column) -> Column:
    """Return the step sizes for a binary search over `values`, as descending powers of two."""
    powers = F.array(*(F.lit(1 << bit) for bit in reversed(range(_POSITION_BITS))))
    return F.filter(powers, lambda power: power <= F.size(values))


def _binary_search_max_count(
    steps: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest count that satisfies `predicate`, or 0 if none does."""
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(predicate(count + step), count + step).otherwise(
            count
        ),
    )


def _number_occurrences(k_mers: Column, steps: Column) -> Column:
    """Rehash each sorted entry with the number of earlier occurrences of its k-mer in the text."""

    def rehash_entry(entry: Column, index: Column) -> Column:
        def is_same_k_mer(lag: Column) -> Column:
            return F.get(k_mers, index - lag) >= _get_entry_hash(entry)

        occurrence = F.when(
            is_same_k_mer(F.lit(1)), _binary_search_max_count(steps, is_same_k_mer)
        ).otherwise(0)
        return _pack_entry(
            F.xxhash64(_get_entry_hash(entry), occurrence),
            entry.bitwiseAND(_POSITION_MASK),
        )

    return F.transform(k_mers, rehash_entry)
