"""Test encoding against reference tokenizer libraries and packing against exhaustive search."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.build import make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, generate_text, with_edge_case_rows
from tillworks.llm import bin_completion, packing
from tillworks.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    TreeDecoder,
    TreeEncoder,
    read_ranks,
)
from tillworks.llm.corpus import tokenizer_file
from tillworks.llm.queries import BYTE_VOCABULARY, PACKING_VOCABULARY, packing_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file(BYTE_VOCABULARY))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rows = with_edge_case_rows(
        [
            generate_text(1, 40_000),
            generate_text(2, 3_000).replace(" ", ""),
            "<|endoftext|>",
        ]
    )
    codec = BytePairCodec(spark, ranks)
    reference = make_tiktoken_encoding(ranks)
    encoded_df = documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_unicode_whitespace_and_symbol_splitting_matches_tiktoken(ranks):
    rng = random.Random(1)
    alphabet = [*" \n\r\t\x0b\x1c\x1f\x85\xa0 ​　'sStd1²½é́_😀ǅ", "  "]
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(3_000)]
    expected = make_tiktoken_encoding(ranks).encode_batch(texts)
    assert TreeEncoder(ranks)(pa.array(texts)).to_pylist() == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_bpe_merges_match_tiktoken_for_any_rank_order(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = make_tiktoken_encoding(ranks).encode(text * 3)
    assert TreeEncoder(ranks)(pa.array([text * 3])).to_pylist() == [expected]


def test_decoding_unknown_token_id_raises():
    with pytest.raises(ValueError, match="vocabulary"):
        TreeDecoder(BYTE_RANKS | {b"ab": 300})(pa.array([[299]]))


def can_pack(sizes: list[int], capacities: list[int]) -> bool:
    """Check by exhaustive search whether the items fit in bins with the given remaining capacities."""
    if not sizes:
        return True
    candidate_bins = (
        capacities.index(capacity)
        for capacity in set(capacities)
        if capacity >= sizes[0]
    )
    return any(
        can_pack(
            sizes[1:], [*capacities[:i], capacities[i] - sizes[0], *capacities[i + 1 :]]
        )
        for i in candidate_bins
    )


def test_bin_completion_is_optimal_on_small_cases_and_beats_best_fit_on_some():
    rng, wins = random.Random(1), 0
    for _ in range(1_000):
        sizes = sorted(
            (rng.randint(3, rng.choice([14, 30])) for _ in range(11)), reverse=True
        )
        bins = bin_completion.pack(sizes, 30)
        assert Counter(size for bin_items in bins for size in bin_items) == Counter(
            sizes
        )
        assert max(map(sum, bins)) <= 30 and not can_pack(sizes, [30] * (len(bins) - 1))
        wins += len(bins) < len(bin_completion.pack_best_fit(sizes, 30))
    assert wins > 10


def test_bin_completion_is_near_optimal_on_triplet_instances():
    rng = random.Random(2)
    size_pairs = [
        (rng.randint(1_025, 1_500), rng.randint(1_025, 1_500)) for _ in range(700)
    ]
    sizes = [
        size
        for first, second in size_pairs
        for size in (first, second, 4096 - first - second)
    ]
    assert (
        len(bin_completion.pack(sizes, 4096))
        <= 735
        < len(bin_completion.pack_best_fit(sizes, 4096))
    )


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(tokenizer_file(PACKING_VOCABULARY)).read_text(encoding="utf-8")


def generate_fuzz_texts(seed: int) -> pa.Array:
    """Generate random texts from characters and tokens that tokenizers treat specially."""
    alphabet = [
        *" \n\t\0\x1c\x85\xa0\xad\u2028\u0301\u0338\u212a\u1100\u1161'’sSTaé1²½İΣǅß_.<😀日"
    ]
    alphabet += [
        "\U00031350",
        "\U0002ebf0",
        "\U00010d50",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(seed)
    return pa.array(
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2_000)
    )


def test_each_word_is_tokenized_once_regardless_of_case_and_punctuation(definition):
    tokenizer = mock.Mock(wraps=Tokenizer.from_str(definition))
    with mock.patch.object(
        packing, "Tokenizer", mock.Mock(from_str=lambda _: tokenizer)
    ):
        encoder = packing._Encoder(definition)
    reference = packing._Encoder(definition)
    words = sorted(set(generate_text(1, 300).split()))
    for convert_case in (str.lower, str.title, str.upper):
        for template in ("{}", "{},", "({})", "{}7"):
            texts = pa.array(
                [" ".join(template.format(convert_case(word)) for word in words)]
            )
            assert encoder.by_word(texts) == reference.whole(texts)
    calls = [*tokenizer.encode.call_args_list, *tokenizer.model.tokenize.call_args_list]
    assert sum(len(call.args[0].split()) for call in calls) == len(words) + len(",()7")


@pytest.mark.parametrize(
    "change",
    [
        lambda config: None,
        lambda config: config.update(added_tokens=[]),
        lambda config: config["added_tokens"][1].update(normalized=True),
        lambda config: config.update(normalizer=None),
        lambda config: config.update(pre_tokenizer={"type": "WhitespaceSplit"}),
    ],
    ids=[
        "as given",
        "no added tokens",
        "normalised added token",
        "cased",
        "split at spaces",
    ],
)
def test_encoding_by_word_respects_tokenizer_config(definition, change):
    change(config := json.loads(definition))
    encoder = packing._Encoder(json.dumps(config))
    for texts in (
        pa.array([""]),
        pa.array(["it's"]),
        generate_fuzz_texts(1),
        generate_fuzz_texts(2)[5:],
        generate_fuzz_texts(1),
    ):
        assert encoder.by_word(texts) == encoder.whole(texts)


def test_full_word_cache_resets_without_changing_token_ids(definition, monkeypatch):
    monkeypatch.setattr("tillworks.llm.word_ids._CACHED_BYTES", 10_000)
    encoder = packing._Encoder(definition)
    for seed in range(30):
        texts = pa.array([generate_text(seed, 100), generate_text(0, 10)])
        assert encoder.by_word(texts) == encoder.whole(texts)
        assert encoder.words.known.nbytes + encoder.words.ids.nbytes < 15_000


@pytest.mark.parametrize("by_word", [False, True])
def test_packed_sequences_contain_every_token_exactly_once(spark, by_word):
    texts = [generate_text(seed, seed) for seed in range(1, 60)] + [
        "ΟΔΟΣ é ́ İ\x1c<|endoftext|>"
    ]
    rows = with_edge_case_rows([*texts, generate_text(0, 5_000)])
    tokenizer_path = tokenizer_file(PACKING_VOCABULARY)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 128)):
            chunk = ids[start : start + 128]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))

    chunks_df = packing.tokenise_and_split(
        documents(spark, rows), tokenizer_path, 128, 1, by_word
    )
    packed_df = packing.pack(chunks_df, 128, shard_pieces=len(expected) // 2 + 1)
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequences = {
        row.sequence_id: row.ids for row in packing.sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= math.ceil(sum(row.length for row in packed_rows) / 128) + 3


def test_packing_preserves_extra_columns_and_overwrites_output_columns(spark):
    chunks_df = make_df(
        spark, "length int, row int, shard int, offset int", [(2, 7, 8, 9)] * 2
    )
    assert_same_rows(
        packing.pack(chunks_df, 4).drop("sequence_id"), [(2, 7, 8, 0), (2, 7, 8, 2)]
    )


def test_packing_plan_is_empty_for_empty_input(spark):
    assert packing_plan(documents(spark, [])).collect() == []
