"""Tests for chunk and suffix-array deduplication against brute force, on synthetic text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tillworks.llm import chunk_dedup, suffix_array, suffix_dedup
from tillworks.llm.chunk_dedup import Chunker, mark_repeated_chunks
from tillworks.llm.queries import repeated_substrings
from tillworks.llm.spans import remove_spans_from_bytes, remove_spans_from_text
from tillworks.llm.suffix_dedup import mark_repeats, repeat_groups
from tillworks.operators.joins import lookup

PASSAGE = generate_text(1, 80)


def runs(covered: bytearray, shortest: int = 1) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\1{%d,}" % shortest, covered)]


def mark_repeated_bytes(texts: list[bytes], length: int) -> list[bytearray]:
    windows_by_text = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    masks = [bytearray(len(text)) for text in texts]
    for mask, windows in zip(masks, windows_by_text):
        for i, window in enumerate(windows):
            if counts[window] > 1:
                mask[i : i + length] = b"\1" * length
    return masks


def extract_spans(rows) -> list[tuple]:
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in rows]


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(PASSAGE.encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(chunk_dedup._GEAR[byte])) % 2**32
        expected.append(state)
    assert chunk_dedup.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    def get_chunks(text: bytes) -> set[bytes]:
        return {text[start:stop] for start, stop in pairwise(Chunker().bounds(text))}

    text = generate_text(2, 2_000).encode()
    assert len(get_chunks(text)) > 300
    assert (
        len(get_chunks(text) - get_chunks(text[:999] + b"inserted" + text[999:])) <= 4
    )


def test_chunk_boundaries_are_independent_of_tile_size(monkeypatch):
    text = (generate_text(3, 900) + "ab" * 900).encode()
    expected = Chunker().bounds(text)
    monkeypatch.setattr(chunk_dedup, "_TILE_BYTES", 100)
    assert Chunker().bounds(text).tolist() == expected.tolist()
    assert np.diff(expected).max() <= Chunker().max_bytes


def test_repeated_chunks_match_sequential_scan(spark):
    passages = [
        f"{generate_text(n, n)} {generate_text(n % 9, 51)} {generate_text(n + 99, 30)}"
        for n in range(20, 56)
    ]
    rows = with_edge_case_rows(
        [*passages, f"{PASSAGE} and {PASSAGE}", generate_text(777, 40_000)]
    )
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start, stop in pairwise(Chunker().bounds(data)):
            if data[start:stop] in seen:
                mask[start:stop] = b"\1" * (stop - start)
            seen.add(data[start:stop])
        expected[doc_id, text] = runs(mask, 128)

    marked_rows = mark_repeated_chunks(documents(spark, rows)).collect()
    assert_same_rows(
        extract_spans(marked_rows), [(row[0], expected[row]) for row in rows]
    )
    assert [bool(expected[row]) for row in rows[:36]] == [False] * 9 + [True] * 27
    assert {row[name] for row in marked_rows for name in COLLIDING_COLUMN_NAMES} == {
        "extra"
    }


@settings(max_examples=150, deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from(b"\0ab"), min_size=3, max_size=12).map(bytes),
        min_size=1,
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(distinct):
    segments = sorted(distinct)
    occurrences = defaultdict(set)
    for segment_id, segment in enumerate(segments):
        for start in range(len(segment)):
            for stop in range(start + 3, len(segment) + 1):
                occurrences[segment[start:stop]].add((segment_id, start))

    def is_maximal(substring: bytes) -> bool:
        extensions = [
            ext
            for byte in (b"\0", b"a", b"b")
            for ext in (byte + substring, substring + byte)
        ]
        return all(
            len(occurrences.get(ext, ())) < len(occurrences[substring])
            for ext in extensions
        )

    expected = [
        (len(s), sorted(positions))
        for s, positions in occurrences.items()
        if len(positions) > 1 and is_maximal(s)
    ]
    array = suffix_array.build_suffix_array(segments, np.zeros(len(segments), bool), 3)
    suffixes = list(zip(array.segment.tolist(), array.start.tolist()))
    actual = [
        (n, sorted(suffixes[a:b]))
        for n, a, b in suffix_array.find_maximal_repeats(array, 3)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("length", "bucket_suffixes"), [(400, 1 << 15), (40, 8)])
def test_repeats_match_brute_force_regardless_of_bucket_size(
    spark, length, bucket_suffixes
):
    min_repeat = generate_text(5, 200, "abcdefg")[:length]
    texts = [
        f"{generate_text(seed, 9)} {PASSAGE} {generate_text(seed + 50, 9)}"
        for seed in range(10, 30)
    ]
    texts += [
        f"1{min_repeat}2",
        f"3{min_repeat}4",
        f"5{min_repeat[:-1].upper()}6",
        f"7{min_repeat[:-1].upper()}8",
    ]
    texts += [
        "b" * length,
        "c" * (length + 1),
        "de" * length,
        f"{generate_text(6, 20_000)}{PASSAGE}",
    ]
    rows = with_edge_case_rows(texts)
    encoded_texts = [(text or "").encode() for _, text in rows]
    masks = mark_repeated_bytes(encoded_texts, length)

    marked_df = mark_repeats(documents(spark, rows), length, bucket_suffixes)
    result_rows = marked_df.withColumn("kept", remove_spans_from_bytes()).collect()
    assert_same_rows(
        extract_spans(result_rows),
        [(row[0], runs(mask)) for row, mask in zip(rows, masks)],
    )
    expected_bytes = [
        bytes(b for b, is_repeated in zip(*pair) if not is_repeated)
        for pair in zip(encoded_texts, masks)
    ]
    assert sorted(row.kept for row in result_rows) == sorted(expected_bytes)
    assert {row[name] for row in result_rows for name in COLLIDING_COLUMN_NAMES} == {
        "extra"
    }


@pytest.mark.parametrize("bucket_suffixes", [1 << 15, 8])
def test_frequent_passage_does_not_cause_join_fan_out(
    spark, monkeypatch, bucket_suffixes
):
    row_count_deltas = []

    def lookup_spy(df, *args):
        joined_df = lookup(df, *args)
        row_count_deltas.append(joined_df.count() - df.count())
        return joined_df

    monkeypatch.setattr(suffix_dedup, "lookup", lookup_spy)
    texts = [
        f"{generate_text(seed, 9)} {PASSAGE} {generate_text(seed + 50, 9)}"
        for seed in range(10, 30)
    ]
    source_text = generate_text(5, 200, "abcdefg")
    texts += [
        source_text,
        *(source_text[start : start + 200] for start in (*range(0, 200, 2), 399)),
    ]
    marked_rows = mark_repeats(
        documents(spark, enumerate(texts)), 200, bucket_suffixes
    ).collect()
    masks = mark_repeated_bytes([text.encode() for text in texts], 200)
    assert_same_rows(extract_spans(marked_rows), list(enumerate(map(runs, masks))))
    assert max(row_count_deltas) <= 0


@pytest.mark.parametrize("bucket_suffixes", [1 << 15, 8])
def test_repeats_match_brute_force_for_two_min_lengths(spark, bucket_suffixes):
    min_repeat = generate_text(5, 20, "abcdefg")[:40]
    overlap_text = generate_text(6, 30, "hijklmn")[:60]
    texts = [
        f"{generate_text(seed, 9)} {PASSAGE} {generate_text(seed + 50, 9)}"
        for seed in range(10, 30)
    ]
    texts += [
        f"1{min_repeat}2",
        f"3{min_repeat}4",
        f"5{min_repeat[:-1].upper()}6",
        f"7{min_repeat[:-1].upper()}8",
    ]
    texts += [
        overlap_text,
        overlap_text[:39],
        overlap_text[21:],
        f"<{overlap_text.upper()}|{overlap_text.upper()}>",
    ]
    rows = with_edge_case_rows([*texts, "b" * 40, "c" * 41, "de" * 40])
    encoded_texts = [(text or "").encode() for _, text in rows]

    marked_rows = mark_repeats(
        documents(spark, rows), 40, bucket_suffixes, also={"short": 20}
    ).collect()
    for name, length in ("spans", 40), ("short", 20):
        actual = [
            (row.doc_id, [tuple(span) for span in row[name]]) for row in marked_rows
        ]
        masks = mark_repeated_bytes(encoded_texts, length)
        assert_same_rows(
            actual, [(row[0], runs(mask)) for row, mask in zip(rows, masks)]
        )
    assert {row[name] for row in marked_rows for name in COLLIDING_COLUMN_NAMES} == {
        "extra"
    }


def test_report_includes_51_word_passages_under_400_bytes(spark, tmp_path):
    short_words = " ".join(f"a{i:02}" for i in range(51))
    below_threshold = " ".join(f"bcd{i:02}" for i in range(50))
    cjk_text = "".join(chr(0x4E00 + i) for i in range(134))
    repeats = [short_words, below_threshold, cjk_text]
    texts = [f"{marker} {repeat} {marker}" for repeat in repeats for marker in "xy"]
    documents(spark, enumerate([*texts, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = (
        repeated_substrings(spark, str(tmp_path))
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )
    assert report == {
        "doc_id": [0, 1, 2, 3, 4, 5, 6],
        "n_bytes": [207, 207, 303, 303, 406, 406, 0],
        "n_removed": [0, 0, 0, 0, 404, 404, 0],
        "n_spans": [0, 0, 0, 0, 1, 1, 0],
        "kept_sha256": [
            sha256(text.encode()).hexdigest() for text in (*texts[:4], "xx", "yy", "")
        ],
        "n_passage_bytes": [205, 205, 0, 0, 404, 404, 0],
        "n_passages": [1, 1, 0, 0, 1, 1, 0],
    }


def test_segments_are_independent_of_tile_size(monkeypatch):
    def get_segments() -> dict[str, list]:
        segments = suffix_dedup._split_anchor_runs(
            (generate_text(3, 900) + "ab" * 900).encode(), 40, 27
        )
        return {name: values.tolist() for name, values in segments.items()}

    expected = get_segments()
    monkeypatch.setattr(suffix_dedup, "_TILE_WINDOWS", 7)
    assert get_segments() == expected


def test_repeat_group_lists_all_occurrences(spark):
    texts = ["1abcdefgh2", "33abcdefgh4", "abcdefgh5_abcdefgh", "nothing here"]
    groups = repeat_groups(documents(spark, enumerate(texts)), min_bytes=8).collect()
    assert len({row.repeat_id for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (0, 1, 9),
        (1, 2, 10),
        (2, 0, 8),
        (2, 10, 18),
    ]


@pytest.mark.parametrize("bucket_suffixes", [1 << 15, 8])
def test_long_passage_forms_single_repeat_group(spark, bucket_suffixes):
    other_passage = generate_text(2, 60)
    texts = [
        f"1{PASSAGE}2",
        f"33{PASSAGE}4{other_passage}",
        f"{PASSAGE}5{PASSAGE}",
        other_passage,
        other_passage,
        None,
        "",
    ]
    groups = defaultdict(list)
    for row in repeat_groups(
        documents(spark, enumerate(texts)), 40, bucket_suffixes
    ).collect():
        repeated_text = texts[row.doc_id].encode()[row.start : row.stop].decode()
        groups[row.repeat_id].append((row.doc_id, repeated_text))
    assert sorted(map(sorted, groups.values())) == [
        [(doc_id, PASSAGE) for doc_id in (0, 1, 2, 2)],
        [(doc_id, other_passage) for doc_id in (1, 3, 4)],
    ]


def test_multibyte_character_split_by_span_is_fully_removed(spark):
    marked_df = spark.sql(
        "SELECT 'aébcñd' AS text, array((2 AS start, 6 AS stop)) AS spans"
    )
    assert marked_df.select(
        remove_spans_from_text(), remove_spans_from_bytes()
    ).first() == ("ad", b"a\xc3\xb1d")


@pytest.mark.parametrize("mark", [mark_repeated_chunks, mark_repeats, repeat_groups])
def test_empty_input_returns_no_rows(spark, mark):
    assert mark(documents(spark, [])).collect() == []
