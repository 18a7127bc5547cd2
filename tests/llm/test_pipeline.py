"""End-to-end pipeline tests on a sample corpus with injected synthetic documents."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, perturb_text


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    sample = pq.read_table(data_dir / "sf0.01" / "documents.parquet")
    labels = pq.read_table(data_dir / "sf0.01" / "labels.parquet")
    labelled_rows = sample.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    clean_rows = [
        row
        for row in labelled_rows
        if (row["quality"], row["toxic"], row["lang"]) == (1, 0, "en")
    ]
    words = " ".join(row["text"] for row in clean_rows).split(" ")[::-1]
    base_texts = [" ".join(words[start::23][:300]) for start in range(7)]
    injected_docs = {
        2001: base_texts[0],
        2002: f"{base_texts[1]} stupid idiot",
        2003: "### ".join(base_texts[2].split()),
        2004: base_texts[3],
        2005: perturb_text(base_texts[3], 1, 1),
        2006: f"{base_texts[4]} {base_texts[6]}",
        2007: f"{base_texts[6]} {base_texts[5]}",
    }
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 3000),
        (None, "no id"),
        (2001, base_texts[0]),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_docs.items(), *edge_cases]
    ]
    docs = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    docs = docs.append_column("spans", pa.repeat("extra", len(docs)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    shutil.copy(data_dir / "sf0.01" / "labels.parquet", tmp_path)

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, input_df, sf_dir):
            assert input_df.columns == docs.column_names
            stage_inputs.append(input_df.collect())
            return stage(spark, input_df, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    remaining_ids = [
        sorted(row.doc_id - 2000 for row in rows if row.doc_id in injected_docs)
        for rows in stage_inputs
    ]
    assert remaining_ids[1:] == [
        [1, 1, 3, 4, 5, 6, 7],
        [1, 1, 4, 5, 6, 7],
        [1, 4, 6, 7],
        [1, 4, 6, 7],
    ]
    final_docs = {row.doc_id: row for row in stage_inputs[-1]}
    assert [final_docs[2000 + n].text.strip() for n in (1, 4, 6, 7)] == [
        base_texts[n] for n in (0, 3, 4, 5)
    ]
    assert (final_docs[2006].n_chars, final_docs[2006].spans) == (
        len(base_texts[4]) + 1,
        "extra",
    )
    assert sum(piece.piece == 0 for piece in pieces) == len(final_docs)


def test_removes_repeats_of_at_least_51_words_or_400_bytes(spark):
    short_words = " ".join(f"a{i:02}" for i in range(51))
    below_threshold = " ".join(f"bcd{i:02}" for i in range(50))
    cjk_text = "".join(chr(0x4E00 + i) for i in range(134))
    repeats = [short_words, below_threshold, cjk_text]
    texts = [f"{marker} {repeat} {marker}" for repeat in repeats for marker in "xy"]
    docs = documents(spark, enumerate([*texts, None, ""]))
    result_rows = (
        corpus_pipeline.remove_repeated_passages(spark, docs, "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result_rows] == [
        "xx",
        "yy",
        *texts[2:4],
        "xx",
        "yy",
        None,
        "",
    ]


def test_every_stage_handles_empty_input(spark, data_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(data_dir / "sf0.001")).collect() == []
