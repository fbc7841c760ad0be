"""Tests for the corpus pipeline. The corpus is synthetic, with nonsense words as toxic terms."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from schoolmart.llm.corpus import read_table, write_and_reload
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import collect_sorted_rows, table

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(150)} | {
    150: None,
    151: generate_text("long", 100_000),
}
DROPPED_DOCS_BY_STAGE = {
    "toxicity": {
        n: f"{generate_text(n, 50)} snarf {generate_text(-n, 50)} grumbolt"
        for n in range(200, 230)
    },
    "exact_dedup": {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].replace(" ", "\n"), 302: ""},
    "near_dedup": {
        400: replace_random_words(CLEAN_DOCS[2], 0, 2),
        401: CLEAN_DOCS[3].replace("a", "A"),
    },
    "decontamination": {
        500: f"{generate_text(500, 90)} {BENCHMARK_ITEM}",
        501: replace_random_words(BENCHMARK_ITEM, 0, 8),
    },
}
EXTRA_COLUMNS = ("score", "row", "kept", "leaks", "label", "length")


def write_corpus(spark, output_dir: Path, texts: dict) -> str:
    labels = [(n, int(n in DROPPED_DOCS_BY_STAGE["toxicity"])) for n in texts if n % 5]
    tables = {
        "documents": documents(spark, texts.items(), *EXTRA_COLUMNS),
        "labels": table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": table(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs_to_drop = {
        doc_id: text
        for texts in DROPPED_DOCS_BY_STAGE.values()
        for doc_id, text in texts.items()
    }
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | docs_to_drop
    )


def test_each_stage_drops_expected_documents_and_preserves_other_rows(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = [
            row
            for row in collect_sorted_rows(docs_df)
            if row[0] not in DROPPED_DOCS_BY_STAGE[name]
        ]
        docs_df = write_and_reload(stage(spark, docs_df, folder))
        assert docs_df.columns == ["doc_id", "text", *EXTRA_COLUMNS]
        assert collect_sorted_rows(docs_df) == expected


def test_pipeline_packs_clean_documents_and_removes_intermediate_output(spark, folder):
    def list_checkpoint_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    dirs_before = list_checkpoint_dirs()
    packed_df = corpus_pipeline.run(spark, folder)
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")
    } == CLEAN_DOCS.keys()
    assert len(list_checkpoint_dirs() - dirs_before) == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
        )
        == []
    )
