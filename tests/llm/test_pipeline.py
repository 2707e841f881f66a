"""End-to-end pipeline tests on a small corpus with documents for each filter stage to remove."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.llm import latent
from reelmill.sources.folders import materialize
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    random_text,
    replace_random_words,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "score": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

BENCHMARK_TEXT = random_text(random.Random(2), 30)

# Synthetic (doc_id, text, lang) rows.
EDGE_CASE_ROWS = {
    "plain": (1, random_text(random.Random(3), 80), "aa"),
    "repeat": (1, random_text(random.Random(3), 80), "aa"),
    "copy": (2, random_text(random.Random(3), 80), None),
    "long": (3, random_text(random.Random(4), 20_000), "aa"),
    "null text": (4, None, "aa"),
    "empty text": (5, "", None),
    "no id": (None, random_text(random.Random(5), 80), "aa"),
    "leak without id": (
        None,
        f"{random_text(random.Random(6), 80)} {BENCHMARK_TEXT}",
        None,
    ),
    "all null": (None, None, None),
}


def edge_case_documents(spark):
    docs_df = create_local_table(
        spark, list(EDGE_CASE_ROWS.values()), "doc_id long, text string, lang string"
    )
    return with_conflicting_columns(
        docs_df,
        "document",
        "row",
        "id",
        "count",
        "score",
        "predicted",
        "item_id",
        "piece",
        "offset",
    )


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    clean_texts = [
        *(random_text(rng, 200) for _ in range(40)),
        random_text(rng, 20_000),
    ]
    removed_by_stage = [
        [None, "", "12 + 30 = 42"],
        [random_text(rng, 100).upper().replace(" ", "!! ") for _ in range(20)],
        [clean_texts[0], replace_random_words(rng, clean_texts[1], 2)],
        [f"{random_text(rng, 100)} {benchmark_text} {random_text(rng, 100)}"],
        [],
    ]
    texts = [
        *clean_texts,
        *(text for stage_texts in removed_by_stage for text in stage_texts),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "aa" if doc_id % 5 else None, "given")
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, int(text not in removed_by_stage[1]))
            for doc_id, text in enumerate(texts)
            if doc_id % 3
        ],
        benchmark=[(1, benchmark_text), (2, None)],
    )
    docs_df, next_id_to_remove = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ), len(clean_texts)
    for (_, stage), removed in zip(
        corpus_pipeline.PIPELINE_STAGES, removed_by_stage, strict=True
    ):
        assert (
            docs_df.columns == list(SCHEMAS["documents"])
            and docs_df.first().score == "given"
        )
        docs_df, next_id_to_remove = materialize(
            stage(spark, docs_df, data_dir)
        ), next_id_to_remove + len(removed)
        assert {row.doc_id for row in docs_df.collect()} == {
            *range(len(clean_texts)),
            *range(next_id_to_remove, len(texts)),
        }


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("language_id", {"null text", "empty text", "all null"}),
        ("quality_classifier", set()),
        ("ngram_jaccard_join", {"repeat", "copy"}),
        ("benchmark_decontamination", {"leak without id"}),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, removed
):
    docs_df = edge_case_documents(spark)
    data_dir = write_corpus(
        tmp_path, labels=[(None, 0), (1, None)], benchmark=[(None, BENCHMARK_TEXT)]
    )
    filtered_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs_df, data_dir)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs_df.dtypes and {
        value for row in rows for value in row[3:]
    } == {"given"}
    assert Counter(row[:3] for row in rows) == Counter(
        row for case_name, row in EDGE_CASE_ROWS.items() if case_name not in removed
    )


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    row_counts = []
    original_gram_times = latent._gram_times
    monkeypatch.setattr(
        latent,
        "_gram_times",
        lambda df, probe: row_counts.append(df.count())
        or original_gram_times(df, probe),
    )
    rng = random.Random(7)
    texts = [
        *(f"{random_text(rng, 100)} " * 200 for _ in range(50)),
        f"{random_text(rng, 80)} {BENCHMARK_TEXT}",
    ]
    docs_df = create_local_table(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
    filtered_df = corpus_pipeline.keep_uncontaminated(
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    )
    assert set(row_counts) == {len(texts)} and {
        row.doc_id for row in filtered_df.select("doc_id").collect()
    } == set(range(50))


def test_packing_handles_edge_case_rows_in_isolation(spark, tmp_path):
    pieces = corpus_pipeline.pack_into_sequences(
        spark, edge_case_documents(spark), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS.values()
    )
    assert [row.length for row in pieces if row.doc_id in (4, 5)] == [1, 1]
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} < set(
        packed_df.columns
    )
