"""Tests that each pipeline stage processes the output of the previous stage."""

from itertools import cycle

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import make_df, records, list_data_files, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def line(seed: int, n_words: int = 100) -> str:
    return " ".join(generate_words(seed, n_words))


def test_applies_each_stage_and_reuses_outputs_on_rerun(spark, tmp_path):
    texts = {doc_id: line(doc_id) for doc_id in range(100)}
    texts |= {
        100: "spam and eggs " * 40,
        101: texts[1],
        102: f"{line(102)}\n{texts[2]}",
        103: f"{texts[3]} more",
    }
    texts |= {
        104: line(104, 5000),
        None: line(105),
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    texts[106] = " ".join(
        "edited" if pos % 50 == 49 else word
        for pos, word in enumerate(texts[4].split())
    )
    rows = list(
        zip(
            texts,
            texts.values(),
            cycle(["en", None]),
            cycle(["web", "web", None]),
            cycle([None]),
        )
    )
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]), "kept", "rate", "token_ids"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = records(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert {tuple(df.dtypes) for df in stage_dfs} == {
        tuple(make_df(spark, DOCUMENTS_SCHEMA, []).dtypes)
    }
    filtered, line_deduped, doc_deduped, mixed = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )
    assert filtered.keys() == {*range(100), 101, 102, 103, 104, 106, None}
    assert filtered.keys() - line_deduped.keys() == {101, 103} and line_deduped[
        102
    ] == line(102)
    assert (
        line_deduped[106] == texts[106]
        and min(len(text.split()) for text in line_deduped.values()) >= 50
    )
    assert line_deduped.keys() - doc_deduped.keys() == {106}
    assert mixed.items() < doc_deduped.items() and len(mixed) == pytest.approx(
        len(doc_deduped) / 2, rel=0.5
    )
    assert {row["doc_id"] for row in encoded} == mixed.keys()
    assert all(
        row["round_trip"] and row["n_chars"] == len(mixed[row["doc_id"]])
        for row in encoded
    )

    output_files = list_data_files(tmp_path / "out")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        encoded
    )
    assert list_data_files(tmp_path / "out") == output_files


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES])
def test_each_stage_handles_null_and_empty_texts(spark, tmp_path, name):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, None, "", "", " \n", line(0)])
    ]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, make_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)
    )
    ids = {doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")}
    expected = {5} if name == "quality_rules" else set(range(6))
    assert ids <= expected if name == "source_mixing" else ids == expected


def test_empty_table(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
