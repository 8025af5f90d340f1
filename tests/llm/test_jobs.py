"""Test that every job returns its documented schema on edge-case and empty inputs. All PII is synthetic."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from reelpulse.registry import discover_jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, records

JOBS = discover_jobs(["reelpulse.llm.jobs"])

# The leading columns of each job's result.
OUTPUT_SCHEMAS = {
    "nearest_vectors": "query_id LONG, rank INT, vec_id LONG, score LONG",
    "repetition_verdicts": """doc_id LONG, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG,
        n_repeat_words LONG, base_failed BOOLEAN, kept BOOLEAN""",
    "token_digests": "doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING",
    "near_duplicate_groups": "doc_id LONG, n_shingles LONG, component_id LONG, kept BOOLEAN",
    "deduplicated_lines": "doc_id LONG, text STRING",
    "personal_data_spans": """doc_id LONG, n_email LONG, n_ip LONG, n_card LONG, n_phone LONG, base_sha256 STRING,
        spans STRING""",
    "quality_scores": "doc_id LONG, held_out BOOLEAN, score DOUBLE, predicted INT",
    "main_texts": "page_id LONG, url STRING, text STRING, n_chars LONG",
    "mixture_draws": "doc_id LONG, source STRING, lang STRING, n_tokens LONG, topic LONG, rate DOUBLE, copies LONG",
    "training_triples": """anchor_id LONG, positive_id LONG, rank INT, negative_id LONG, positive_score LONG,
        negative_score LONG""",
    "formatted_chats": "conv_id LONG, fingerprint STRING, layout STRING, formatted STRING",
    "tokenizer_alignments": """doc_id LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, n_best LONG,
        count_sum LONG, groups_sha256 STRING""",
}

PII_TEXT = "🙂 from 192.0.2.7 by ann@example.org with password=3fa9c1d27be04"
TEXTS = [*enumerate([PII_TEXT, *EDGE_CASE_TEXTS]), (0, PII_TEXT), (None, None)]
VECTORS = [(0, [1.0], 1), (1, None, 1), (2, [0.5], 1), (2, [0.5], 1), (3, [0.25], 2)]
TABLES = {
    "documents": ("doc_id LONG, text STRING, lang STRING, source STRING", TEXTS),
    "pages": ("page_id LONG, html STRING, url STRING", TEXTS),
    "labels": (
        "doc_id LONG, quality INT",
        [(1, 0), (1, 0), (2, None), (4, 1), (6, 1), (8, 0), (None, 1)],
    ),
    "embeddings": ("vec_id LONG, embedding ARRAY<FLOAT>, label INT", VECTORS),
    "chat_records": ("conv_id LONG, record STRING", TEXTS),
}
ROWS = {"nearest_vectors": 2, "training_triples": 1}
CONFLICTING_COLUMNS = "vector score rank kept spans matched grade strength topic rate node version count".split()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all jobs concurrently on edge-case and empty inputs, returning a future of (dtypes, rows) for each run."""

    def run_job(name: str, data_dir: str) -> tuple[list, list[dict]]:
        result_df = JOBS[name](spark, data_dir)
        return result_df.dtypes, records(result_df)

    data_dirs = {kind: str(tmp_path_factory.mktemp(kind)) for kind in ("odd", "empty")}
    for kind, data_dir in data_dirs.items():
        for table, (schema, rows) in TABLES.items():
            input_df = make_df(spark, schema, rows if kind == "odd" else [])
            with_conflicting_columns(input_df, *CONFLICTING_COLUMNS).write.parquet(
                f"{data_dir}/{table}.parquet"
            )
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, kind): pool.submit(run_job, name, data_dir)
            for name in JOBS
            for kind, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_output_schema_and_row_count(results, name, kind):
    dtypes, rows = results[name, kind].result()
    expected = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(OUTPUT_SCHEMAS[name])
    ]
    assert dtypes[: len(expected)] == expected
    assert len(rows) == (0 if kind == "empty" else ROWS.get(name, len(TEXTS)))


def test_token_digests_match_input_text(results):
    for row in results["token_digests", "odd"].result()[1]:
        text = dict(TEXTS)[row["doc_id"]] or ""
        assert row["decoded_sha256"] == sha256(text)
        assert (row["ids_sha256"] == sha256("")) == (row["n_tokens"] == 0) == (not text)


def test_pii_job_reports_counts_digest_and_spans(results):
    rows_by_doc_id = {
        row["doc_id"]: tuple(row.values())[1:]
        for row in results["personal_data_spans", "odd"].result()[1]
    }
    assert rows_by_doc_id[0] == (
        1,
        1,
        0,
        0,
        sha256("email:20:35,ip:7:16"),
        "email:20:35,ip:7:16,secret:50:63",
    )
    assert rows_by_doc_id[1] == (0, 0, 0, 0, sha256(""), "")
