"""Tests that winnowing-based deduplication deletes exactly the same lines as a brute-force search."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelpulse.llm import jobs, repeated_lines
from reelpulse.llm.repeated_lines import (
    RunThresholds,
    delete_repeated_runs,
    delete_repeats,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, records, collect_sorted_tuples


def brute_force_deduplicate_lines(
    texts: list[str | None], thresholds: RunThresholds
) -> list[list[str]]:
    """Return the non-blank lines that remain in each text after deduplication."""
    seen, result = set(), []
    for text in texts:
        lines, deleted = [
            line for line in (text or "").split("\n") if split_words(line)
        ], set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:stop])
                if run in seen and (
                    stop - start >= thresholds.min_lines
                    or len(split_words(run)) >= thresholds.min_words
                ):
                    deleted.update(range(start, stop))
                seen.add(run)
        result.append([line for pos, line in enumerate(lines) if pos not in deleted])
    return result


@pytest.mark.parametrize(
    "long_run", [RunThresholds(), RunThresholds(5, 30), RunThresholds(1, 1)]
)
def test_line_deduplication_matches_brute_force(spark, long_run):
    rng = random.Random(long_run.min_lines)
    lines = [
        "",
        " ",
        "hot",
        "hot",
        "hot",
        *(
            " ".join(generate_words(size, size))
            for size in (1, 2, 3, 9, 20, 25, 49, 50)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)),
    ]
    actual = collect_sorted_tuples(
        delete_repeated_runs(make_documents_df(spark, texts), long_run),
        "doc_id",
        "text",
        "n_deleted_lines",
    )
    remaining_lines = [
        [line for line in (text or "").split("\n") if split_words(line)]
        for _, text, _ in actual
    ]
    assert remaining_lines == brute_force_deduplicate_lines(texts, long_run)
    assert all(
        text == texts[doc_id] for doc_id, text, n_deleted in actual if not n_deleted
    )


def test_deleted_runs_are_maximal_and_record_source_document(spark):
    long_text = "\n".join(generate_words(0, 20_000))
    texts = [
        "b\nx",
        "a\nb\nc\nd\ne",
        "own\na\nb\n\nc\nd\nend\nd\ne",
        long_text,
        f"new\n{long_text}",
        "z\nz\nz\nz\nz",
    ]
    actual = {
        row["doc_id"]: row
        for row in records(delete_repeated_runs(make_documents_df(spark, texts)))
    }
    assert [actual[doc_id]["text"] for doc_id in range(6)] == [
        *texts[:2],
        "own\nend\nd\ne",
        long_text,
        "new",
        "z",
    ]
    assert actual[2]["deleted_runs"] == [
        {"first_line": 1, "last_line": 5, "source_doc_id": 1}
    ]
    assert actual[4]["deleted_runs"] == [
        {"first_line": 1, "last_line": 20_000, "source_doc_id": 3}
    ]


@pytest.mark.parametrize("delete", [delete_repeated_runs, delete_repeats])
def test_handles_very_long_text_with_many_runs(spark, delete):
    text = "\n".join(f"own {i}\na\nb\nc" for i in range(50_000))
    ((deduped_text,),) = collect_sorted_tuples(
        delete(make_documents_df(spark, [text])), "text"
    )
    assert deduped_text.split("\n") == [
        "own 0",
        *"abc",
        *(f"own {i}" for i in range(1, 50_000)),
    ]


def test_fingerprinting_selects_only_window_minima_without_python_udfs(spark, capsys):
    fingerprints_df = compute_fingerprints(
        make_documents_df(spark, ["\n".join(generate_words(1, 3000))]),
        RunThresholds(9, 50),
    )
    assert fingerprints_df.count() == pytest.approx(3000 * 2 / (9 + 1), rel=0.1)
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = "a\nb\nc"
    documents = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(None, text), *[(1, text), (2, text)] * 2, (2, "d")],
    )
    deduped_df = delete_repeated_runs(
        with_conflicting_columns(
            documents, "version", "lines", "run", "ahead", "deleted_runs"
        )
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_deleted_lines", "version"
    ) == [
        (None, text, 0, "mine"),
        *[(1, text, 0, "mine")] * 2,
        *[(2, "", 3, "mine")] * 2,
        (2, "d", 0, "mine"),
    ]


def test_jobs_deduplicate_short_lines_and_passages_within_lines(spark, tmp_path):
    passage = " ".join(generate_words(0, 55))
    texts = [
        f"before {passage} after\nshort one\nshort two",
        f"left {passage} right",
        "own\nshort one\n\nshort two",
    ]
    texts += [
        "head " + passage.replace(" ", "\n", 2) + " tail",
        *(f"item {n}\nShare this" for n in range(30)),
    ]
    expected = [
        texts[0],
        "left right",
        "own",
        "head \ntail",
        texts[4],
        *(f"item {n}" for n in range(1, 30)),
    ]
    documents = make_documents_df(spark, texts).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        jobs.deduplicated_lines(spark, str(tmp_path)), "doc_id", "text"
    ) == list(enumerate(expected))

    # Pad each document so that none is dropped as too short. The pipeline stage should then delete the same text.
    padded_df = documents.withColumn(
        "text", F.expr("repeat(doc_id || 'a ' || doc_id || 'b ', 25) || '\\n' || text")
    )
    actual = collect_sorted_tuples(
        corpus_pipeline.delete_repeated_lines(spark, padded_df, str(tmp_path)),
        "doc_id",
        "text",
    )
    assert [text.partition("\n")[2] for _, text in actual] == expected


def test_line_winnowing_uses_no_python_udfs(spark, monkeypatch, capsys):
    def wrap_with_explain(materialize):
        def explain_and_materialize(df):
            df.explain()
            return materialize(df)

        return explain_and_materialize

    for name in ("staged", "checkpoint"):
        monkeypatch.setattr(
            repeated_lines, name, wrap_with_explain(getattr(repeated_lines, name))
        )
    deduped_df = delete_repeats(
        make_documents_df(spark, ["a", "a\nb\nc", "own\na\nb\nc"])
    )
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    # The source is the document containing the entire run, not the earliest one containing its first line.
    assert collect_sorted_tuples(deduped_df, "doc_id", "deleted_runs")[2][1] == [
        {"first_line": 1, "last_line": 3, "source_doc_id": 1}
    ]


@pytest.mark.parametrize("size", [4, 50])
def test_line_and_passage_deduplication_matches_brute_force(spark, size):
    rng = random.Random(size)
    sources = [
        generate_words(0, 3000),
        ["a"] * 1200,
        ["b", "c", "d"] * 100,
        rng.choices("xy", k=1500),
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(sources[0][:2200]), " ".join(sources[1])]
    for _ in range(150):
        parts = [
            words[rng.randrange(len(words)) :][: rng.randint(1, 90)]
            for words in rng.sample(sources, 3)
        ]
        texts.append(
            "".join(
                rng.choice([*" " * 12, "\t", "\n", "\n\n"]) + word
                for part in parts
                for word in part
            )
        )
    texts += texts[-5:]
    seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        words, deleted, pos = split_words(text), set(), 0
        for line in (text or "").split("\n"):
            if seen.setdefault(line, (doc_id, pos)) != (doc_id, pos):
                deleted.update(range(pos, pos + len(split_words(line))))
            pos += len(split_words(line))
        for pos in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[pos : pos + size]), (doc_id, pos)) != (
                doc_id,
                pos,
            ):
                deleted.update(range(pos, pos + size))
        expected.append([word for pos, word in enumerate(words) if pos not in deleted])

    documents = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(None, texts[-1]), *enumerate(texts), (20, texts[20])],
    )
    deduped_df = delete_repeats(
        with_conflicting_columns(
            documents, "version", "pieces", "cut", "rest", "deleted_passages"
        ),
        size,
    )
    actual = collect_sorted_tuples(deduped_df, "doc_id", "text")
    assert [split_words(text) for _, text in actual] == [
        split_words(texts[-1]),
        *expected[:21],
        *expected[20:],
    ]
    assert [text for _, text in actual[-5:]] == [""] * 5


def pad_with_unique_words(doc_id: int, words: list[str]) -> str:
    padding = [f"{doc_id}.{pos}" for pos in range(120)]
    return " ".join([*padding[:60], *words, *padding[60:]])


def test_common_phrase_skips_per_window_matching(spark, monkeypatch):
    counts = []
    original_fn = repeated_lines._differing_windows

    def record_window_count(*args):
        windows_df = original_fn(*args)
        counts.append(windows_df.count())
        return windows_df

    monkeypatch.setattr(repeated_lines, "_differing_windows", record_window_count)
    phrase = ["notwithstanding", *"abcdefghijklmnopqrstuvwx"]
    texts = [pad_with_unique_words(doc_id, phrase) for doc_id in range(100)]
    assert (
        collect_sorted_tuples(
            repeated_lines.find_repeated_passages(make_documents_df(spark, texts))
        )
        == []
    )
    assert counts == [0]


@pytest.mark.parametrize("size", [11, 13, 50])
def test_finds_minimum_length_passage_at_any_fingerprint_offset(spark, size):
    passages = [
        [f"{offset}-{pos}" + "x" * 20 * (pos == offset) for pos in range(size)]
        for offset in range(size)
    ]
    texts = [
        pad_with_unique_words(doc_id, words)
        for doc_id, words in enumerate(passages * 2)
    ]
    result_df = repeated_lines.find_repeated_passages(
        make_documents_df(spark, texts), size
    )
    assert collect_sorted_tuples(result_df, "doc_id", "deleted_passages") == [
        (
            size + offset,
            [{"first_word": 60, "last_word": 59 + size, "source_doc_id": offset}],
        )
        for offset in range(size)
    ]


def test_periodic_text_yields_few_fingerprints_and_is_fully_deduplicated(spark):
    periods = [1, 2, 7, 40, 41]
    sequences = [
        [f"{period}-{pos % period}" for pos in range(3000)] for period in periods
    ]
    texts = [
        pad_with_unique_words(doc_id, [*words, f"pause{doc_id}", *words[:500]])
        for doc_id, words in enumerate(sequences)
    ]
    documents = make_documents_df(spark, texts)
    assert repeated_lines._winnow_word_windows(
        repeated_lines._versions(documents), 50
    ).count() < 30 * len(texts)
    actual = collect_sorted_tuples(
        repeated_lines.find_repeated_passages(documents), "doc_id", "deleted_passages"
    )
    assert [
        [tuple(passage.values()) for passage in passages] for _, passages in actual
    ] == [
        [(60 + period, 3059, doc_id), (3061, 3560, doc_id)]
        for doc_id, period in enumerate(periods)
    ]


@pytest.mark.parametrize("crowd_size", [1, 10, 1000])
def test_rare_and_frequent_windows_record_first_document_as_source(
    spark, monkeypatch, crowd_size
):
    monkeypatch.setattr(repeated_lines, "_CROWD_SIZE", crowd_size)
    common, rare = (
        [f"{prefix}{pos}" for pos in range(50)] for prefix in ("common", "rare")
    )
    doc_words = [[*common, "and", *common], *[common] * 20, [*rare, "or", *rare], rare]
    rows = [
        (doc_id, pad_with_unique_words(doc_id, words))
        for doc_id, words in enumerate(doc_words)
    ]
    result_df = repeated_lines.find_repeated_passages(
        make_df(spark, "doc_id BIGINT, text STRING", rows * 2)
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("doc_id", "inline(deleted_passages)")
    ) == [
        (0, 111, 160, 0),
        *((doc_id, 60, 109, 0) for doc_id in range(1, 21)),
        (21, 111, 160, 21),
        (22, 60, 109, 21),
    ]


def test_passage_words_are_split_on_ascii_whitespace_only(spark):
    whitespace = " \n\t\r\v\f"
    non_delimiters = "\x1c\x85\xa0\u2003"
    texts = [
        sep.join([f"own{i}", *"abcd", f"end{i}"])
        for i, sep in enumerate(whitespace + non_delimiters)
    ]
    deduped_texts = [f"own{i}{sep}end{i}" for i, sep in enumerate(whitespace)]
    actual = collect_sorted_tuples(
        delete_repeats(make_documents_df(spark, texts), 4), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        texts[0],
        *deduped_texts[1:],
        *texts[len(whitespace) :],
    ]


def test_word_winnowing_codegen_stays_within_jit_limit(spark, capsys):
    documents = spark.range(2).selectExpr(
        "id AS doc_id", "id AS version", "nullif(string(id), '0') AS text"
    )
    repeated_lines._winnow_word_windows(documents, 50).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert 1000 < max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("min_lines", [1, 3])
def test_disabled_and_unreachable_word_thresholds_give_same_fingerprints(
    spark, min_lines
):
    rng = random.Random(min_lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(rng.choices(["", *"abcd"], k=rng.randint(1, 12)))
            for _ in range(100)
        ),
    ]
    lines_only_df, with_words_df = (
        compute_fingerprints(
            make_documents_df(spark, texts), RunThresholds(min_lines, min_words)
        )
        for min_words in (None, 10**9)
    )
    columns = ["doc_id", "fingerprint", "centre", "context.place", "context.check"]
    assert sorted(lines_only_df.select(columns).collect()) == sorted(
        with_words_df.select(columns).collect()
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(delete_repeated_runs(make_documents_df(spark, []))) == []
    )
