"""Tests that CSV parsing matches Python's csv module and that CSV export is lossless."""

import csv
import gzip
import io
import json
import random
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from reelpulse.errors import EmptyInputError, MissingInputError
from reelpulse.plans.csv_files import jobs
from reelpulse.sources import dated, large_csv
from reelpulse.sources.schemas import COUNT_COLUMNS, RAW_COLUMNS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_csv_records,
    day,
    make_df,
    instant,
    append_input_tables,
    records,
    list_data_files,
    collect_sorted_tuples,
)

HEADER = ",".join(RAW_COLUMNS)


def parse_number(text: str | None) -> Decimal | None:
    try:
        return Decimal(text) if text and Decimal(text).copy_abs() < 10**18 else None
    except InvalidOperation:
        return None


def parse_csv_file(content: str | None) -> tuple[str, list[dict]]:
    """Return a file's validation verdict and its records (empty if the file is rejected)."""
    if content is None:
        return "missing", []
    rows, has_parse_error = [], False
    try:
        rows.extend(
            filter(None, csv.reader(io.StringIO(content, newline=""), strict=True))
        )
    except csv.Error:
        has_parse_error = True
    rejection_checks = {
        "empty": not rows and not has_parse_error,
        "bad_header": rows[:1] != [list(RAW_COLUMNS)],
        "malformed": has_parse_error or any(len(row) > 12 for row in rows),
        "no_rows": len(rows) == 1,
    }
    verdict = next((name for name, failed in rejection_checks.items() if failed), "ok")
    return verdict, [dict(zip(RAW_COLUMNS, row)) for row in rows[1:] if verdict == "ok"]


def validate_csv_files(data_dir: str) -> list[tuple[dict, str, list[dict]]]:
    files = {
        row["file_id"]: row
        for row in pq.read_table(f"{data_dir}/raw_csv_files.parquet").to_pylist()
    }
    return [
        (
            {"file_id": file_id, "report_date": row["report_date"]},
            *parse_csv_file(row["content"]),
        )
        for file_id, row in files.items()
    ]


def expected_loaded_rows(data_dir: str) -> list[dict]:
    rows = []
    for keys, _, csv_records in validate_csv_files(data_dir):
        for record in csv_records:
            age = parse_number(record.get("days_since_published"))
            row = keys | {name: record.get(name) or None for name in RAW_COLUMNS}
            row |= {
                name: int(parse_number(record.get(name)) or 0) for name in COUNT_COLUMNS
            }
            rows.append(
                row | {"days_since_published": 1.0 if age is None else float(age)}
            )
    return rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_load_matches_reference_parser(spark, data_dir, tmp_path):
    assert_same_rows(
        jobs.load_raw_csv(spark, data_dir, tmp_path), expected_loaded_rows(data_dir)
    )
    rejected = [
        keys | {"verdict": verdict}
        for keys, verdict, _ in validate_csv_files(data_dir)
        if verdict != "ok"
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_files").select(*rejected[0]), rejected
    )


def test_audit_reports_counts_and_quarantines_rejected_files(spark, data_dir, tmp_path):
    def count_unparseable(csv_records, *columns):
        return sum(
            parse_number(record.get(column)) is None
            for record in csv_records
            for column in columns
        )

    expected = [
        {
            **keys,
            "verdict": verdict,
            "record_count": len(csv_records),
            "short_records": sum(len(record) < 12 for record in csv_records),
            "defaulted_counts": count_unparseable(csv_records, *COUNT_COLUMNS),
            "defaulted_ages": count_unparseable(csv_records, "days_since_published"),
        }
        for keys, verdict, csv_records in validate_csv_files(data_dir)
    ]
    assert_same_rows(jobs.csv_file_audit(spark, data_dir, tmp_path), expected)
    contents = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/raw_csv_files.parquet"),
            "file_id",
            "content",
        )
    )
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/csv_quarantine"), "file_id", "content"
    )
    assert quarantined == sorted(
        (row["file_id"], contents[row["file_id"]])
        for row in expected
        if row["verdict"] != "ok"
    )


def test_analysis_keeps_duplicates_and_ranks_across_files_per_day(
    spark, odd_dir, tmp_path
):
    rows = [
        {name: value for name, value in row.items() if name != "file_id"}
        for row in expected_loaded_rows(odd_dir)
    ]
    reference_dir = append_input_tables(
        tmp_path / "in",
        video_snapshots=[
            row | {"video_id": str(index)} for index, row in enumerate(rows)
        ],
    )
    for ranks in run_reference_sql("video_ranks", reference_dir):
        rows[int(ranks.pop("video_id"))].update(ranks)

    assert_same_rows(jobs.analyze_raw_videos(spark, odd_dir, tmp_path), rows)
    for expected in run_reference_sql("insights_figures", reference_dir):
        (path,) = list_data_files(
            tmp_path / "insights" / f"report_date={expected['report_date']}"
        )
        document = json.loads(path.read_bytes())
        for name in (
            "total_videos",
            "recency_segments",
            "summary_stats",
            "upload_trend",
        ):
            assert document[name] == expected[name]


def test_missing_or_empty_input_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_csv_files"):
        jobs.analyze_raw_videos(spark, str(tmp_path))
    input_dir = append_input_tables(
        tmp_path, raw_csv_files=[(1, day(1), instant(1), HEADER)]
    )
    with pytest.raises(EmptyInputError, match="1 were rejected"):
        jobs.analyze_raw_videos(spark, input_dir)


def test_loads_csv_files_in_place_of_parquet_table(spark, tmp_path):
    partition_dir = tmp_path / "raw_csv_files" / "report_date=2025-06-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "videos.csv").write_bytes(
        f'{HEADER}\r\nv1,"two\r\nlines",,,,,7\r\n'.encode()
    )
    loaded_df = jobs.load_raw_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(
        loaded_df, "report_date", "video_id", "title", "view_count"
    ) == [(day(1), "v1", "two\r\nlines", 7)]


def test_chunked_read_matches_whole_file_read(spark, odd_dir, tmp_path, monkeypatch):
    partition_dir = tmp_path / "raw_csv_files" / "report_date=2025-06-01"
    partition_dir.mkdir(parents=True)
    contents = {
        row["content"]
        for row in records(spark.read.parquet(f"{odd_dir}/raw_csv_files.parquet"))
    } - {None}
    contents.add(
        ",".join(RAW_COLUMNS) + '\nv1,5" disk,"a\n\n"",b\r\nc","d\n"' * 9 + "\n\n\n\n"
    )
    for index, content in enumerate(contents):
        (partition_dir / f"{index}.csv").write_bytes(content.encode())
    whole_file_rows = records(jobs.load_raw_csv(spark, str(tmp_path)))
    monkeypatch.setattr(large_csv, "LARGEST_WHOLE_FILE", 200)
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 3)
    assert len(whole_file_rows) > 100
    assert_same_rows(jobs.load_raw_csv(spark, str(tmp_path)), whole_file_rows)


@pytest.mark.parametrize("largest_whole_file", [0, large_csv.LARGEST_WHOLE_FILE])
def test_strips_one_bom_regardless_of_size_and_compression(
    spark, tmp_path, monkeypatch, largest_whole_file
):
    monkeypatch.setattr(large_csv, "LARGEST_WHOLE_FILE", largest_whole_file)
    for bom_count in range(3):
        partition_dir = tmp_path / "raw_csv_files" / f"report_date={day(1 + bom_count)}"
        partition_dir.mkdir(parents=True)
        content = ("\ufeff" * bom_count + f"{HEADER}\nv1,title\n").encode()
        (partition_dir / "plain.csv").write_bytes(content)
        (partition_dir / "packed.csv.gz").write_bytes(gzip.compress(content))
    audit = collect_sorted_tuples(
        jobs.csv_file_audit(spark, str(tmp_path)),
        "report_date",
        "verdict",
        "record_count",
    )
    assert (
        audit
        == [(day(1), "ok", 1)] * 2
        + [(day(2), "ok", 1)] * 2
        + [(day(3), "bad_header", 0)] * 2
    )


def test_chunking_sorts_lines_per_block_and_handles_records_spanning_blocks(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 4)
    # Synthetic records covering quoting and blank-line edge cases.
    sample_records = [
        "v1,plain",
        "",
        "\r",
        'v2,5" disk,"a\n\n"",b\r\nc","d\n"',
        'v3,"\n\n\n"',
        '"\n"',
    ]
    content = "\n".join(["", HEADER, *random.Random(0).choices(sample_records, k=60)])
    rows = [
        (
            block_size,
            day(1),
            instant(1),
            text,
            len(content),
            line_number // block_size,
            line_number,
        )
        for block_size in (1, 2, 3, 7, 1000)
        for line_number, text in enumerate(content.split("\n"))
    ]
    schema = "file_id INT, report_date DATE, landed_at TIMESTAMP, content STRING, file_size INT, block INT, line INT"
    chunks_df = large_csv.assemble_csv_chunks(make_df(spark, schema, rows))
    chunks_df.explain()
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*?), line#\d+ ASC", capsys.readouterr().out
    )
    assert {re.sub(r"#\d+", "", keys) for keys in window_partition_keys} == {
        "file_id, block"
    }

    def parse_records(text: str) -> list[list[str]]:
        return list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )[1:]

    chunk_rows = collect_sorted_tuples(chunks_df, "file_id", "piece", "content")
    (chunk_texts,) = {
        tuple(text for file_id, _, text in chunk_rows if file_id == block_size)
        for block_size in (1, 2, 3, 7, 1000)
    }
    assert len(chunk_texts) > 10 and [
        record for text in chunk_texts for record in parse_records(text)
    ] == parse_records(content)


def test_export_preserves_row_order_across_partition_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(dated.CSV.write_options, "maxRecordsPerFile", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    exported = records(jobs.export_raw_csv(session, odd_dir, tmp_path))
    assert_same_rows(exported, run_reference_sql("export_raw_csv", odd_dir))
    expected_order = sorted(
        (row["position"], row["video_id"] or "")
        for row in exported
        if row["report_date"] == day(2)
    )
    written = read_csv_records(tmp_path / "raw_export" / "report_date=2025-06-02")
    assert [record["video_id"] for record in written] == [
        video_id for _, video_id in expected_order
    ]
