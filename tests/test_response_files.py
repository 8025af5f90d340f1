"""A directory with one response file per API call matches the response tables. All responses are synthetic."""

import gzip
import json
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reelpulse.plans.collection.jobs import collect_raw_videos
from reelpulse.sources.dated import CSV
from reelpulse.sources.response_files import file_path, read_calls
from reelpulse.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from reelpulse.sources.text_files import write_text_files
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    instant,
    search,
    collect_sorted_tuples,
    video,
)

CALLS_SCHEMA = f"source STRING, {INPUT_SCHEMAS['search_responses']}"


def write_response_files(spark, calls, directory) -> int:
    files_df = make_df(spark, CALLS_SCHEMA, calls).select(
        file_path().alias("path"), F.col("body").alias("text")
    )
    return write_text_files(files_df.distinct(), str(directory))


def write_file(directory, path: str, content: bytes):
    (directory / path).parent.mkdir(parents=True, exist_ok=True)
    (directory / path).write_bytes(content)
    return directory / path


def test_response_metadata_and_body_round_trip(spark, tmp_path):
    keywords = [
        "",
        "a/b,c=d",
        "100% +*?[x]{y}\\",
        "漢字🙂" * 60,
        "x.json.gz",
        "_.\n:",
        "source=video",
    ]
    bodies = [None, "﻿{}\r\n", "\n", '{"items": [', "é\0", " ", "<html>"]
    calls = [search(index, -(2**63), []) for index in range(len(keywords))]
    for call, keyword, body in zip(calls, keywords, bodies):
        call |= {
            "source": "search",
            "keyword": keyword,
            "body": body,
            "http_status": body and 403,
        }
        call |= {
            "response_id": call["response_id"] - 2**63,
            "fetched_at": instant(1, 1e-9),
        }
    assert (
        write_response_files(spark, calls, tmp_path),
        write_response_files(spark, calls, tmp_path),
    ) == (len(calls), 0)
    assert sorted(
        path.read_bytes().decode() for path in tmp_path.rglob("*.json")
    ) == sorted(["", *bodies[1:]])
    expected_df = make_df(spark, CALLS_SCHEMA, calls)
    assert_same_rows(
        read_calls(spark, str(tmp_path)).select(expected_df.columns), expected_df
    )


def test_reports_invalid_metadata_fields_and_replaces_invalid_utf8(spark, tmp_path):
    invalid_field_by_filename = {
        "report_date=2025-06-01": "source",
        "source=video,report_date=soon": "report_date",
    }
    for field in ("response_id", "fetched_at", "http_status"):
        invalid_field_by_filename[f"source=video,report_date=2025-06-01,{field}=x"] = (
            field
        )
    for name in invalid_field_by_filename:
        write_file(tmp_path, f"{name}.json", b"cut \xc3")
    actual = collect_sorted_tuples(
        read_calls(spark, str(tmp_path)), "path", "problem", "body"
    )
    assert actual == sorted(
        (f"{name}.json", invalid_field, "cut �")
        for name, invalid_field in invalid_field_by_filename.items()
    )
