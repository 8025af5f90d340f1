"""Small test corpora. All texts are synthetic."""

import random
import re
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nTwo words\n",
    "no\xa0break and em space, é and 漢字 and 🙂",
    "nul\0inside and a \x1c separator",
    "a a a a a a a a",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(5, 8)))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.`name"], F.lit("mine")))


def run_reference_sql(job_name: str, data_dir: str, table: str) -> list[dict]:
    """Run a job's DuckDB reference query against its input table and return the rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return (
            conn.sql(files("reelpulse.llm").joinpath(f"{job_name}.sql").read_text())
            .to_arrow_table()
            .to_pylist()
        )
