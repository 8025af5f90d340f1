"""Split CSV files too large for a single column value into record-aligned chunks, reading them line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import csv_text
from reelpulse.sources.schemas import RAW_COLUMNS

# Files up to this size are read whole to avoid a shuffle.
LARGEST_WHOLE_FILE = 64 << 20
LINES_PER_PIECE = 50_000

_FILE_WINDOW = "PARTITION BY file_id ORDER BY block"
_BLOCK_WINDOW = "PARTITION BY file_id, block ORDER BY line"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assemble_csv_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate the lines in ``content``, ordered by ``block`` and ``line``, into standalone CSV chunks.

    A chunk must not end inside a quoted field. Lines are sorted only within their block; per-block summaries are
    combined to determine each block's starting quote state and line offset.
    """
    content = F.col("content")
    transitions_df = lines.withColumns(
        {
            "opens": csv_text.ends_in_quotes(content),
            "stays_open": csv_text.ends_in_quotes(F.concat(F.lit('"'), content)),
            "filled": ~content.isin("", "\r"),
        }
    )
    line_numbers_sql = _for_each_start_state(
        f"count_if(filled OR open_after[{{start}}]) OVER ({_BLOCK_WINDOW} {_CUMULATIVE_FRAME})"
    )
    numbered_df = _with_quote_states(transitions_df, _BLOCK_WINDOW).withColumn(
        "numbers", F.expr(line_numbers_sql)
    )
    last_record_end_sql = f"greatest(ended_before, max(IF(is_open, NULL, number)) OVER ({_BLOCK_WINDOW} {_PRECEDING_FRAME}))"
    header_sql = f"IF(piece = 0, '', '{','.join(RAW_COLUMNS)}\\n')"
    text_sql = (
        "array_join(sort_array(collect_list(struct(number, content))).content, '\\n')"
    )
    return (
        numbered_df.join(_compute_block_start_states(numbered_df), ["file_id", "block"])
        .selectExpr(
            "*",
            "open_after[start] AS is_open",
            "lines_before + numbers[start] AS number",
        )
        .filter("is_open OR filled")
        .withColumn(
            "piece", F.expr(f"coalesce({last_record_end_sql}, 0) div {LINES_PER_PIECE}")
        )
        .groupBy("file_id", "report_date", "landed_at", "piece")
        .agg(F.expr(f"{header_sql} || {text_sql} || '\\n' AS content"))
    )


def _for_each_start_state(sql_template: str) -> str:
    """Build a SQL array that evaluates the template for both ``start`` states: outside quotes (0) and inside (1)."""
    return f"array({sql_template.format(start=0)}, {sql_template.format(start=1)})"


def _with_quote_states(parts: DataFrame, order: str) -> DataFrame:
    """Add ``open_after``: whether each line or block ends inside quotes, for both possible initial states.

    Each part either preserves the quote state, toggles it, or resets it to a fixed value, so the state can be derived
    from the most recent reset and the number of toggles since.
    """
    cumulative_window = f"OVER ({order} {_CUMULATIVE_FRAME})"
    return (
        parts.withColumn(
            "turns", F.expr(f"count_if(opens AND NOT stays_open) {cumulative_window}")
        )
        .withColumn(
            "decided",
            F.expr(
                f"last(IF(opens = stays_open, int(opens) - turns, NULL), true) {cumulative_window}"
            ),
        )
        .withColumn(
            "open_after",
            F.expr(
                _for_each_start_state("pmod(coalesce(decided, {start}) + turns, 2) = 1")
            ),
        )
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's ``start`` quote state, offset in retained lines, and last preceding record boundary."""
    blocks_df = lines.groupBy("file_id", "block").agg(
        F.expr("max_by(open_after[0], line) AS opens"),
        F.expr("max_by(open_after[1], line) AS stays_open"),
        F.expr(_for_each_start_state("max(numbers[{start}])")).alias("sizes"),
        F.expr(
            _for_each_start_state(
                "max(IF(open_after[{start}], NULL, numbers[{start}]))"
            )
        ).alias("ends"),
    )
    return (
        _with_quote_states(blocks_df, _FILE_WINDOW)
        .withColumn(
            "start", F.expr(f"int(lag(open_after[0], 1, false) OVER ({_FILE_WINDOW}))")
        )
        .withColumn(
            "lines_before",
            F.expr(
                f"coalesce(sum(sizes[start]) OVER ({_FILE_WINDOW} {_PRECEDING_FRAME}), 0)"
            ),
        )
        .selectExpr(
            "file_id",
            "block",
            "start",
            "lines_before",
            f"max(lines_before + ends[start]) OVER ({_FILE_WINDOW} {_PRECEDING_FRAME}) AS ended_before",
        )
    )
