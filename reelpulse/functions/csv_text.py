"""Validation and parsing of whole CSV files stored in a string column.

Records end with LF or CRLF. A double-quoted field may contain commas, line breaks and doubled
quotes. Quotes elsewhere, backslashes and bare CRs are treated as literals. All regex repetition
is possessive, so matching takes linear time and constant stack space on files of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"\r?\n"
_EMPTY_LINES = rf"(?:{_LINE_END})*+"
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'


def _build_header_pattern(column_names: Sequence[str]) -> str:
    return rf"\A{_EMPTY_LINES}" + ",".join(
        f'(?:{name}|"{name}")' for name in column_names
    )


def is_blank(content: Column) -> Column:
    """Check whether a file is empty or contains only line endings."""
    return content.rlike(rf"\A{_EMPTY_LINES}\z")


def has_header(content: Column, column_names: Sequence[str]) -> Column:
    """Check whether a file's first record matches ``column_names`` exactly."""
    return content.rlike(rf"{_build_header_pattern(column_names)}(?:{_LINE_END}|\z)")


def is_header_only(content: Column, column_names: Sequence[str]) -> Column:
    """Check whether a file's only record is a header matching ``column_names``."""
    return content.rlike(rf"{_build_header_pattern(column_names)}{_EMPTY_LINES}\z")


def is_well_formed(content: Column, max_fields: int) -> Column:
    """Check whether every quoted field is closed and no record has more than ``max_fields`` fields."""
    record_pattern = rf"{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+"
    return content.rlike(rf"\A{record_pattern}(?:{_LINE_END}{record_pattern})*+\z")


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_records(content: Column) -> Column:
    """Split a well-formed file into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(
        content, F.lit(rf"\G{_EMPTY_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)"), 1
    )


def parse_fields(record: Column) -> Column:
    """Parse a record into unquoted field values. Empty values become null."""

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1),
        parse_field,
    )
