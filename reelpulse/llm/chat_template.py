"""Format canonical turns as training text with a loss mask, and parse formatted text back into turns.

Each turn consists of a start marker, the role, a newline, the text, an end marker and a newline. All special tokens
begin with ``<|``. Text is escaped by inserting a backslash after each ``<`` followed by zero or more backslashes and
a ``|``. This prevents text from opening or closing a turn, and is reversed by removing that one backslash.

Formatting consecutive parts and concatenating their texts and masks is equivalent to formatting the whole conversation.
A conversation of any length can therefore be stored as rows of bounded size and formatted in parallel.
"""

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse.llm.frames import temp_column_name
from reelpulse.llm.workers import ship_package, iter_slices
from reelpulse.operators.joins import union_by_name
from reelpulse.sources.workspace import checkpoint

# Tuning limits; they do not affect the formatted text. Skew handling covers the longest conversations, up to the cap.
TURNS_PER_PART = 256
TURNS_PER_TASK = 16_384
_MAX_SKEWED_CONVERSATIONS = 4096

_NEEDS_ESCAPE = r"<(?=\\*+\|)"
_ESCAPED = re.compile(r"<\\(?=\\*+\|)")
_DIGEST_SCHEMA = """conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING,
    formatted_chars LONG"""
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn markers, the roles included in the loss, and whether their end marker is included too."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        if self.start == self.end or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in (self.start, self.end)
        ):
            raise ValueError(
                "The markers must be two different control strings of the form <|name|>."
            )

    def turns_in(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and unescaped text of each turn."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role, _, text = turn.removeprefix(self.start).partition("\n")
            yield unquote_plus(role), _ESCAPED.sub("<", text)


def extract_training_text(formatted: str, loss_mask: Sequence[dict]) -> str:
    """Unescape and concatenate the spans that the mask includes in the loss."""
    end_offsets = itertools.accumulate(run["chars"] for run in loss_mask)
    spans = (
        formatted[end - run["chars"] : end]
        for run, end in zip(loss_mask, end_offsets)
        if run["loss"]
    )
    return "".join(_ESCAPED.sub("<", span) for span in spans)


def gather_turns(
    df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ``turns`` arrays per conversation and ``part``.

    Rows are ordered by turn (nulls last), role and text, and part numbers increase in that order. Duplicates are
    kept, a null role or text becomes an empty string, and rows with a null id form one conversation. Conversations
    with more than ``turns_per_task`` rows use a distributed sort, even if all rows have the same turn, so their part
    numbers have gaps. Other columns are ignored, and empty input gives empty output.
    """
    return union_by_name(*_split_parts_by_length(df, turns_per_part, turns_per_task))


def format_and_audit(
    df: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = lambda parts_df: parts_df,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Run :func:`gather_turns`, :func:`format_turns` and :func:`audit_formatted`, shuffling non-skewed data once.

    ``preprocess`` may rewrite ``turns`` before formatting, but must work row by row without a shuffle. For skewed
    conversations, only the digest is computed in a single task.
    """
    regular_df, *skewed_dfs = (
        format_turns(preprocess(parts_df), template)
        for parts_df in _split_parts_by_length(df, TURNS_PER_PART, turns_per_task)
    )
    return audit_formatted(
        union_by_name(
            regular_df, *(parts_df.repartition("conv_id") for parts_df in skewed_dfs)
        ),
        template,
        gathered=True,
    )


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``turns`` into ``formatted`` and ``loss_mask`` columns using built-in functions, without a shuffle.

    The mask is run-length encoded: each run has a length in code points (``chars``) and a ``loss`` flag. A null role,
    text or turn is treated as empty. An empty ``turns`` array gives empty text, and a null array gives null. Rows are
    processed independently, and empty input gives empty output. Existing columns with these names are overwritten;
    all others are preserved.
    """

    def build_run(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def build_turn_runs(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        is_trained_role = role.isin(*template.trained_roles)
        return F.array(
            build_run(
                F.concat(F.lit(template.start), F.url_encode(role), F.lit("\n")),
                F.lit(False),
            ),
            build_run(F.regexp_replace(text, _NEEDS_ESCAPE, r"<\\"), is_trained_role),
            build_run(F.lit(template.end), is_trained_role & template.train_on_end),
            build_run(F.lit("\n"), F.lit(False)),
        )

    def to_mask_entry(run: Column) -> Column:
        return F.struct(F.length(run["text"]).alias("chars"), run["loss"].alias("loss"))

    runs_col = temp_column_name()
    return (
        conversations_df.withColumn(
            runs_col, F.flatten(F.transform("turns", build_turn_runs))
        )
        .withColumns(
            {
                "formatted": F.array_join(F.col(runs_col)["text"], ""),
                "loss_mask": F.transform(runs_col, to_mask_entry),
            }
        )
        .drop(runs_col)
    )


def audit_formatted(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    gathered: bool = False,
) -> DataFrame:
    """Compute counts and digests per ``conv_id`` from only the ``formatted`` text and masks, in ``part`` order.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` code points returned by :func:`extract_training_text`. Null text is treated as empty.
    Hashing is sequential, so each conversation streams through a single task, one part at a time. Set ``gathered``
    to skip the shuffle when each conversation is already in a single partition.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text = part["formatted"] or ""
            for role, turn_text in template.turns_in(text):
                turns_hash.update(f"{role}\n{turn_text}\n".encode())
                n_turns += 1
            training_text = extract_training_text(text, part["loss_mask"] or [])
            loss_hash.update(training_text.encode())
            loss_chars = loss_chars + len(training_text)
            formatted_chars = formatted_chars + len(text)
        return dict(
            zip(
                schema.names,
                (
                    conv_id,
                    n_turns,
                    turns_hash.hexdigest(),
                    loss_chars,
                    loss_hash.hexdigest(),
                    formatted_chars,
                ),
            )
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for row_slice in iter_slices(batch["formatted"])
            for part in batch[row_slice].to_pylist()
        )
        digests = itertools.starmap(
            digest_conversation, itertools.groupby(parts, lambda part: part["conv_id"])
        )
        while digest_rows := list(itertools.islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_rows, schema)

    ship_package(formatted_df.sparkSession)
    parts_df = formatted_df.selectExpr(
        "bigint(conv_id) AS conv_id", "part", "formatted", "loss_mask"
    )
    partitioned_df = parts_df if gathered else parts_df.repartition("conv_id")
    return partitioned_df.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, _DIGEST_SCHEMA
    )


def _split_parts_by_length(
    df: DataFrame, turns_per_part: int, turns_per_task: int
) -> list[DataFrame]:
    """Return the parts of regular conversations (each in one partition), then those of skewed conversations, if any."""
    filled_df = df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    key = F.xxhash64("conv_id")
    counts_df = (
        filled_df.groupBy(key.alias("key")).count().where(f"count > {turns_per_task}")
    )
    skewed_keys = [
        row["key"]
        for row in counts_df.orderBy(F.desc("count"), "key").take(
            _MAX_SKEWED_CONVERSATIONS
        )
    ]

    position = F.expr(
        "row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) - 1"
    )
    indexed_dfs = [
        filled_df.where(~key.isin(skewed_keys)).withColumn("place", position)
    ]
    if skewed_keys:
        indexed_dfs.append(
            _with_global_position(filled_df.where(key.isin(skewed_keys)))
        )
    turns = F.expr(
        "sort_array(collect_list(struct(place, struct(role, text) AS said))).said AS turns"
    )
    return [
        indexed_df.groupBy(
            "conv_id", F.expr(f"place div {turns_per_part} AS part")
        ).agg(turns)
        for indexed_df in indexed_dfs
    ]


def _with_global_position(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``place`` column using a distributed sort.

    The result is checkpointed because recomputing the sort could choose different range boundaries. The source
    partition id breaks ties, so identical rows can also be spread across range partitions.
    """
    tagged_df = df.withColumn("origin", F.spark_partition_id())
    sorted_df = tagged_df.orderBy(
        "conv_id", F.asc_nulls_last("turn"), "role", "text", "origin"
    )
    return checkpoint(
        sorted_df.withColumn("place", F.monotonically_increasing_id()).drop("origin")
    )
