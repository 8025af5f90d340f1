"""Normalize prompt, instruction and message records of mixed layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].content``. It is independent of values,
field order and list lengths, so even a large corpus has few distinct fingerprints. Each fingerprint maps to one
:class:`ChatLayout`, which declares where to find the turns. Supporting a new source only requires declaring a layout
or pinning its fingerprint to an existing one. Use :func:`build_layout_catalog` to inspect the selected layouts.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelpulse.llm.frames import text_bytes, with_struct_fields
from reelpulse.llm.workers import apply_arrow_udf

_CONVERTED_SCHEMA = (
    "fingerprint STRING, layout STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
)
_CATALOG_SCHEMA = (
    "fingerprint STRING, layout STRING, paths ARRAY<STRING>, unread_paths ARRAY<STRING>"
)
_FINGERPRINT_CACHE_SIZE = 100_000
_PLAIN_KEY = re.compile(r'[^.\[\]"]+')


class RoleField(NamedTuple):
    """The path of the field that holds a turn's role."""

    path: str


class Turn(NamedTuple):
    """Field mapping for one turn. Its text is the values at the ``texts`` paths, joined by blank lines.

    In a path, ``[]`` selects all list elements and ``[0]`` selects one. An ``optional`` turn is skipped if empty.
    """

    role: str | RoleField
    texts: tuple[str, ...]
    optional: bool = False


class ForEach(NamedTuple):
    """Extracts ``turns`` from each element of the list at ``path``. Turn paths are relative to the element."""

    path: str
    turns: tuple[Turn, ...]


@dataclass(frozen=True)
class ChatLayout:
    """Maps a record schema to turns. ``needs`` lists the required paths and ``roles`` normalizes role aliases."""

    name: str
    needs: tuple[str, ...]
    steps: tuple[Turn | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def reads(self) -> set[str]:
        """Return the field paths this layout reads to build turns."""
        paths = set()
        for step in self.steps:
            prefix, turns = (
                (f"{step.path}[].", step.turns)
                if isinstance(step, ForEach)
                else ("", [step])
            )
            for turn in turns:
                paths.update(
                    prefix + path
                    for path in turn.texts
                    + (turn.role if isinstance(turn.role, RoleField) else ())
                )
        return {re.sub(r"\.?\[\d*\]", "[]", path) for path in paths}

    def turns_of(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each turn. Null or missing values become empty strings."""
        for step in self.steps:
            is_repeated = isinstance(step, ForEach)
            for entry in (
                _get_path_values(record, f"{step.path}[]") if is_repeated else [record]
            ):
                for turn in step.turns if is_repeated else [step]:
                    role = (
                        _extract_text(entry, *turn.role)
                        if isinstance(turn.role, RoleField)
                        else turn.role
                    )
                    if (text := _extract_text(entry, *turn.texts)) or not turn.optional:
                        yield self.roles.get(role, role), text


def _build_qa_layout(
    name: str, prompt_paths: tuple[str, ...], answer_path: str
) -> ChatLayout:
    """Build a layout for one question-answer pair, preceded by an optional system prompt and chat history."""
    history = ForEach("history", (Turn("user", ("[0]",)), Turn("assistant", ("[1]",))))
    return ChatLayout(
        name,
        (prompt_paths[0], answer_path),
        (
            _SYSTEM_TURN,
            history,
            Turn("user", prompt_paths),
            Turn("assistant", (answer_path,)),
        ),
    )


_SYSTEM_TURN = Turn(
    "system", ("system", "system[].text", "system_prompt"), optional=True
)
_MESSAGE_TURNS = (Turn(RoleField("role"), ("content", "content[].text", "text")),)

# Common layouts of public chat and instruction datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, ForEach("messages", _MESSAGE_TURNS)),
    ),
    ChatLayout("message_list", ("[].role",), (ForEach("", _MESSAGE_TURNS),)),
    ChatLayout("single_message", ("role",), _MESSAGE_TURNS),
    ChatLayout(
        "prompt_messages",
        ("prompt[].role",),
        (
            _SYSTEM_TURN,
            ForEach("prompt", _MESSAGE_TURNS),
            ForEach("completion", _MESSAGE_TURNS),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            ForEach("conversations", (Turn(RoleField("from"), ("value",)),)),
        ),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    ChatLayout(
        "parts",
        ("contents[].role",),
        (
            Turn("system", ("system_instruction.parts[].text",), optional=True),
            ForEach("contents", (Turn(RoleField("role"), ("parts[].text",)),)),
        ),
        {"model": "assistant"},
    ),
    _build_qa_layout("instruction_output", ("instruction", "input"), "output"),
    _build_qa_layout("instruction_response", ("instruction", "context"), "response"),
    _build_qa_layout("prompt_completion", ("prompt",), "completion"),
    _build_qa_layout("prompt_response", ("prompt",), "response"),
    _build_qa_layout("prompt_chosen", ("prompt",), "chosen"),
    _build_qa_layout("question_answer", ("question", "context"), "answer"),
    _build_qa_layout("question_response", ("question", "context"), "response"),
)


@dataclass(frozen=True)
class LayoutRegistry:
    """Registry of known ``layouts``, with ``pinned`` overrides that map a fingerprint to a layout name."""

    layouts: tuple[ChatLayout, ...] = LAYOUTS
    pinned: Mapping[str, str] = field(default_factory=dict)
    _selected: dict[str, ChatLayout | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if unknown := set(self.pinned.values()).difference(
            layout.name for layout in self.layouts
        ):
            raise ValueError(f"There is no layout named {min(unknown)}.")

    def select(self, paths: frozenset[str]) -> tuple[str, ChatLayout | None]:
        """Return the fingerprint of ``paths`` and the best-matching layout, if any.

        A pinned layout takes precedence. Otherwise, among the layouts whose required paths are present, select the
        one that reads the most paths, breaking ties by declaration order. The result is cached per fingerprint.
        """
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._selected:
            if len(self._selected) >= _FINGERPRINT_CACHE_SIZE:
                self._selected.clear()
            pinned_name = self.pinned.get(fingerprint)
            candidates = (
                layout
                for layout in self.layouts
                if (
                    layout.name == pinned_name
                    if pinned_name
                    else paths.issuperset(layout.needs)
                )
            )
            self._selected[fingerprint] = max(
                candidates, key=lambda layout: len(paths & layout.reads()), default=None
            )
        return fingerprint, self._selected[fingerprint]


def normalize_turns(
    records_df: DataFrame, registry: LayoutRegistry = LayoutRegistry()
) -> DataFrame:
    """Parse the JSON ``record`` column and add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    Rows are processed independently without a shuffle, so duplicates get identical results and empty input gives
    empty output. A null role or text becomes an empty string, and numbers keep their original formatting. Unmatched
    records get a null layout and turns; null or invalid JSON records also get a null fingerprint. Existing columns
    with these names are overwritten; all others are preserved.
    """

    def extract_turns(
        record: object, paths: frozenset[str], layout: ChatLayout | None
    ) -> tuple:
        return (
            layout and [tuple(map(_encoded, turn)) for turn in layout.turns_of(record)],
        )

    return _map_records(records_df, registry, extract_turns, _CONVERTED_SCHEMA)


def build_layout_catalog(
    records_df: DataFrame, registry: LayoutRegistry = LayoutRegistry()
) -> DataFrame:
    """Return one row per fingerprint with its ``layout``, ``paths``, ``unread_paths`` and ``records`` count."""

    def describe_paths(
        record: object, paths: frozenset[str], layout: ChatLayout | None
    ) -> tuple:
        return tuple(
            sorted(map(_encoded, path_set))
            for path_set in (paths, paths - layout.reads() if layout else paths)
        )

    paths_df = _map_records(
        records_df.select("record"), registry, describe_paths, _CATALOG_SCHEMA
    ).drop("record")
    return paths_df.groupBy(*paths_df.columns).agg(F.expr("count(*) AS records"))


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf in a JSON value, including duplicates. Keys containing path syntax are quoted."""
    if isinstance(value, dict):
        for key, member in value.items():
            name = key if _PLAIN_KEY.fullmatch(key) else json.dumps(key)
            yield from iter_field_paths(member, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list):
        for entry in value:
            yield from iter_field_paths(entry, f"{prefix}[]")
    else:
        yield prefix


def _map_records(
    records_df: DataFrame, registry: LayoutRegistry, map_fn, schema: str
) -> DataFrame:
    """Parse each record and add its fingerprint, its layout name and the fields returned by ``map_fn``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_record(text: bytes) -> tuple | None:
        try:
            record = json.loads(
                text.decode(errors="replace"),
                parse_int=str,
                parse_float=str,
                parse_constant=str,
            )
            paths = frozenset(iter_field_paths(record))
        except (ValueError, RecursionError):
            return None
        fingerprint, layout = registry.select(paths)
        return fingerprint, layout and layout.name, *map_fn(record, paths, layout)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                process_record(text) or (None,) * arrow_type.num_fields
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    return with_struct_fields(
        records_df,
        apply_arrow_udf(records_df, process_batch, schema, text_bytes("record")),
    )


@cache
def _parse_path(path: str) -> list[str | slice]:
    segments = re.findall(r"([^.\[\]]+)|\[(\d*)\]", path)
    return [
        key or (slice(int(index), int(index) + 1) if index else slice(None))
        for key, index in segments
    ]


def _get_path_values(record: object, path: str) -> list:
    values = [record]
    for segment in _parse_path(path):
        if isinstance(segment, slice):
            values = [
                entry
                for value in values
                if isinstance(value, list)
                for entry in value[segment]
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _extract_text(entry: object, *paths: str) -> str:
    values = (value for path in paths for value in _get_path_values(entry, path))
    serialized = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return "\n\n".join(
        value for value in serialized if value and isinstance(value, str)
    )


def _encoded(text: str) -> bytes:
    """Encode text as UTF-8, replacing lone surrogates, which JSON allows but UTF-8 cannot represent."""
    return text.encode(errors="replace")
