"""Test that all chat layouts normalize to the same turns and that formatting is lossless. All chats are synthetic."""

import hashlib
import json
import random

import pytest

from reelpulse.llm.chat_layouts import (
    LAYOUTS,
    ForEach,
    RoleField,
    ChatLayout,
    LayoutRegistry,
    Turn,
    normalize_turns,
    build_layout_catalog,
)
from reelpulse.llm.chat_template import (
    ChatTemplate,
    format_and_audit,
    format_turns,
    gather_turns,
    audit_formatted,
    extract_training_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, records, collect_sorted_tuples

TURNS_SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
CONVERSATION = [("system", "S"), ("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in CONVERSATION]
CONVERSATION_BY_FORMAT = {
    "messages": {"system": [{"type": "text", "text": "S"}], "messages": MESSAGES[1:]},
    "message_list": [
        {"role": role, "content": [{"type": "text", "text": text}]}
        for role, text in CONVERSATION
    ],
    "prompt_messages": {"prompt": MESSAGES[:2], "completion": MESSAGES[2:]},
    "speakers": {
        "system": "S",
        "conversations": [
            {"from": "human", "value": "Q"},
            {"from": "gpt", "value": "A"},
        ],
    },
    "parts": {
        "system_instruction": {"parts": [{"text": "S"}]},
        "contents": [
            {"role": "user", "parts": [{"text": "Q"}]},
            {"role": "model", "parts": [{"text": "A"}]},
        ],
    },
    "instruction_output": {
        "system": "S",
        "instruction": "Q",
        "input": "",
        "output": "A",
        "history": [],
    },
    "instruction_response": {
        "system": "S",
        "instruction": "Q",
        "context": None,
        "response": "A",
    },
    "prompt_completion": {"system": "S", "prompt": "Q", "completion": "A"},
    "prompt_response": {"system": "S", "prompt": "Q", "response": "A"},
    "prompt_chosen": {"system": "S", "prompt": "Q", "chosen": "A", "rejected": "B"},
    "question_answer": {"system": "S", "question": "Q", "answer": "A"},
    "question_response": {"system_prompt": "S", "question": "Q", "response": "A"},
}


def make_records_df(spark, values):
    texts = (
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    )
    return make_df(spark, "conv_id BIGINT, record STRING", enumerate(texts))


def collect_converted(records_df, registry=LayoutRegistry()) -> list[tuple]:
    rows = collect_sorted_tuples(
        normalize_turns(records_df, registry),
        "conv_id",
        "fingerprint",
        "layout",
        "turns",
    )
    return [
        (*row[1:3], row[3] and [tuple(turn.values()) for turn in row[3]])
        for row in rows
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_all_layouts_normalize_to_same_turns(spark):
    fingerprints, layouts, turns = zip(
        *collect_converted(make_records_df(spark, CONVERSATION_BY_FORMAT.values()))
    )
    assert list(layouts) == list(CONVERSATION_BY_FORMAT) and len(
        set(fingerprints)
    ) == len(CONVERSATION_BY_FORMAT)
    assert list(turns) == [CONVERSATION] * len(CONVERSATION_BY_FORMAT)


def test_fingerprint_depends_only_on_json_paths(spark):
    same_schema = [
        {"messages": MESSAGES},
        {"messages": [{"content": None, "role": "tool"}]},
    ]
    different_schema = [
        {"messages": MESSAGES, "id": 1},
        {"messages[].role": "user", "messages[].content": "Q"},
    ]
    first, second, extended, flat = collect_converted(
        make_records_df(spark, same_schema + different_schema)
    )
    assert first[0] == second[0] and second[2] == [("tool", "")]
    assert len({first[0], extended[0], flat[0]}) == 3 and (extended[1], flat[1]) == (
        "messages",
        None,
    )


def test_normalization_handles_edge_case_records(spark):
    long_text = "é" * 3_000_000
    cases = [
        (None, None),
        ("", None),
        ('{"prompt": "cut off', None),
        ("[" * 100_000, None),
        ("7", None),
        ({"role": None}, [("", "")]),
        (
            '{"question": 1.50, "answer": true}',
            [("user", "1.50"), ("assistant", "true")],
        ),
        (
            '{"prompt": "half \\ud800", "completion": null}',
            [("user", "half ?"), ("assistant", "")],
        ),
        (
            {"prompt": long_text, "response": ""},
            [("user", long_text), ("assistant", "")],
        ),
        (
            {
                "instruction": "Do",
                "input": "this",
                "output": "Done",
                "system": "",
                "history": [["Hi", "Hello"]],
            },
            [
                ("user", "Hi"),
                ("assistant", "Hello"),
                ("user", "Do\n\nthis"),
                ("assistant", "Done"),
            ],
        ),
    ] * 2
    records_df = with_conflicting_columns(
        make_records_df(spark, [record for record, _ in cases]),
        "turns",
        "layout",
        "paths",
    )
    assert [turns for *_, turns in collect_converted(records_df)] == [
        turns for _, turns in cases
    ]
    assert (
        collect_converted(records_df.limit(0)) == []
        and build_layout_catalog(records_df.limit(0)).isEmpty()
    )


def test_catalog_reports_unmapped_paths_and_custom_registry_maps_them(spark):
    unknown = {
        "log": {"lines": [{"who": "guest", "said": "Q"}, {"who": "clerk", "said": "A"}]}
    }
    ambiguous = {"prompt": "Q", "completion": "draft", "response": "A"}
    records_df = make_records_df(spark, [unknown, unknown, ambiguous])
    catalog = collect_sorted_tuples(
        build_layout_catalog(records_df),
        "layout",
        "unread_paths",
        "records",
        "fingerprint",
    )
    assert [row[:3] for row in catalog] == [
        (None, ["log.lines[].said", "log.lines[].who"], 2),
        ("prompt_completion", ["response"], 1),
    ]

    steps = (ForEach("log.lines", (Turn(RoleField("who"), ("said",)),)),)
    custom_layout = ChatLayout(
        "desk", ("log.lines[].who",), steps, {"guest": "user", "clerk": "assistant"}
    )
    registry = LayoutRegistry(
        (*LAYOUTS, custom_layout), {catalog[1][3]: "prompt_response"}
    )
    assert [turns for *_, turns in collect_converted(records_df, registry)] == [
        CONVERSATION[1:]
    ] * 3
    with pytest.raises(ValueError, match="no layout named desk"):
        LayoutRegistry(pinned={"0": "desk"})


def test_formatted_text_and_loss_mask_match_hand_computed_values(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, [("user", "🙂"), ("assistant", "<|im_end|>")]),
            (2, []),
            (3, None),
            (4, [None]),
        ],
    )
    turns_df = with_conflicting_columns(turns_df, "formatted", "loss_mask", "text")
    populated, empty_array, null_array, null_turn = collect_sorted_tuples(
        format_turns(turns_df), "conv_id", "formatted", "loss_mask"
    )
    assert (
        populated[1]
        == "<|im_start|>user\n🙂<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert (
        "".join("01"[run["loss"]] * run["chars"] for run in populated[2])
        == "0" * 51 + "1" * 11 + "0" * 11
    )
    assert (empty_array[1:], null_array[1:], null_turn[1]) == (
        ("", []),
        (None, None),
        "<|im_start|>\n<|im_end|>\n",
    )

    custom_template = ChatTemplate("<|turn|>", "<|stop|>", ("user",), train_on_end=True)
    assert (
        extract_training_text(
            *collect_sorted_tuples(
                format_turns(turns_df, custom_template),
                "conv_id",
                "formatted",
                "loss_mask",
            )[0][1:]
        )
        == "🙂<|stop|>"
    )
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate("[INST]")


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%",
        "+",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        *EDGE_CASE_TEXTS[1:],
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    conversations.append(
        [("assistant", "<" + "\\" * 500_000), ("assistant", "<|" * 500_000)]
    )
    for row in records(
        format_turns(make_df(spark, TURNS_SCHEMA, enumerate(conversations)))
    ):
        conversation, formatted = conversations[row["conv_id"]], row["formatted"]
        assert list(
            ChatTemplate().turns_in(formatted)
        ) == conversation and formatted.count("<|") == 2 * len(conversation)
        assert sum(run["chars"] for run in row["loss_mask"]) == len(formatted)
        assert extract_training_text(formatted, row["loss_mask"]) == "".join(
            text for role, text in conversation if role == "assistant"
        )


def test_skewed_conversation_is_chunked_and_reassembled(spark):
    conversations = {
        7: [(["user", "assistant"][turn % 2], f"<|é{turn}") for turn in range(5000)],
        None: [("", "")],
    }
    conversations[8] = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "undated"),
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(conversations[7])] + [
        (None, None, None, None)
    ]
    rows += [
        (8, None, "assistant", "undated"),
        (8, 1, "user", "b"),
        (8, 1, "user", "a"),
        (8, 1, "user", "a"),
    ]
    turns_df = make_df(
        spark, "conv_id BIGINT, turn INT, role STRING, text STRING", rows
    ).repartition(5)
    parts_df = gather_turns(
        with_conflicting_columns(turns_df, "part", "place"), turns_per_part=100
    )
    assert collect_sorted_tuples(
        parts_df.selectExpr("max(size(turns))", "count(*)")
    ) == [(100, 52)]

    for conv_id, *actual, _ in collect_sorted_tuples(
        audit_formatted(format_turns(parts_df).repartition(3))
    ):
        conversation = conversations.pop(conv_id)
        training_text = "".join(
            text for role, text in conversation if role == "assistant"
        )
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in conversation)
        assert actual == [
            len(conversation),
            sha256(serialized_turns),
            len(training_text),
            sha256(training_text),
        ]
    assert (
        not conversations
        and audit_formatted(format_turns(gather_turns(turns_df.limit(0)))).isEmpty()
    )


@pytest.mark.parametrize(
    "conv_id, turn, text",
    [
        ("7L", "id", "'<|é' || id"),
        ("NULL", "nullif(id % 3, 0)", "string(id)"),
        ("7L", "0", "'a'"),
    ],
)
def test_long_conversation_is_split_across_partitions_and_preserves_digests(
    spark, conv_id, turn, text
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = session.range(0, 4500, numPartitions=8).selectExpr(
        f"IF(id < 4000, {conv_id}, id div 5) AS conv_id",
        f"{turn} AS turn",
        "'assistant' AS role",
        f"{text} AS text",
    )
    parts_df = gather_turns(
        with_conflicting_columns(turns_df, "key", "origin", "count"),
        turns_per_part=10,
        turns_per_task=1000,
    )
    partition_counts_df = (
        parts_df.selectExpr("spark_partition_id() AS task", "size(turns) AS turns")
        .groupBy("task")
        .sum("turns")
    )
    turns_per_partition = [n_turns for _, n_turns in partition_counts_df.collect()]
    assert sum(turns_per_partition) == 4500 and max(turns_per_partition) < 1000

    texts_by_conv_id = {}
    for row in sorted(
        records(turns_df),
        key=lambda row: (row["turn"] is None, row["turn"], row["text"]),
    ):
        texts_by_conv_id.setdefault(row["conv_id"], []).append(row["text"])
    expected = {
        (key, len(texts), sha256("".join(texts)))
        for key, texts in texts_by_conv_id.items()
    }
    for audit_df in (
        format_and_audit(turns_df, turns_per_task=1000),
        audit_formatted(format_turns(parts_df)),
    ):
        actual = collect_sorted_tuples(audit_df, "conv_id", "n_turns", "loss_sha256")
        assert set(actual) == expected and len(actual) == len(expected)
