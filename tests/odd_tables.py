"""Small edge-case input tables with many ties, duplicates, gaps and invalid values.

All data, including the malformed JSON and CSV, is synthetic and generated from a fixed seed.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

from reelpulse.sources.schemas import RAW_COLUMNS
from tests.support import (
    channel,
    day,
    instant,
    append_input_tables,
    response,
    search,
    make_snapshot,
)

WORDS = [
    "Robot",
    "robot",
    "agents",
    "DRONE",
    "how to",
    "dubstep",
    "the",
    "ai",
    "bot4",
    "Bot-4",
    "café",
    "snake_case",
]
WORDS += [
    "İstanbul",
    "guİde",
    "cafe\u0301",
    "speed²",
    "обзор",
    "🤖",
    "\u212aelvin",
    "camera",
    "solder",
    "budget",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'say "hi", then',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "cr\ralone",
]
EDGE_CASE_TEXTS += [
    "crlf\r\ninside",
    " padded\t",
    "#hash",
    "x" * 44 + "\u00a0tail",
    "🤖" * 50,
    "100%s",
    "\ufeffmark",
    "end\r",
]
CHANNEL_IDS = [
    None,
    "",
    "c1",
    "c1",
    "c1",
    "c1",
    "c1",
    "C1",
    *(f"c{i}" for i in range(2, 16)),
]
CHANNEL_NAMES = [
    None,
    "",
    "Alpha",
    "alpha",
    "Alpha ",
    "￮",
    "𐀀",
    "n" * 29 + " long channel name",
]
KEYWORDS = [None, "", "unlisted", *(f"keyword {i}" for i in range(8))]
AGES = [
    None,
    math.nan,
    0.0,
    0.1,
    0.9,
    1.0,
    1.9,
    2.0,
    6.9,
    7.0,
    7.1,
    29.9,
    30.0,
    30.1,
    90.0,
    90.1,
    -1.0,
]
VIEWS = [
    None,
    0,
    -1,
    5,
    999,
    1000,
    1000,
    2500,
    4000,
    4000,
    10_000,
    999_999,
    1_250_000,
    3_000_000_000,
]
REACTION_COUNTS = [None, 0, 0, 1, 7, 100, 100, 5000]
PUBLISHED_AT_VALUES = [
    None,
    "",
    "unknown",
    "2025-05-01",
    "2025-02-30T10:00:00Z",
    "2025-05-01 10:00:00",
    "2025-05-01T24:00:00Z",
]
PUBLISHED_AT_VALUES += [
    "2025-05-01T10:00:00Z",
    "2025-05-01T10:00:00",
    "2025-05-01T15:30:00+05:30",
    "2025-05-01T10:20:00.1234567Z",
]
PUBLISHED_AT_VALUES += [
    "2025-05-01T10:00:00Z\n",
    "2025-03-09T02:30:00",
    "2025-01-01T00:00:00-07:00",
    "2026-01-01T00:00:00Z",
]
API_COUNT_STRINGS = [
    None,
    "",
    "0",
    "12",
    "1000",
    "4000",
    "1,204",
    "n/a",
    "-1",
    "1.0",
    " 7",
    "٣",
    "12\n",
    "9" * 19,
]
CSV_NUMBERS = [
    "",
    "0",
    "7",
    "1000",
    "4000",
    "12.9",
    "-12.9",
    "1.5e3",
    " 42 ",
    "+3",
    ".5",
    "5.",
    "NaN",
    "inf",
    "1.2K",
]
CSV_NUMBERS += ["1e18", "1e-999999999", "1d", "0x10", "1,204"]
MALFORMED_JSON = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '"text"',
    '{"items": [{"id": "v1"}',
    "{'items': []}",
    "{} {}",
    "{}}",
]
JSON_WITHOUT_ITEMS = [
    "{}",
    ' {"items": null} ',
    '{"items": []}',
    '{"items": "none"}',
    '{"items": {"id": "v1"}}',
    '{"Items": [1]}',
]
BRIEFING_LINES = [
    "• **Head** — body robot",
    "•• **Two**- Agents ",
    "  • indented. Drone",
    "•",
    "• One. Two. Three",
    "",
]
BRIEFING_LINES += [
    "• **open. rest",
    "• ***** x",
    "Prose line.\u00a0Next",
    "- dash",
    "\u2003",
    "• v1.2 robots",
    "• ** ** —— y",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    return append_input_tables(
        data_dir,
        search_keywords=_generate_keywords(),
        video_snapshots=with_duplicates(_generate_snapshots(rng)),
        search_responses=with_duplicates(
            _corrupt_responses(rng, _generate_search_responses(rng))
        ),
        video_responses=with_duplicates(
            _corrupt_responses(rng, _generate_video_responses(rng))
        ),
        channel_responses=with_duplicates(
            _corrupt_responses(rng, _generate_channel_responses(rng))
        ),
        raw_csv_files=with_duplicates(_generate_csv_files(rng)),
        insight_documents=with_duplicates(_generate_documents(rng)),
        briefings=_generate_briefings(rng),
    )


def _generate_keywords() -> list[dict]:
    entries = [(f"keyword {i}", f"niche {i % 2}") for i in range(6)]
    entries += [
        ("keyword 6", None),
        ("keyword 6", "shadowed"),
        ("keyword 0", "shadowed"),
        ("", "blank"),
        ("keyword 7", ""),
    ]
    return [
        {"keyword_ord": 2 * i, "keyword": keyword, "niche": niche}
        for i, (keyword, niche) in enumerate(entries)
    ]


def _generate_title(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.25
        else " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))
    )


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for video_id in ["", "V1", "𐀀", "￮", *(f"v{i}" for i in range(90))]:
        channel_id = rng.choice(CHANNEL_IDS)
        title = _generate_title(rng)
        for day_number in rng.sample([1, 2, 3, 5, 6, 7, 8, 12, 23], rng.randint(1, 9)):
            rows.append(
                make_snapshot(
                    video_id,
                    day_number,
                    title=title if rng.random() < 0.7 else _generate_title(rng),
                    channel_id=channel_id,
                    channel_title=(
                        f"Name of {channel_id}"
                        if rng.random() < 0.93
                        else rng.choice(CHANNEL_NAMES)
                    ),
                    published_at=rng.choice(PUBLISHED_AT_VALUES),
                    days_since_published=rng.choice(AGES),
                    view_count=rng.choice(VIEWS),
                    like_count=rng.choice(REACTION_COUNTS),
                    comment_count=rng.choice(REACTION_COUNTS),
                    thumbnail_url=rng.choice(EDGE_CASE_TEXTS),
                    subscriber_count=rng.choice([None, 0, 0, -5, 10, 250]),
                    search_keyword=rng.choice(KEYWORDS),
                    landed_at=instant(day_number, rng.choice([1, 23.9, 24, 500])),
                )
            )
    return [*rows, make_snapshot("alone", 30)]


def _sample_video_ids(rng: random.Random, max_count: int) -> list[str | None]:
    return rng.choices(
        [None, "", "V1", *(f"v{i}" for i in range(120))], k=rng.randint(1, max_count)
    )


def _generate_search_responses(rng: random.Random) -> list[dict]:
    return [
        search(
            response_id,
            rng.randrange(40),
            _sample_video_ids(rng, 70 if response_id % 20 == 0 else 6),
            rng.choice([1, 1, 1, 1, 4, 9]),
        )
        for response_id in range(190)
    ]


def _generate_video_responses(rng: random.Random) -> list[dict]:
    def generate_item(video_id: str | None) -> dict:
        snippet = {
            "title": _generate_title(rng),
            "channelId": rng.choice(CHANNEL_IDS),
            "channelTitle": rng.choice(CHANNEL_NAMES),
            "publishedAt": rng.choice(PUBLISHED_AT_VALUES),
            "thumbnails": rng.choice(
                [None, {}, {"high": {"url": "https://img.example/a.jpg"}}]
            ),
        }
        statistics = {
            name: rng.choice(API_COUNT_STRINGS)
            for name in ("viewCount", "likeCount", "commentCount")
        }
        return {"id": video_id} | (
            {"snippet": snippet, "statistics": statistics} if rng.random() < 0.9 else {}
        )

    return [
        response(
            response_id,
            list(map(generate_item, _sample_video_ids(rng, 30))),
            rng.choice([1, 4, 10]),
        )
        for response_id in range(50)
    ]


def _generate_channel_responses(rng: random.Random) -> list[dict]:
    return [
        response(
            response_id,
            [
                channel(rng.choice(CHANNEL_IDS), rng.choice(API_COUNT_STRINGS))
                for _ in range(5)
            ],
            rng.choice([1, 4, 11]),
        )
        for response_id in range(20)
    ]


def _corrupt_responses(rng: random.Random, responses: list[dict]) -> list[dict]:
    for row in responses:
        row["fetched_at"] = instant(
            row["report_date"].day, rng.choice([6.9, 7, 12, 12, 13.5, 15, 16, 20, 22])
        )
        row["landed_at"] = row["fetched_at"] + timedelta(
            seconds=rng.choice([1, 3600, 3600.5, 900_000])
        )
        invalid_items_body = row["body"].replace(
            '"items": [', '"extra": 1e5, "items": [null, 7, "x", [], ', 1
        )
        corruptions = [
            {"body": rng.choice(MALFORMED_JSON)},
            {"body": rng.choice(JSON_WITHOUT_ITEMS)},
            {"body": row["body"] + " x"},
        ]
        corruptions += [
            {"body": invalid_items_body},
            {"http_status": rng.choice([None, 403, 500])},
        ]
        row.update(rng.choice(corruptions + [{}] * 7))
    return responses


def _generate_csv_files(rng: random.Random) -> list[dict]:
    def generate_record() -> list:
        metadata = [
            rng.choice(CHANNEL_IDS),
            rng.choice(CHANNEL_NAMES),
            rng.choice(PUBLISHED_AT_VALUES),
        ]
        fields = [
            *_sample_video_ids(rng, 1),
            _generate_title(rng),
            *metadata,
            *rng.choices(CSV_NUMBERS, k=4),
            rng.choice(EDGE_CASE_TEXTS),
        ]
        return [*fields, rng.choice(CSV_NUMBERS), rng.choice(KEYWORDS)][
            : rng.choice([1, 7, 12, 12, 12, 12])
        ]

    def generate_csv() -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writerows(
            [RAW_COLUMNS, *(generate_record() for _ in range(rng.randint(1, 25)))]
        )
        return buffer.getvalue()

    header = ",".join(RAW_COLUMNS)
    contents = [generate_csv() for _ in range(12)]
    contents += [
        None,
        "",
        "\r\n\n",
        " ",
        header,
        f"\n{header}\r\n\r\n",
        f"{header},extra\nv1",
        f"\ufeff{generate_csv()}",
        '"video_id',
    ]
    contents += [
        generate_csv() + 'v1,"left open',
        generate_csv() + "," * 12,
        f"\r\n{generate_csv()}\n\n \n,\n" + 'v1,a "quoted" word\\,c1',
    ]
    return [
        {
            "file_id": file_id,
            "report_date": day(rng.choice([1, 2, 20])),
            "landed_at": instant(21),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    def generate_entries(max_count: int, **field_choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in field_choices.items()}
            for _ in range(rng.randint(0, max_count))
        ]

    def generate_body() -> str:
        rates = [None, 0, 5, 0.25, 0.35, 2.675, 123.456]
        video_fields = {
            "video_id": [None, "v1"],
            "title": [_generate_title(rng) for _ in range(9)],
            "channel_title": CHANNEL_NAMES,
        }
        video_fields |= {
            "view_count": VIEWS,
            "engagement_rate": rates,
            "days_since_published": [None, *AGES[2:]],
        }
        document = {
            "generated_at": rng.choice(["2025-06-01T12:00:00", "soon"]),
            "total_videos": rng.choice(VIEWS),
            "recency_segments": {
                "last_7_days": rng.choice(REACTION_COUNTS),
                "last_90_days": 9,
            },
            "summary_stats": {
                "avg_views": rng.choice(VIEWS),
                "avg_engagement_rate": rng.choice(rates),
                "max_views": 3,
            },
            "top_videos_by_views": generate_entries(24, **video_fields),
            "top_videos_by_engagement": generate_entries(12, **video_fields),
            "trending_keywords": generate_entries(
                18,
                word=[None, "robot", "agents", "drone", "Drone", "the", "two"],
                count=REACTION_COUNTS,
            ),
            "channel_leaderboard": generate_entries(
                12,
                channel_title=CHANNEL_NAMES,
                total_views=VIEWS,
                video_count=REACTION_COUNTS,
                avg_engagement=rates,
            ),
            "upload_trend": [
                None,
                *generate_entries(
                    20, label=[None, "This week"], upload_count=REACTION_COUNTS
                ),
            ],
            "content_recommendations": rng.choices(
                EDGE_CASE_TEXTS, k=rng.randint(0, 7)
            ),
        }
        sampled_fields = {
            name: value for name, value in document.items() if rng.random() < 0.93
        }
        return json.dumps(sampled_fields, indent=1, ensure_ascii=rng.random() < 0.5)

    bodies = [generate_body() for _ in range(30)] + ["{}", *MALFORMED_JSON]
    niches = [
        rng.choice(["robots", "Robots", "", "a/b=c", "drones", "chess"])
        for _ in bodies[1:]
    ] + ["unreadable"]
    return [
        {
            "document_id": document_id,
            "niche": niche,
            "report_date": day(rng.randint(1, 3)),
            "written_at": instant(rng.randint(3, 5)),
            "body": body,
        }
        for document_id, (niche, body) in enumerate(zip(niches, bodies))
    ]


def _generate_briefings(rng: random.Random) -> list[dict]:
    line_separators = ["\n", "\r\n", "\r", "\v", "\f", "\x85", "\u2028", "\u2029"]
    texts = [
        rng.choice(line_separators).join(
            rng.choices(BRIEFING_LINES, k=rng.randint(0, 5))
        )
        for _ in range(90)
    ]
    return [
        {
            "briefing_id": briefing_id,
            "document_id": rng.choice([None, *range(45)]),
            "written_at": instant(rng.randint(5, 6)),
            "text": text,
        }
        for briefing_id, text in enumerate([None, *texts])
    ]
