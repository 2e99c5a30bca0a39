"""A small synthetic dataset with boundary values, nulls, duplicates and hot keys.

The large tables are shuffled and split across files, so a stream reads them in several batches
with rows arriving days late.
"""

import json
import random
from pathlib import Path

from postsieve.plans.dataset import TABLES
from tests.builders import (
    ABBREVIATIONS,
    MODEL_TERMS,
    STOP_WORDS,
    at,
    land_parquet_file,
    record,
)

_TEXT_FRAGMENTS = [
    *[
        "bodoh",
        "JELEK",
        "jl",
        "bgt",
        "yg",
        "otw",
        "baik",
        "kosong",
        "baru",
        "x",
        "ke2",
        "nol",
    ]
    * 2,
    *[
        "#Macet",
        "#macet!",
        "#ｚ",
        "#😡",
        "#",
        "#http://a.b",
        "https://t.example/#x",
        "http",
    ],
    *[
        "@Ani",
        "@budi",
        "@cici_2",
        "@dodihttp://a",
        "a@mail.example",
        "@",
        "RT",
        "ART",
        "café",
    ],
    *["'", '"', "\\", ",", "null", "${x}", "😡", "\u0000"],
]
_SEPARATORS = [" "] * 6 + [
    "",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u001c",
    "\u0085",
    "\u2003",
    "\u200b",
]
_AUTHORS = ["ani"] * 5 + ["Ani", "budi", "cici_2", "eko", "", "[deleted]", None]
_TYPES = [("twitter", "twitter-tweet")] * 4 + [
    ("reddit", "reddit-comment"),
    ("reddit", "twitter-tweet"),
    (None, None),
]
_WIRE_TIMES = [
    *["2024-03-10 02:30:00", "2024-03-10 02:59:59.999999", "2024-11-03 01:30:00"] * 3,
    *[
        "1969-12-31 23:59:59.500000",
        "2024-02-30 10:00:00",
        "2024-03-10T02:30:00Z",
        "",
        None,
        5,
    ],
    *["2024-03-10 02:30:00.5", "2024-03-10 24:00:00", "2024-03-10 02:30:00\n"],
]
_EXTRAS = [
    *[{}] * 8,
    *[{"attempt": "a"}, {"attempt": "A"}, {"attempt": None}, {"attempt": 3}],
    {
        "review": {"is_hate_speech": True, "attempt": "x"},
        "a.b": [1, None, {"z": 1, "y": 2.5}],
    },
    {"😡": 1, "ｚ": {"😡": "é", "ｚ": None}, "": "", "geo": {"x": 1}, "id": 2**63 - 1},
]
_BROKEN_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"\xff{}",
        b'{"text": "\xed\xa0\x80"}',
        b"null",
        b"7",
        b'"text"',
        b"[{}]",
    ],
    *[
        b"{'text': 'a'}",
        b'{"text": "a", "n": NaN}',
        b'{"text": "a",}',
        b'{"text": "a"} x',
    ],
    *[
        b'{"text": "a"}, 1',
        b'{"text": "a"}]',
        b'{"text": "a", "text": "a"}',
        b'{"text": "a',
    ],
    *[b'{"text": "a", "g": {"x": 1, "x": 2}}', b'{"Text": "a"}', b'{"text": 5}', b"{}"],
    *[
        b'{"text": "", "preprocessed_text": "", "extras": []}',
        b' {"text": "", "extras": null}\n',
    ],
]


def write(folder: Path, seed: int = 0) -> str:
    """Write all tables into ``folder``."""
    generator = _RandomRowGenerator(seed)
    lines = [
        *ABBREVIATIONS,
        "nol,",
        " x\u00a0,\tbodoh\r,extra",
        "jl,jalan",
        "BIG,a",
        ",b",
        "",
        "c",
    ]
    static_tables = {
        "fetch_cursors": [("comment", 1_000_020), ("submission", None), ("poll", 7)],
        "group_offsets": [
            *[("preprocessor", "raw", 0, 90), ("analyzer", "preprocessed", 1, 0)],
            *[("materializer", "result", 0, 0), ("materializer", "result", 1, 10**6)],
            *[
                ("multiplier-0", "raw", 1, 200),
                ("audit", "raw", 7, 0),
                ("audit", "gone", 0, 0),
            ],
        ],
        "abbreviation_lines": list(enumerate(lines, 1)),
        "stop_words": list(zip([*STOP_WORDS, "dan", "Dan", "yg", "di jalan ", "b"])),
        "model_terms": [*MODEL_TERMS, ("Baru", 1.0, 5.0), ("x", 1.0, 5.0)],
        "labelled_posts": [
            generator.labelled(label_id) for label_id in range(-20, 130)
        ],
    }
    streaming_tables = {
        "tweets": generator.with_repeats([generator.tweet() for _ in range(150)]),
        "submission_pages": [generator.page(page_id, 6) for page_id in range(12)],
        "comment_pages": [generator.page(page_id, 500) for page_id in range(12)],
        "topic_records": [generator.record(offset) for offset in range(500)],
        "stored_posts": generator.with_repeats(
            [generator.stored_post() for _ in range(600)]
        ),
    }
    for name, rows in static_tables.items():
        land_parquet_file(folder / f"{name}.parquet", TABLES[name], rows)
    for name, rows in streaming_tables.items():
        generator.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            land_parquet_file(folder / f"{name}.parquet", TABLES[name], file_rows)
    return str(folder)


class _RandomRowGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def text(self) -> str:
        return "".join(
            self.choice(_TEXT_FRAGMENTS) + self.choice(_SEPARATORS)
            for _ in range(self.randrange(8))
        )

    def labelled(self, label_id: int) -> tuple:
        label = self.choice([0, 0, 1, 2, None])
        return label_id, self.choice(_TYPES)[1], self.maybe(self.text()), label

    def tweet(self) -> dict:
        fetch_index = self.randrange(6)
        fetch_seconds = [0, 60, 120.000001, 150, 7300, 200_000][fetch_index]
        return {
            "fetch_id": fetch_index % 5,
            "fetched_at": at(seconds=fetch_seconds),
            "url": self.maybe(f"https://chirp.example/{self.randrange(20)}"),
            "username": self.choice(_AUTHORS),
            "rendered_content": self.maybe(self.text()),
            "tweet_date": self.maybe(
                at(seconds=fetch_seconds - self.choice([-5, 0.25, 60, 60.000001]))
            ),
            "lang": self.choice(["id"] * 6 + ["ID", None]),
            "is_retweet": self.choice([False, False, None, True]),
        }

    def page(self, page_id: int, size: int) -> dict:
        data = [self.maybe(self.forum_record()) for _ in range(size)]
        return {
            "page_id": page_id,
            "fetched_at": at(hours=7 * page_id),
            "status": {2: 400, 3: 399}.get(page_id, 200),
            "data": {0: None, 1: [], 4: [{}, None]}.get(page_id, data),
        }

    def forum_record(self) -> dict:
        thread_id = self.choice(["hot", "hot", "a", "b", ""])
        created_utc = (
            1_000_000
            + self.randrange(40)
            + self.choice([0, 0, 86_380, 400_000, 900_000])
        )
        return {
            "title": self.maybe(self.text()),
            "selftext": self.maybe(self.text()),
            "body": self.maybe(self.text()),
            "author": self.choice(_AUTHORS),
            "permalink": self.maybe(
                f"/r/x/comments/{thread_id}" + self.choice(["", "/s/", "/s/1/"])
            ),
            "utc_datetime_str": self.choice(
                [time for time in _WIRE_TIMES if time != 5]
            ),
            "created_utc": self.maybe(
                self.choice([created_utc, created_utc, 1_086_400])
            ),
            "subreddit": self.choice(["indonesia"] * 6 + ["Indonesia", None]),
        }

    def post(self) -> dict:
        social_media, post_type = self.choice(_TYPES)
        cleaned_text = self.choice(
            ["bodoh jelek", "baik  baru", "Bodoh-baru x", "", self.text()]
        )
        return {
            "author": self.choice(_AUTHORS),
            "link": self.maybe(
                f"https://chirp.example/{self.choice([0, self.randrange(400)])}"
            ),
            "social_media": social_media,
            "type": post_type,
            "text": self.maybe(self.text()),
            "preprocessed_text": self.maybe(cleaned_text),
        }

    def record(self, offset: int) -> dict:
        extra_fields = [
            {},
            {},
            {"geo": None, "author": 9},
            {"attempt": "b", "injected_to_db_at": "x"},
        ]
        message = {
            **self.post(),
            "extras": self.maybe(self.choice(_EXTRAS)),
            "created_at": self.choice(_WIRE_TIMES),
            "injected_to_raw_at": self.choice(_WIRE_TIMES),
            **self.verdict(),
            **self.choice(
                [
                    *extra_fields,
                    {"key": 1, "topic": 2, "message": 3, "score": 4, "Text": 5},
                ]
            ),
        }
        produced_minutes = self.choice(
            [0, 0, 29, 30, 119, 120, 3000, self.random() * 200]
        )
        return record(
            offset,
            (
                _BROKEN_PAYLOADS[offset // 3]
                if offset < 3 * len(_BROKEN_PAYLOADS)
                else message
            ),
            self.choice(["raw", "raw", "raw", "preprocessed", "result", "other"]),
            partition_id=self.choice([0, 0, 1, 2]),
            produced_at=at(minutes=produced_minutes),
            transport_error=self.choice([None] * 30 + ["timed out", ""]),
        )

    def verdict(self) -> dict:
        value = self.choice([True] * 6 + [False] * 3 + [None, "true", 1])
        return self.maybe({"is_hate_speech": value}) or {}

    def stored_post(self) -> dict:
        created_seconds = self.choice(
            [1800 * self.randrange(150), 200_000 + self.random() * 3600]
        )
        stage_seconds = created_seconds + self.choice([-1, 0, 2.5, 3600, 3600.5])
        stage_timestamps = {}
        for stage in ("raw", "preprocessed", "result"):
            stage_timestamps[f"injected_to_{stage}_at"] = self.maybe(
                at(seconds=stage_seconds)
            )
            stage_seconds += self.choice(
                [0, self.random(), self.random(), -0.5, 60, 61, 1800, 9000]
            )
        extras = json.dumps({**self.choice(_EXTRAS), **self.verdict()})
        return {
            **self.post(),
            "extras": self.maybe(extras)
            or self.choice(["", "[]", "null", "{oops", extras + "x"]),
            "created_at": self.maybe(at(seconds=created_seconds)),
            "injected_to_db_at": at(seconds=stage_seconds),
            **stage_timestamps,
        }
