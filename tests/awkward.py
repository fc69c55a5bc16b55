"""Generate small random input tables with a high rate of edge cases and invalid data.

Ids and timestamps are drawn from small pools, so multiple versions, ties, cycles and missing parents are common.
All content, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

WORDS = (
    "good GOOD great bad awful meh the and rain Rain_day été cafe\u0301 привет 日本語 ab 42nd 😀 ❤️ :) <b> \\n \n \t "
    "\u00a0 \u2003 @ann @Bob. @a.b_c me@mail.example @@ @. #Tag #tag #été #a#b https://x.example/#top www.x.example "
    "HTTP://X ⓜark"
).split(" ")
LEXICON = {
    "good": 1.5,
    "great": 3.375,
    "bad": -1.875,
    "awful": -3.0,
    "meh": 0.0,
    "привет": 0.75,
    "rain": -0.375,
}
HANDLES = ("ann", "Ann", "bob", "a.b_c", "émile", "x:y", "𝒵", "ｚ", "")
INVALID_VALUES = (None, "", "1.2K", {"value": 1}, [1], True, 10**20)
BROKEN_JSON = (
    "",
    "null",
    "[]",
    '"text"',
    "<html>",
    '{"id": "1", "text": "cut',
    '{"id": "1", "user": {"uid": 01}}',
)
LOAD_TIMES = [
    datetime(2024, 10, 1) + timedelta(days=9 * i, microseconds=i * 250_001)
    for i in range(20)
]
LOAD_TIMES += [load_time + timedelta(minutes=5) for load_time in LOAD_TIMES[::3]]
START_EPOCH_SECONDS = int(datetime(2024, 12, 1, tzinfo=UTC).timestamp())
EDGE_CASE_EPOCH_SECONDS = (0, -1, 1704067199, 1704067200, 1_700_000_000_000)


class EdgeCaseInputs:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        # Rows that share an event id and ingestion time must be exact duplicates.
        bronze = list(
            {
                (row["event_id"], row["ingested_at"]): row
                for row in self.many(self.event, 1500)
            }.values()
        )
        batches = [self.batch(i) for i in range(40)]
        return {
            "raw_social_events": bronze + self.random.sample(bronze, 60),
            "staged_events": [self.staged_event(i) for i in range(400)],
            "scrape_batches": batches + batches[:5],
            "api_responses": [self.response(i) for i in range(500)],
            "comment_labels": [self.label(i) for i in range(900)],
            "sentiment_lexicon": [
                {"term": term, "weight": weight} for term, weight in LEXICON.items()
            ],
            "stop_words": [{"word": word} for word in ("the", "and", "the", "été")],
            "dashboard_filters": [self.saved_filter(i) for i in range(16)],
        }

    def many(self, factory, count: int) -> list:
        return [factory() for _ in range(count)]

    def mostly(self, default, *alternatives, chance: float = 0.08):
        return self.pick(alternatives) if self.random.random() < chance else default

    def fields(self, **fields):
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() > 0.03
        }
        return self.mostly(sampled_fields, None, "gone", [sampled_fields], chance=0.02)

    def native_id(self, pool_size: int):
        numeric_id = 7_400_000_000_000_000_000 + int(
            pool_size * self.random.random() ** 1.5
        )
        return self.mostly(
            self.mostly(str(numeric_id), numeric_id), None, "", 0, "0", chance=0.03
        )

    def count(self):
        value = self.pick((0, 1, 1, 2, 5, 999, 1250, 999_950, -1, 2**33))
        return self.mostly(value, str(value), *INVALID_VALUES)

    def flag(self):
        return self.mostly(self.pick((True, False)), None, "maybe", {}, 7)

    def seconds(self):
        offset_days = self.pick((0, 0, 0, 1, 6, 7, 28, 29, 31, 70))
        epoch_seconds = (
            START_EPOCH_SECONDS
            + 86400 * offset_days
            + self.pick((0, 1, 1800, 3601, 86399))
        )
        return self.mostly(
            epoch_seconds, str(epoch_seconds), "3d ago", None, *EDGE_CASE_EPOCH_SECONDS
        )

    def text(self):
        words = self.random.choices(
            WORDS + ["awful"] * 4, k=self.pick((1, 3, 8, 8, 60))
        )
        return self.mostly(
            self.pick((" ", " ", " ", "")).join(words), None, "", "  ", "\t"
        )

    def handle(self, user_id):
        return self.mostly(HANDLES[int(user_id or 0) % len(HANDLES)], None, *HANDLES)

    def platform(self) -> str:
        return self.mostly(
            self.pick(("tiktok", "instagram")),
            "TikTok",
            "instagram ",
            "",
            "1",
            chance=0.04,
        )

    def payload(self, platform: str, entity_type: str):
        factory = {"post": self.post, "comment": self.comment, "user": self.profile}[
            entity_type
        ]
        return factory(platform == "tiktok")

    def profile(self, is_tiktok: bool):
        user_id = self.native_id(12)
        if is_tiktok:
            user_fields = self.fields(id=user_id, uniqueId=self.handle(user_id))
            return self.pick(
                (user_fields, {"id": self.pick((0, "", None)), "user": user_fields})
            )
        return self.fields(
            pk=user_id,
            username=self.mostly(self.handle(user_id), None, chance=0.3),
            is_verified=self.flag(),
            edge_followed_by=self.mostly(
                self.fields(count=self.count()), None, chance=0.4
            ),
            edge_owner_to_timeline_media=self.mostly(
                self.fields(count=self.count()), None, chance=0.6
            ),
        )

    def post(self, is_tiktok: bool):
        user_id = self.native_id(20)
        post_id = self.native_id(70)
        if is_tiktok:
            counters = (
                "playCount",
                "diggCount",
                "commentCount",
                "shareCount",
                "collectCount",
            )
            return self.fields(
                id=post_id,
                desc=self.text(),
                createTime=self.seconds(),
                textLanguage=self.pick(("en", "id", "", None)),
                author=self.fields(id=user_id, uniqueId=self.handle(user_id)),
                authorStats=self.pick(
                    (
                        None,
                        self.fields(
                            followerCount=self.count(), videoCount=self.count()
                        ),
                    )
                ),
                stats=self.fields(**{name: self.count() for name in counters}),
                extra=self.mostly(
                    1.5,
                    {
                        "a": {"b": {"c": {}}},
                        "a.b": {},
                        "A": [{"hidden": 1}],
                        "": 1,
                        "x: y, z": 2,
                    },
                ),
            )
        return self.fields(
            id=post_id,
            shortcode=self.pick(("Ab", "ab", "Cd", "")),
            caption=self.text(),
            date=self.seconds(),
            comments=self.count(),
            edge_media_preview_like=self.fields(count=self.count()),
            user=self.profile(is_tiktok),
            iphone_struct=self.fields(
                owner=self.fields(pk=user_id, username=self.handle(user_id)),
                is_paid_partnership=self.flag(),
            ),
            **{"__typename": self.pick(("GraphImage", "GraphVideo", None))},
        )

    def comment(self, is_tiktok: bool):
        user_id = self.native_id(30)
        comment_id = self.native_id(500)
        post_id = self.native_id(80)
        parent_id = self.pick(
            (self.native_id(500), self.native_id(60), self.pick((None, "0", 0, "")))
        )
        if is_tiktok:
            return self.fields(
                cid=comment_id,
                aweme_id=post_id,
                user=self.fields(uid=user_id, unique_id=self.handle(user_id)),
                text=self.text(),
                comment_language=self.pick(("en", "EN", "", None)),
                create_time=self.seconds(),
                digg_count=self.count(),
                reply_comment_total=self.count(),
                reply_id=self.mostly(parent_id, comment_id, chance=0.01),
            )
        return self.fields(
            id=comment_id,
            text=self.text(),
            created_at=self.seconds(),
            edge_liked_by=self.fields(count=self.count()),
            iphone_struct=self.fields(
                media_id=post_id,
                parent_comment_id=parent_id,
                child_comment_count=self.count(),
                is_pinned=self.flag(),
                user=self.fields(
                    id=user_id, username=self.handle(user_id), is_verified=self.flag()
                ),
            ),
        )

    def event(self) -> dict:
        platform = self.platform()
        entity_type = self.pick(("user", *["post"] * 4, *["comment"] * 18))
        payload = self.payload(platform, entity_type)
        native_id = (
            payload.get("cid", payload.get("id")) if isinstance(payload, dict) else None
        )
        return {
            "event_id": f"{'tiktok' if platform == 'tiktok' else 'ig'}_{entity_type}_{native_id}{self.mostly('', 'b')}",
            "platform": platform,
            "username": self.mostly(self.pick(HANDLES), None),
            "entity_type": self.mostly(entity_type, "Post", "", chance=0.02),
            "raw_payload": self.mostly(json.dumps(payload), *BROKEN_JSON, chance=0.02),
            "ingested_at": self.pick(LOAD_TIMES),
        }

    def staged_event(self, staged_id: int) -> dict:
        row = self.event()
        row["ingested_at"] += timedelta(days=self.pick((0, 0, 200)))
        row["event_id"] = self.mostly(row["event_id"], "", "ig_post_again", chance=0.05)
        row["raw_payload"] += self.mostly("", " ", "}", " x", ",{}")
        row_with_nulls = {
            name: self.mostly(value, None, chance=0.03) for name, value in row.items()
        }
        return row_with_nulls | {
            "staged_id": staged_id,
            "load_id": self.random.randrange(6),
        }

    def batch(self, batch_id: int) -> dict:
        platform = self.platform()
        document = self.fields(
            user=self.payload(platform, "user"),
            posts=self.mostly(
                self.many(lambda: self.payload(platform, "post"), 4),
                None,
                {"id": "5"},
                "[1]",
            ),
            comments=self.many(
                lambda: self.payload(platform, "comment"), self.pick((0, 15))
            ),
        )
        return {
            "batch_id": batch_id,
            "run_id": batch_id // 2,
            "platform": platform,
            "target_account": self.mostly("ann", None, ""),
            "scraped_at": self.pick(LOAD_TIMES),
            "error_message": self.mostly(None, "", "timeout"),
            "batch_json": self.mostly(json.dumps(document), None, "{}", *BROKEN_JSON),
        }

    def response(self, response_id: int) -> dict:
        platform = self.platform()
        endpoint = self.pick(("profile", "posts", "posts", *["comments"] * 5))
        if endpoint == "profile":
            content = self.payload(platform, "user")
        else:
            content = self.many(
                lambda: self.payload(platform, endpoint.removesuffix("s")),
                self.pick((0, 4, 12)),
            )
        return {
            "response_id": response_id,
            "scrape_id": self.random.randrange(12),
            "platform": platform,
            "target_account": self.pick(HANDLES),
            "endpoint": endpoint,
            "post_ref": (
                str(self.native_id(5))
                if platform == "tiktok"
                else self.pick(("Ab", "Cd", "", None))
            ),
            "page_no": self.pick((1, 2, 10)),
            "fetched_at": self.pick(LOAD_TIMES),
            "response_json": self.mostly(
                json.dumps(content), None, "{}", *BROKEN_JSON, chance=0.2
            ),
        }

    def label(self, label_id: int) -> dict:
        return {
            "label_id": label_id,
            "platform": self.platform(),
            "comment_id": str(self.native_id(300)),
            "reviewer_id": self.random.randrange(4),
            "human_label": self.pick(
                ("positive", "neutral", "negative", "unsure", "Positive", None)
            ),
            "labeled_at": self.pick(LOAD_TIMES[:2]),
        }

    def saved_filter(self, filter_id: int) -> dict:
        dates = (None, date(2024, 12, 1), date(2024, 12, 8), date(2025, 1, 1))
        return {
            "filter_id": filter_id,
            "date_preset": (
                "All Time",
                "Year to Date",
                "Last 30 Days",
                "Custom",
                "all time",
            )[filter_id % 5],
            "start_date": self.pick(dates),
            "end_date": self.pick(dates),
            "platforms": self.mostly(
                None,
                [],
                [None],
                ["tiktok", "tiktok"],
                ["instagram", "TikTok"],
                chance=0.4,
            ),
            "accounts": self.mostly(
                None, [], [None], ["ann", "ann", None], ["", "BOB", "𝒵"], chance=0.4
            ),
        }
