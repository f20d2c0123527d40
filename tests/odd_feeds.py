"""Synthetic feeds full of edge cases that are rare in real data: nulls, ties, duplicates, malformed and extreme values."""

import json
import random
from datetime import timedelta

from tests.builders import march_timestamp

TOPICS = [
    "tea",
    "Tea",
    " tea\t",
    "green tea",
    "oak",
    "art",
    "c++",
    "c#",
    "折り紙",
    "é",
    "unknown",
    "",
    " ",
    None,
]
TEXTS = [
    "a",
    "A",
    "NA",
    "null",
    "\\N",
    ' "x", y ',
    "two\r\nlines\n",
    "😀",
    "�",
    "\\",
    "#",
    "",
    " ",
    None,
]
COUNTERS = [
    "0",
    "1",
    "100",
    "100",
    "1500",
    "2500",
    "100000",
    "5000000000",
    " 7\n",
    "1e3",
    "2.9",
    "1,2",
    "",
    None,
]
NEGATIVE_COUNTERS = ["-1", "-100", "-200100", "-300300", "-900000000000"]
DURATIONS = [
    "PT5M",
    "PT5M",
    "PT5M1S",
    "PT59S",
    "PT4M",
    "PT20M",
    "PT1H",
    "P1D",
    "P5M",
    "P1W",
    "PT9999999999S",
    "",
    None,
]
DELIMITED_LISTS = [
    "tea",
    "TEA; oak",
    "tea|oak,art",
    "oak;art;tea;é",
    "green tea,,green tea",
    "a;e",
    "t",
    "c+",
    " ",
    "",
    None,
]
WORDS = [
    "tea",
    "TEA",
    "green",
    "party",
    "soak",
    "c++",
    "é",
    "折り紙",
    "unknown",
    "other",
    "words",
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def make_timestamp():
        return march_timestamp(
            choice([1, 2, 6, 7, 8, 8, 9, 14, 15, 15, 15]),
            choice([0, 0.5, 1, 12, 23.99]),
        )

    def make_timestamp_string():
        day = make_timestamp().date()
        time_suffixes = [
            "",
            "T23:30:00-02:00",
            " 00:10+14:00",
            "T10:00Z",
            "T10:00:00.25",
            "T10:00:00Z",
            "T10:00:00+23:59",
        ]
        edge_cases = [
            f"{day}T24:00",
            "2026-02-30",
            "0001-01-01T00:00:00Z",
            "soon",
            "",
            None,
        ]
        return choice([f"{day}{suffix}" for suffix in time_suffixes] * 3 + edge_cases)

    def make_video_id():
        return choice([f"v{n}" for n in range(25)] + ["V1", " v1\xa0", "", " ", None])

    def maybe_null(value):
        return choice([value] * 9 + [None])

    def make_video():
        counters = {
            f"{name}_count": choice(COUNTERS * 2 + NEGATIVE_COUNTERS)
            for name in ("view", "like", "comment")
        }
        snippet = {
            name: choice(TEXTS)
            for name in ("title", "description", "channel_id", "channel_title")
        }
        return {
            "video_id": make_video_id(),
            "snippet": maybe_null({**snippet, "published_at": make_timestamp_string()}),
            "statistics": maybe_null(counters),
            "content_details": maybe_null({"duration": choice(DURATIONS)}),
        }

    def make_article():
        fields = {
            name: maybe_null(f"{choice(WORDS)} {choice(WORDS)}")
            for name in ("title", "description", "content")
        }
        return {**fields, "url": choice(["u1", "u2", "U1", "u3", "", None])}

    def make_profile(line_no, profile_id, minutes):
        attributes = {
            "persona": choice(TEXTS),
            "business_goal": choice(TEXTS),
            "updated_at": maybe_null(make_timestamp()),
        }
        preferences = {
            "interests": choice(DELIMITED_LISTS),
            "preferred_topics": choice(DELIMITED_LISTS),
            "available_time_minutes": minutes,
        }
        return {
            "line_no": line_no,
            "profile_id": profile_id,
            **attributes,
            **preferences,
        }

    def make_json_item():
        numeric_values = [0, "0", 12.5, "40", 300, True, False, [], {"n": 1}, None]
        snippet = {
            name: choice(TEXTS) for name in ("title", "channelId", "channelTitle")
        } | {"publishedAt": make_timestamp_string()}
        fields = {
            choice(["video_id", "videoId", "id"]): choice(
                [make_video_id(), make_video_id(), {"videoId": make_video_id()}, 7, {}]
            ),
            choice(["title", "video_title", "other"]): choice([*TEXTS, 5, True]),
            choice(["view_count", "viewCount"]): choice(numeric_values),
            choice(["topic", "other", "other"]): choice(TOPICS),
            choice(["duration_seconds", "other"]): choice([*numeric_values, 2**40]),
            "snippet": choice([snippet, snippet, "text", None]),
            "statistics": {
                "viewCount": choice(COUNTERS),
                "likeCount": choice(numeric_values),
            },
            "contentDetails": {"duration": choice(DURATIONS)},
        }
        return choice([fields] * 8 + [3, None])

    def make_landed_file(file_index):
        items = [make_json_item() for _ in range(choice(range(6)))]
        articles = [maybe_null(make_article()) for _ in range(choice(range(4)))]
        envelope = {
            choice(["topic", "query"]): choice(TOPICS),
            choice(["run_timestamp_utc", "run_timestamp"]): make_timestamp_string(),
        }
        payload = {
            **envelope,
            "video_count": maybe_null(3),
            choice(["items", "videos", "data", "results"]): items,
        }
        body = json.dumps(
            choice(
                [payload] * 6
                + [items, make_json_item(), {"articles": articles}, articles]
            ),
            indent=choice([None, 1]),
        )
        directory = choice(
            [
                *(f"raw/youtube{subdir}" for subdir in ("", "/a", "/a-b", "/_retry")),
                "raw/news",
                "input",
                "x",
            ]
        )
        name = choice(
            [
                "youtube_2026-03-01_green-tea",
                "youtube news",
                "news",
                ".draft",
                "a%20b+c",
                "a:b",
                "[é]",
            ]
        )
        path = f"{directory}/{name}{'_' * file_index}{choice(['.json'] * 9 + ['.json.tmp'])}"
        return {
            "file_path": path,
            "landed_at": make_timestamp(),
            "body": choice([body] * 12 + [body[:-1], f"{body} x", ""]),
        }

    def make_response_metadata(response_id):
        ids = {
            "collector_id": choice([1, 2, -3]),
            "run_id": choice(range(4)),
            "response_id": response_id,
        }
        return {
            **ids,
            "run_at": march_timestamp(8 + ids["run_id"] // 2, choice([0, 0, 23.5])),
        }

    def with_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 5)]

    def make_run_metadata():
        return {
            "landed_at": make_timestamp(),
            "run_timestamp_utc": make_timestamp_string(),
        }

    def make_search_hits():
        return maybe_null(
            [
                maybe_null({"id": maybe_null({"video_id": make_video_id()})})
                for _ in range(choice(range(14)))
            ]
        )

    def make_fetch_metadata(detail_id):
        run_id = choice(range(4))
        delay = timedelta(
            microseconds=choice([-1, 0, 1_500_000, 3600 * 10**6, 3600 * 10**6 + 1])
        )
        return {
            "detail_id": detail_id,
            "run_id": run_id,
            "fetched_at": march_timestamp(8 + run_id // 2, 0) + delay,
        }

    def make_news_response_fields():
        status = choice(["ok", "ok", "OK", "error", None])
        return {
            "status": status,
            "search_text": choice(WORDS),
            "total_results": maybe_null(9),
        }

    minute_values = ["0", "1", "5", "5", "20", "12.5", "junk", None]
    viewer_ids = [*map(str, range(60)), " 7 ", "7.0", "-4", "x", None]
    return {
        "video_records": with_duplicates(
            [
                {
                    "record_id": n,
                    "topic": choice(TOPICS),
                    **make_run_metadata(),
                    **make_video(),
                }
                for n in range(400)
            ]
        ),
        "news_articles": [
            {"article_id": n, **make_run_metadata(), **make_article()}
            for n in range(60)
        ],
        "landed_files": [make_landed_file(n) for n in range(80)],
        "search_responses": with_duplicates(
            [
                {
                    **make_response_metadata(n),
                    "topic": choice(TOPICS) or "",
                    "hits": make_search_hits(),
                }
                for n in range(40)
            ]
        ),
        "video_details": with_duplicates(
            [{**make_fetch_metadata(n), **make_video()} for n in range(150)]
        ),
        "news_responses": with_duplicates(
            [
                {
                    **make_response_metadata(n),
                    **make_news_response_fields(),
                    "articles": maybe_null(
                        [maybe_null(make_article())] * choice(range(3))
                    ),
                }
                for n in range(14)
            ]
        ),
        "user_profiles": [
            make_profile(9 - n, str(n), choice(minute_values)) for n in range(7)
        ],
        "audience_profiles": [
            make_profile(n, choice(viewer_ids), choice([*minute_values, "-5", "9e18"]))
            for n in range(150)
        ],
        "tracked_topics": [
            {"topic_no": n, "topic": topic or ""}
            for n, topic in enumerate([*TOPICS, "never seen"])
        ],
    }
