"""Synthetic edge-case tables with nulls, ties, duplicates, malformed messages and skew toward one account."""

import json
import random

from tests.builders import at, epoch_millis, record

WORDS = "the of Tide tide moon salt reef naïve 日本 😀 @crab_cove #Tide x_http://a.b/c".split()
TEXT_PREFIXES = ["", "", "", "RT @crab: ", "RT @Crab: ", "RT @eel_2: ", "RT @: "]
SIGNUP_TIMESTAMPS = [
    "2020-08-31T21:38:22.000+0800",
    "2020-08-31T13:38:22.000Z",
    "2021-02-30T01:00:00.000-0330",
]
SEPARATORS = [" ", " ", " ", "  ", "\n", ", ", " ", '" ', "\\"]
HASHTAGS = [
    "tide",
    "tide",
    "Tide",
    "TIDE",
    "moon",
    "reef",
    "Émail",
    "émail",
    "～",
    "😀",
    "",
    None,
    ' a,"b"\r\n',
    "\\N",
]
LANGUAGES = ["en", "en", "en", "es", "EN", "xx", "", None]
LOCATIONS = [
    "Port Salt, Reefland",
    "the Port of Salt",
    "port salt port salt",
    "Moon Bay",
    "日本",
    "",
    None,
]
SOURCES = [
    '<a href="x">Reef &amp;amp; Co</a>',
    '<a href="x">a>b</a>',
    "<a open</a>",
    "<a b>c</a>\n",
    "web",
    "",
    None,
]
COUNTS = [0, 0, 9, 10, 49, 50, 99, 100, 2999, 3000, 2**31 - 1, -5, None]
FLAGS = [True, False, False, None]
ACCOUNT_IDS = (
    ["7"] * 10
    + [str(number) for number in range(8, 26)]
    + ["910000000000000001", "", None]
)
COORDINATES = [0.0, 0.5, -0.5, -0.25, 90.0, -180.0, 181.0, float("nan"), None]


def _random_posting_time(rng: random.Random) -> int | None:
    if rng.random() < 0.08:
        return rng.choice([None, 0, -1, -1500, -90_000_000, 1_699_000_000])
    hour = rng.choice([0, 1, 2, 7, 13, 25, 26, 28, 29, 49, 50])
    return epoch_millis(hour) + rng.choice([0, -1, 1000, 1_800_000, 1_801_000])


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " ", "  lone  "])
    words = (
        rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randint(1, 9))
    )
    return rng.choice(TEXT_PREFIXES) + "".join(words)


def _random_entities(rng: random.Random, make_entity) -> list | None:
    if rng.random() < 0.1:
        return None
    return [
        None if rng.random() < 0.05 else make_entity()
        for _ in range(rng.choice([0, 1, 1, 2, 5]))
    ]


def _random_status_id(rng: random.Random) -> str | None:
    return rng.choice(
        [None, "1100000000000000000", *[str(11 * 10**17 + rng.randrange(900))] * 10]
    )


def _random_archive_row(rng: random.Random) -> dict:
    author = {
        "id": rng.choice(ACCOUNT_IDS),
        "screen_name": rng.choice(["crab"] * 6 + ["Crab", None]),
        "location": rng.choice(LOCATIONS + LOCATIONS[:1] * 9),
        "utc_offset": rng.choice([0, 19800, -64800, 64801, -(2**31), None]),
        "verified": rng.choice(FLAGS + [False] * 9),
        **{
            name: rng.choice(COUNTS)
            for name in ("followers_count", "friends_count", "statuses_count")
        },
    }
    return {
        "captured_at": at(rng.randrange(52)),
        "status_id": _random_status_id(rng),
        "created_at": _random_posting_time(rng),
        "text": _random_text(rng),
        "source": rng.choice(SOURCES),
        "lang": rng.choice(LANGUAGES),
        "retweet": rng.choice(FLAGS),
        "favorite_count": rng.choice(COUNTS),
        "retweet_count": rng.choice(COUNTS),
        "in_reply_to_status_id": rng.choice(
            ["-1", _random_status_id(rng), _random_status_id(rng)]
        ),
        "author": None if rng.random() < 0.03 else author,
        "hashtags": _random_entities(rng, lambda: {"text": rng.choice(HASHTAGS)}),
        "mentions": _random_entities(
            rng,
            lambda: {
                "id": rng.choice(ACCOUNT_IDS),
                "screen_name": rng.choice(HASHTAGS),
            },
        ),
        "geo_location": {
            "latitude": rng.choice(COORDINATES),
            "longitude": rng.choice(COORDINATES),
        },
        "place": rng.choice(
            [None, {"country_code": rng.choice(["XA", "XB", "", None])}]
        ),
    }


def _randomize_id_type(rng: random.Random, id_str: str | None) -> str | int | None:
    return int(id_str) if id_str and rng.random() < 0.3 else id_str


def _random_payload(rng: random.Random) -> dict:
    def random_count() -> object:
        return rng.choice(COUNTS + ["1.2K", 2**31])

    user = {
        "Id": _randomize_id_type(rng, rng.choice(ACCOUNT_IDS)),
        "ScreenName": rng.choice(["crab", "Crab", None]),
        "Location": rng.choice(LOCATIONS),
        "CreatedAt": rng.choice(SIGNUP_TIMESTAMPS),
        "Verified": rng.choice(FLAGS + ["true"]),
        **{
            name: random_count()
            for name in ("FollowersCount", "FriendsCount", "StatusesCount")
        },
    }
    fields = {
        "CreatedAt": rng.choice(
            [_random_posting_time(rng)] * 20 + ["-1500", "9" * 39, "soon"]
        ),
        "Id": _randomize_id_type(rng, _random_status_id(rng)),
        rng.choice(["Text"] * 20 + ["text"]): _random_text(rng),
        "Lang": rng.choice(LANGUAGES),
        "Retweet": rng.choice(FLAGS + ["no"]),
        "FavoriteCount": random_count(),
        "RetweetCount": random_count(),
        "User": rng.choice([user] * 20 + [None, "gone"]),
        "HashtagEntities": _random_entities(
            rng, lambda: {"Text": rng.choice([*HASHTAGS, "Moon", "kelp"])}
        ),
        "UserMentionEntities": _random_entities(
            rng,
            lambda: {
                "Id": _randomize_id_type(rng, rng.choice(ACCOUNT_IDS)),
                "ScreenName": rng.choice(HASHTAGS),
            },
        ),
        'odd "key"': rng.choice([1.5, [], {"a": "b"}, " "]),
    }
    return dict(rng.sample(list(fields.items()), len(fields)))


def _random_log_records(rng: random.Random, payloads: list[dict]) -> list[dict]:
    offsets = rng.sample(range(3 * len(payloads)), len(payloads))
    records = []
    for payload, offset in zip(payloads, offsets):
        encoded = json.dumps(
            {"payload": payload}, ensure_ascii=rng.random() < 0.5
        ).encode()
        truncated = encoded[: rng.randrange(len(encoded))]
        malformed_values = [
            None,
            b"",
            truncated,
            encoded + b"}",
            b"\xff" + encoded,
            b"[]",
            b"{}",
            b'{"payload":{}}',
        ]
        value = rng.choice(malformed_values) if rng.random() < 0.12 else encoded
        records.append(
            record(
                value,
                rng.randrange(52),
                msg_offset=offset,
                msg_partition=rng.choice([0, 0, 1, 5]),
            )
        )
    return records


def make_edge_case_tables(seed: int, n_rows: int = 500) -> dict[str, list]:
    """Generate edge-case rows for each table, as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)
    deletion_notices = [
        {
            "StatusId": _randomize_id_type(rng, _random_status_id(rng)),
            "UserId": _randomize_id_type(rng, rng.choice(ACCOUNT_IDS)),
        }
        for _ in range(n_rows // 3)
    ]
    sentiments = ["negative", "neutral", "positive", None]
    return {
        "archive": [_random_archive_row(rng) for _ in range(n_rows)],
        "topic": _random_log_records(
            rng, [_random_payload(rng) for _ in range(n_rows)]
        ),
        "deletions": _random_log_records(rng, deletion_notices),
        "ratings": [
            (_random_status_id(rng) or "0", rng.choice("ab"), rng.choice(sentiments))
            for _ in range(n_rows)
        ],
    }
