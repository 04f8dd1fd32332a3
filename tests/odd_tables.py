"""Small edge-case input tables, skewed so that one position and one keyword account for a third of the rows.

All data is synthetic, including the deliberately malformed JSON and URLs.
"""

import json
import math
import random

from tests.support import INF, NAN, make_area, at, place, point, post

_KEYWORDS = [
    "Roma",
    "ROMA",
    "",
    " pad ",
    "a,b",
    'say "hi"',
    "é",
    "é",
    "ΟΔΟΣ",
    "İz",
    "😀",
    "ａ",
    "x",
    "y",
    "z",
]
_WEIGHTS = [1] * 12 + [0, -1, 0.1, 0.2, 0.004, 0.125, 1.005, -2.675, 25, None, NAN, INF]
_HOTSPOT_POSITION = (11.12345, 46.07)
_EDGE_CASE_POSITIONS = [
    *[
        (9, 36),
        (17, 48),
        (17, 46),
        (12, 47),
        (10, 45),
        (9.1, 36.1),
        (math.nextafter(9.1, 0), 40),
        (9.53, 36.14),
    ],
    *[
        (math.nextafter(17, 18), 40),
        (17.13, 48.19),
        (0, 45),
        (0.000004, 45),
        (12, 0),
        (-3.5, 40.5),
        (12.000005, 45),
    ],
    *[
        (179.9, -17),
        (-179.9, -17),
        (30, 89.9),
        (-150, 89.9),
        (200, 95),
        (1e300, 45),
        (NAN, 45),
        (11, INF),
        (None, 45),
    ],
]
_PLACES = [
    place("Trento", 11, 46, 11.2, 46.2),
    place("ITALIA", 6.6, 35.5, 18.5, 47.1),
    place("Lombardia", 8.5, 44.7, 11.4, 46.6),
    place("Italia", 12, 40, 13, 46),
    place(None, 9, 40, 12, 42),
    place("Isole", 179, -18, -179, -16),
    place("Nowhere", NAN, 40, 11, 41),
    {"name": "Short", "bounding_box": {"coordinates": [[[11, 46], [11]]]}},
    {"name": "Boxless"},
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    points = [_random_point(rng) for _ in range(600)] + [
        {"run_no": 1, "lng": 11, "lat": 46, "topics": None}
    ]
    points += [
        point(*position, ("far", 3), ("far", 3)) for position in _EDGE_CASE_POSITIONS
    ]
    points += [
        point(13 + n * 0.015, 42 + n % 3 * 0.004, "road", "trip")
        for n in range(40)
        for _ in range(2)
    ]
    posts = _generate_posts(rng)
    return {
        "points": points,
        "posts": posts,
        "post_deletions": [
            (rng.randrange(700), at(days=rng.randrange(30))) for _ in range(90)
        ]
        * 2,
        "feed_lines": [
            {"received_at": at(days=6, minutes=n), "payload": line}
            for n, line in enumerate(_generate_feed_lines(posts))
        ],
        "point_files": [
            {"file_name": "points.json", "file_text": text} for text in _files(points)
        ],
        "tile_store": _make_store_dump() * 2,
        "request_log": [
            (n, at(days=n % 30, hours=2), rng.choice([1, 2, None]), url)
            for n, url in enumerate(_URLS * 2)
        ]
        * 2,
        "areas": [make_area(*bounds) for bounds in _AREAS],
        "grids": [
            dict(zip(("x0", "y0", "x1", "y1", "tile_size"), grid, strict=True))
            for grid in _GRIDS
        ],
        "zones": [{"rings": rings} for rings in _ZONES],
        "keyword_labels": [
            (keyword, rng.choice(["food", "sport", None]))
            for keyword in [*_KEYWORDS, "hot", "x"]
        ],
    }


def _random_position(rng: random.Random) -> tuple:
    uniform_position = (
        round(rng.uniform(10.5, 12.2), 5),
        round(rng.uniform(45.6, 46.4), 5),
    )
    return rng.choice(
        [
            _HOTSPOT_POSITION,
            _HOTSPOT_POSITION,
            uniform_position,
            uniform_position,
            uniform_position,
            rng.choice(_EDGE_CASE_POSITIONS),
        ]
    )


def _random_keywords(rng: random.Random) -> list:
    return [
        rng.choice(["hot", *rng.sample([*_KEYWORDS, None], 2)])
        for _ in range(rng.randrange(5))
    ]


def _random_point(rng: random.Random) -> dict:
    topics = [(keyword, rng.choice(_WEIGHTS)) for keyword in _random_keywords(rng)] + [
        None
    ] * (rng.random() < 0.05)
    return point(*_random_position(rng), *topics, run_no=rng.randrange(1, 4))


def _generate_posts(rng: random.Random) -> list[dict]:
    posts = []
    for index in range(700):
        created_at = at(
            days=rng.choice([0, 1, 2, 6, 6, 6, 7, 20, 21, 27]),
            minutes=rng.randrange(24) * 10,
        )
        entities = {
            "hashtags": [{"text": text} for text in _random_keywords(rng)],
            "user_mentions": rng.choice([None, [], [None, {"name": "Ada Example"}]]),
            "symbols": rng.choice([None, [], [], [{"text": "HOT"}]]),
        }
        posts.append(
            post(
                index if rng.random() < 0.85 else rng.randrange(10),
                rng.choice(
                    [
                        _random_position(rng),
                        _random_position(rng),
                        None,
                        None if index % 9 else (11,),
                    ]
                ),
                created_at=created_at,
                received_at=created_at
                + (
                    at(
                        minutes=rng.choice([0, 0, 1, 70, 110, 4000, -5]),
                        microseconds=index,
                    )
                    - at()
                ),
                user_id=rng.randrange(12),
                lang=rng.choice(["it", "de", "*", "und", None]),
                entities=entities if rng.random() < 0.97 else None,
                place=rng.choice(_PLACES),
                place_id=rng.choice([1, 1, 2, 3, 4, 5, 6, None]),
            )
        )
    return posts + posts[:40]


def _generate_feed_lines(posts: list[dict]) -> list:
    payloads = [
        {
            "id": row["post_id"],
            "created_at": f"{row['created_at'].isoformat()}Z",
            "user": {"id": row["user_id"]},
        }
        | {name: row[name] for name in ("entities", "coordinates", "place")}
        for row in posts[:250]
    ]
    lines = _to_valid_json_lines(payloads)
    malformed_lines = [
        lines[0][:40],
        lines[1] + "x",
        lines[2] + lines[3],
        f"[{lines[4]}]",
        "<html>busy</html>",
        "42",
        "null",
    ]
    wrong_type_lines = [
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"id": 1, "lang": 5}',
        '{"id": 1, "entities": {"hashtags": [{"text": 5}]}}',
    ]
    other_lines = [
        None,
        "",
        " \t\r",
        "{}",
        '{"limit": {"track": 3}}',
        '{"id": null}',
        '{"id": 1, "created_at": "2025-03-03"}',
    ]
    return lines + malformed_lines + wrong_type_lines + other_lines


def _files(points: list[dict]) -> list:
    lines = _to_valid_json_lines(points[:150])
    json_array = f"[{','.join(lines[:70])}]"
    mixed_content = "\n".join(
        [
            lines[0],
            lines[1][:20],
            "",
            '{"lat": "45"}',
            '{"topics": [{"keyword": 5}]}',
            "{}",
            "[1]",
            json_array,
        ]
    )
    return [
        json_array,
        json_array,
        "\r\n".join(lines[70:]) + "\r\n",
        json_array[:-30],
        mixed_content,
        "[]",
        "",
        None,
    ]


def _to_valid_json_lines(records: list[dict]) -> list[str]:
    return [
        line
        for line in map(json.dumps, records)
        if "NaN" not in line and "Infinity" not in line
    ]


def _make_store_dump() -> list[tuple]:
    def serialize_tile(x0, y0, x1, y1, topics, main_topic):
        return json.dumps(
            {"coords": [[x0, y0], [x1, y1]], "topics": topics, "main": main_topic}
        )

    topics = [["a", 5], ["é", 5.0], ["a", 0.126], ["5", -1]]
    return [
        (1, 1, "10.0X45.0", serialize_tile(10, 45, 11, 46, topics, ["é", 5])),
        (1, 1, "11.0X46.0", serialize_tile(11, 46, 12, 47, topics, ["a", 0.126])),
        (1, 1, "12.0X46.0", serialize_tile(12, 46, 13, 47, topics, None)),
        (1, 1, "13X46", serialize_tile(13, 46, 14, 47, topics, ["a", 5])),
        (1, 1, "8.0X46.0", serialize_tile(8, 46, 9, 47, topics, ["a", 5])),
        (1, 1, "14.0X46.0", serialize_tile(14, 46, 15, 47, [], {"a": 5})),
        (1, 1, "15.0X46.0", serialize_tile(15, 46, 16, 47, topics, ["a", "5"])),
        (2, 1, "10.0X45.0", serialize_tile(10, 45, 11, 46, topics[:1], ["a", 5])),
        (3, 2, "16.7X47.9", serialize_tile(16.7, 47.9, 17, 48, topics, ["a", 5])),
        (3, 2, "10.0X45.0", serialize_tile(10, 45, 11, 46, [["b", 1]], ["b", 1])),
        (4, None, "10.0X45.0", serialize_tile(10, 45, 11, 46, topics, ["a", 5])),
        (5, 6, "10.0X45.0", serialize_tile(10, 45, 11, 46, topics, ["a", 5])),
        (6, 1, "10.0X45.0", serialize_tile(10, 45, 11, 46, topics, ["a", 5])[:-5]),
        (6, 1, "10.0X46.0", serialize_tile(10, 46, 11, 47, [[5, 5]], None)),
        (6, 1, "11.0X45.0", serialize_tile(11, 45, 12, 46, [["a", "5"]], None)),
        (6, 1, "11.0X46.0", serialize_tile(11, 46, 12, None, topics, None)),
        (6, 1, "12.0X45.0", serialize_tile(12, 45, 13, 46, [["a", 1, 2], None], None)),
        (6, 1, "12.0X46.0", None),
    ]


_URLS = [
    *["/?x0=10&y0=45&x1=12&y1=47"] * 8,
    "/?y1=46.5&x1=11.5&y0=46.1&x0=11.1&max0=3",
    "/?x0=1.05e1&y0=.45E2&x1=12.&y1=%2B47",
    "/?x0=%2D3%2E5&y0=+46&x1=13%20&y1=48&x0=bad",
    "/?x0=1&y0=1&x1=2&y1=2",
    "/?x0=11&y0=45&x1=11&y1=47",
    "/?x0&x0=10&y0=45&x1=12&y1=47",
    "/?X0=10&y0=45&x1=12&y1=47",
    "/?x0=10d&y0=45&x1=12&y1=47",
    "/?x0=10&y0=45&x1=1e999&y1=47",
    "/?x0=10&y0=NaN&x1=12&y1=4%",
    "/?next=/?x0=10&y0=45&x1=12&y1=47",
    "/tiles?x0=10&y0=45&x1=12&y1=47",
    "/",
    "",
    None,
]
_AREAS = [
    *[
        (10, 45, 12, 47),
        (10, 45, 12, 47),
        (11.12345, 46.07, 11.3, 46.2),
        (10.6, 45.7, 11.12345, 46.3),
        (9, 36, 17, 48),
    ],
    *[
        (11.5, 46.5, 11.5, 46.5),
        (11, 45, 11, 47),
        (11.7, 46.7, 11.2, 46.2),
        (13, 47, 10, 45),
        (17, 36, 17, 48),
    ],
    *[
        (17.1, 47, 18, 49),
        (-1e308, -1e308, 1e308, 1e308),
        (179.9, -17.1, 180, -16.9),
        (100, 89.8, 101, 90),
    ],
    *[(None, 45, 12, 47), (10, 45, NAN, 47), (-INF, 45, INF, 47), (1, 1, 2, 2)],
]
_GRIDS = [
    *[
        (9, 36, 17, 48, 1),
        (9, 36, 17, 48, 0.7),
        (-0.5, -0.25, 0.5, 0.25, 0.125),
        (10.12345, 45, 12, 46.54321, 20),
    ],
    *[
        (0, 45, 0.00003, 45.00002, 0.00001),
        (9, 36, 17, 48, 0),
        (9, 36, 17, 48, 1 / 3),
        (17, 48, 9, 36, 1),
    ],
    *[(9, 36, None, 48, 1), (9, 36, 17, 48, NAN), (9, 36, INF, 48, 1)],
]
_ZONES = [
    [[[10.05, 45.05], [12.55, 45.15], [11.45, 47.5]]],
    [
        [[10.4, 45.5], [12.3, 45.5], [12.3, 46.6], [10.4, 46.6], [10.4, 45.5]],
        [[11.01, 46.01], [11.3, 46.01], [11.1, 46.3]],
    ],
    [
        [[10.5, 45.6], [12.21, 46.4], [12.21, 45.6], [10.5, 46.4]],
        [[0, 0], [NAN, 60], [30, 60]],
        None,
    ],
    [[[-500, -500], [500, -500], [0, 900]]],
    [[[11, 46], [12, 47]], [[10, 45], [12], [11, 47]]],
    [],
    None,
]
