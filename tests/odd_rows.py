"""Small datasets for every input table, consisting mostly of edge cases. All text, valid or malformed, is synthetic."""

import csv
import datetime
import io
import random

from reelmill.schemas import CRITIC_REVIEWS
from tests.building import (
    make_critic_review,
    make_delivered_line,
    make_messages,
    make_movie,
    make_review,
    make_title,
)

_random_choice = random.Random(7).choice

MOVIE_IDS = [
    "m1",
    "m1",
    "m1",
    "m2",
    "m3",
    "m4",
    "m5",
    "M1",
    " m1",
    "",
    "unlisted",
    None,
]
USER_IDS = [
    *(f"u{i}" for i in range(9)),
    "U1",
    "",
    "é",
    "\U0001f600",
    "\uffee",
    None,
    None,
]
RATINGS = [
    "10",
    "10",
    "9",
    "9",
    "8",
    "2",
    "7.3",
    " 8 ",
    "\t9\n",
    "-1",
    "1e1",
    "",
    "N/A",
    "8/10",
    "6,5",
    "NaN",
    None,
]
DATES = [
    *(
        "7 March 2019",
        "07 march 2019",
        " 8 MARCH 2019 ",
        "28 February 2019",
        "29 February 2020",
        "1 March 2020",
    ),
    *("31 December 2021", "1 January 2022", "5 May 2023", "5 May 2015"),
    *("31 February 2019", "March 2016", "7 Mar 2019", "", None, None),
]
TEXTS = [
    *('She said "no", twice.', "back\\slash\\", " padded ", "two\r\nlines\n"),
    *("Кино, кино! 映画 \U0001f3ac", "it's 2x", "", None),
]
SCORES = [
    "4",
    " 3.5 ",
    "-1.5",
    "3/5",
    "3 / 5",
    "3/0",
    "35/4",
    "b+",
    "F",
    "4 stars",
    " ",
    "9" * 20,
    None,
]
LINKS = ["m/a", "m/a", "m/b", "m/c", "m/d", "M/A", "m/unlisted", "", None]


def _random_review() -> dict:
    text_fields = {
        "review_date": _random_choice(DATES),
        "review_summary": _random_choice(TEXTS),
        "review_text": _random_choice(TEXTS),
    }
    return make_review(
        _random_choice(MOVIE_IDS),
        _random_choice(USER_IDS),
        _random_choice(RATINGS),
        _random_choice([True, False, None]),
        **text_fields,
    )


def _random_critic_review() -> dict:
    return make_critic_review(
        _random_choice(LINKS),
        _random_choice([*(f"c{i}" for i in range(12)), "p1", " c1", "", None]),
        _random_choice(
            [
                "Fresh",
                "Fresh",
                "Fresh",
                "Rotten",
                "Rotten",
                "FRESH",
                "Rotten ",
                "",
                None,
            ]
        ),
        top_critic=_random_choice(["True", "True", "False", "true", "True ", None]),
        publisher_name=_random_choice(["p1", "p1", "p2", "p3, late", "P1", "", None]),
        review_score=_random_choice(SCORES),
        review_date=_random_choice(["2019-03-07", "2023-1-2", "2019-02-30", None]),
        review_content=_random_choice([*TEXTS, "no\xa0break"]),
    )


def _make_csv_file(file_id: int, records: list[list], line_ending: str) -> dict:
    lines = []
    for record in [CRITIC_REVIEWS.names, *records]:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return {
        "file_id": file_id,
        "delivery_date": datetime.date(2024, 1, 1),
        "file_text": line_ending.join(lines),
    }


_REVIEWS = [
    *(_random_review() for _ in range(400)),
    *[dict.fromkeys(make_review())] * 2,
    *[make_review("m2", "u1", "1", review_date="9 March 2019")] * 12,
    *(
        make_review(movie_id, f"u{i}", "9")
        for movie_id in ("m1", "m2", "m3")
        for i in range(5)
    ),
    *[make_review("steady", "u1", "7.3", is_spoiler) for is_spoiler in (True, False)]
    * 3,
]
_MOVIES = [
    *[
        make_movie(
            "m1", ["Drama", "Drama", None, " crime"], "2h 22min", "9.0", "2019-03-08"
        )
    ]
    * 2,
    make_movie("m1", ["War"], "2H 22MIN", " 8 ", "2019-3-1"),
    make_movie("m2", ["Drama"], "1h 30min", "7,4", " 2019-03-01 "),
    make_movie("m3", [], "2h", "5", "2001-05"),
    make_movie("m4", None, "45min", "6.5", "1994"),
    make_movie("m5", ["drama"], "1h31min", None, "2019-03-01"),
    make_movie("steady", ["Calm"], "1.5h 1min", "2", "2011-02-30"),
    make_movie("unreviewed", ["Comedy"], " 2h 22min", "", "2001-01-02 10:30:00"),
    make_movie("", ["Comedy", ""], "97 min", "3", "14/10/1998"),
    make_movie(None, ["Drama"], "", "4", ""),
    dict.fromkeys(make_movie()),
]
_CATALOG = [
    *[
        make_title(
            "m/a",
            "Alpha",
            genres="Drama, Crime,,Drama",
            original_release_date="2019-03-08",
            runtime="144",
        )
    ]
    * 2,
    make_title(
        "m/a",
        ' "A", again ',
        genres="War",
        directors="Ana, Bo ,",
        runtime="144.5",
        audience_rating="61%",
    ),
    make_title("m/b", None, directors="Bo", runtime=" 88.5 ", audience_rating=" 40 "),
    make_title(
        "m/c",
        "",
        genres="",
        directors=None,
        original_release_date="TBA",
        audience_rating=None,
    ),
    make_title("m/d", "Délta", genres=None, directors="Ana", runtime="97 min"),
    make_title("m/unreviewed", directors="Cy", runtime="93"),
    make_title("", "Nameless", runtime="1e30"),
    make_title(None, "Keyless"),
    dict.fromkeys(make_title()),
]
_CRITIC_REVIEWS = [
    *(_random_critic_review() for _ in range(150)),
    *[dict.fromkeys(make_critic_review())] * 2,
    *[make_critic_review(critic_name="loner", publisher_name="island")] * 2,
]
_SECONDS = [
    0,
    29.999,
    30,
    60,
    300,
    600,
    900.001,
    1800,
    1800.001,
    3599.999,
    3600,
    5400,
    4 * 3600,
    4 * 3600 + 600,
]
_BROKEN_PAYLOADS = [
    None,
    b"",
    b"junk",
    b'{"critic_name": "c1"',
    b'{"critic_name": "\xff"}',
    b"[{}]",
    b"{} {}",
    b"null",
]
_PAYLOADS = [
    *_CRITIC_REVIEWS[:90],
    *(repr(review).encode() for review in _CRITIC_REVIEWS[60:140]),
    {},
    *_BROKEN_PAYLOADS,
]
_LINE_TEXTS = [
    *(_random_review() for _ in range(60)),
    make_review(rating=7, is_spoiler="true", origin={"app": "mobile"}),
    make_review("m2", is_spoiler=0, helpful=[1, 2]),
    "{'movie_id': 'm3', 'user_id': 'it\\'s', 'Rating': '3', 'is_spoiler': true, 'review_date': '', 'review_text': ''}",
    *(
        "",
        " \t",
        "junk",
        '{"movie_id": "m1", "user_id": "u',
        '{"movie_id": "m1"} trailing',
    ),
]
_MOVIE_LINE_TEXTS = [
    *(make_movie("m1", rating=rating) for rating in ("1", "2", 3.5)),
    make_movie("new", genre="Drama", rating="N/A"),
    make_movie("m3", genre=["War", None], duration=None),
    make_movie(None),
    *("", '{"movie_id": "m2"'),
]
_RECORDS = [list(review.values()) for review in _CRITIC_REVIEWS[:40]]

EDGE_CASE_TABLES = {
    "reviews": _REVIEWS,
    "movies": _MOVIES,
    "movie_catalog": _CATALOG,
    "critic_reviews": _CRITIC_REVIEWS,
    "critic_messages": [
        *make_messages(
            [(_random_choice(_SECONDS), payload) for payload in _PAYLOADS[::2]],
            partition=0,
        ),
        *make_messages(
            [(_random_choice(_SECONDS), payload) for payload in _PAYLOADS[1::2]],
            partition=1,
            first_offset=65_500,
        ),
        *make_messages([(2 * 3600, b"junk")], partition=1, first_offset=200_000),
    ],
    "review_lines": [
        make_delivered_line(line_id, payload, day=_random_choice([1, 2, 3]))
        for line_id, payload in enumerate(_LINE_TEXTS)
    ],
    "movie_lines": [
        make_delivered_line(line_id, payload, day=2 if line_id < 2 else 1)
        for line_id, payload in enumerate(_MOVIE_LINE_TEXTS)
    ],
    "critic_files": [
        _make_csv_file(
            1,
            [*_RECORDS[:20], [], ["m/a", "short"], [*_RECORDS[0], "surplus"], [" "]],
            "\n",
        ),
        _make_csv_file(2, [*_RECORDS[20:], _RECORDS[20], [None] * 8, []], "\r\n"),
        _make_csv_file(3, [], "\n"),
    ],
}
