"""Small edge-case input tables with ties, boundary values, nulls and duplicates.

All people, reviews and resumes are synthetic, and the invalid payloads are intentionally
malformed.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from martwright.sources.schemas import FEATURE_ATTRIBUTES

LAST_SUNDAY = date(2025, 11, 2)

INVALID_PAYLOADS = {
    None: "empty",
    "": "empty",
    " \n": "empty",
    "<html>busy</html>": "not_json",
    '{"id":"a"},"x":1': "not_json",
    '{"id":"a"},"_complete":true} junk': "not_json",
    '{"id":"a"}] junk': "not_json",
    '{"id": "r1", "title": "Cook"': "not_json",
    '{"id": "r1", "title": "Co': "not_json",
    '{"id": "r1", "experience": [{"position": "Cook"}': "not_json",
    '{"id": "r1", "experience": [{"position": "Cook"}]': "not_json",
    '{"id": "r1", "title": "Cook"} and more': "not_json",
    '{"id": "r1", "title": "Cook"}}': "not_json",
    '{"id": "r1"}{"id": "r2"}': "not_json",
    "{'id': 'r1', 'title': 'Cook'}": "not_json",
    '{"id": "r1", "title": "line\nbreak"}': "not_json",
    "null": "no_id",
    '"r1"': "no_id",
    '[{"id": "r1", "title": "Cook"}]': "no_id",
    '{"errors": [{"type": "gone"}]}': "no_id",
    '{"id": null, "title": "Cook"}': "no_id",
    '{"id": 1, "title": "Cook"}': "no_id",
    '{"ID": "r1", "title": "Cook"}': "no_id",
    '{"id": "r1", "title": "Cook", "experience": "hidden"}': "bad_experience",
    '{"id": "r1", "title": "Cook", "experience": ""}': "bad_experience",
    '{"experience": {"position": "Cook"}, "id": "r1"}': "bad_experience",
    '{"experience": ["Cook", {}], "id": "r1"}': "bad_experience",
    '{"id": "r1", "title": "Cook", "experience": [{}, null]}': "bad_experience",
}

_EDGE_CASE_TEXTS = (
    None,
    "",
    " \t ",
    "123 + é",
    "Повар",
    "ЁЖ",
    "Cook",
    "abcd я",
    "abc я",
    "ab яя",
    "Заңгер",
    "工程师",
    "Senior\nanalyst 😀",
    "Аналитик данных SQL",
)

_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025",
    "2025-02-30",
    "2025-7-1",
    "0000-00-00 00:00:00",
    "2025-07-01 24:00:00",
    "2025-07-01 23:59:60",
    "2025-07-01T10:00:00",
    "2025-07-01 10:00",
    "2025-07-01 10:00:00.5",
    " 2025-07-01",
    "2025-07-01\n",
)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, shuffled so that many arrive late when streamed."""
    rng = random.Random(seed)
    tables = {
        "interactions": _generate_interactions(rng),
        "meetings": _generate_meetings(rng),
        "weekly_calls": _generate_weekly_calls(rng),
        **{group: _generate_features(rng, group) for group in FEATURE_ATTRIBUTES},
        "course_reviews": _generate_reviews(rng),
        "course_catalog": _generate_catalog(),
        "search_hits": _generate_search_hits(rng),
        "resume_downloads": _generate_downloads(rng),
        "resumes": _resumes(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_null(rng: random.Random, value, null_rate: float = 0.05):
    return None if rng.random() < null_rate else value


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 20


def _random_report_date(rng: random.Random) -> date:
    weeks_ago = rng.choice([*range(-2, 14), 20, 26, 27])
    return LAST_SUNDAY - timedelta(weeks=weeks_ago, days=rng.choice([0] * 8 + [1, 6]))


def _generate_interactions(rng: random.Random) -> list[tuple]:
    interaction_types = [
        "call",
        "call",
        "meeting",
        "like",
        "department",
        "CALL",
        "call ",
        "",
        None,
    ]
    rows = []
    for interaction_id in range(900):
        team_offset = rng.randrange(5) * 10 - 10
        user = team_offset + rng.randrange(8)
        colleague = team_offset + rng.randrange(8)
        if rng.random() < 0.2:
            user, colleague = rng.sample([99, colleague], 2)
        day = LAST_SUNDAY - timedelta(
            days=rng.choice([-9, -1, 0, 27, 28, *range(0, 120, 3)])
        )
        event_time = datetime.combine(
            day, rng.choice([time.min, time(2, 30), time.max])
        )
        interaction_type = rng.choice(interaction_types)
        loaded_at = datetime(2025, 10, 27) + timedelta(
            hours=rng.choice([-900, -1, 0, 30])
        )
        user_ids = _maybe_null(rng, user), _maybe_null(rng, colleague)
        duration = rng.choice([None, -5, 0, 60, 2**31 - 1])
        rows.append(
            (
                interaction_id,
                *user_ids,
                interaction_type,
                _maybe_null(rng, event_time),
                duration,
                loaded_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_meetings(rng: random.Random) -> list[tuple]:
    load_dates = [date(2025, 10, 27)] * 4 + [date(2025, 11, 3)]
    rows = [
        (
            _maybe_null(rng, rng.randrange(8)),
            _maybe_null(rng, rng.randrange(8)),
            _maybe_null(rng, _random_report_date(rng)),
            rng.choice([None, None, -3, 0, 1, 2, 2**31 - 1]),
            rng.choice(load_dates),
        )
        for _ in range(260)
    ]
    calendar_start_rows = [
        (20, 1, date(2021, 8, 29), 5, load_dates[0]),
        (20, 1, date(2021, 9, 12), 1, load_dates[0]),
        (21, 1, date(2021, 8, 1), 5, load_dates[0]),
    ]
    incomplete_week_rows = [(22, 1, date(2025, 11, 3), 1, load_dates[-1])]
    return _add_duplicates(rng, rows) + calendar_start_rows + incomplete_week_rows


def _generate_weekly_calls(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_null(rng, rng.randrange(5, 11)),
            _maybe_null(rng, rng.randrange(5)),
            _maybe_null(rng, _random_report_date(rng)),
            _maybe_null(
                rng, datetime.combine(_random_report_date(rng), time(23, 30)), 0.5
            ),
        )
        for _ in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_features(rng: random.Random, group: str) -> list[tuple]:
    def random_value(dtype: str):
        return rng.choice(
            [None, 0.0, 0.25, float("nan")] if dtype == "double" else [None, 0, 1]
        )

    rows = []
    for weeks_ago in (-1, 0, 3, 4, 11, 43, 44):
        week = datetime.combine(LAST_SUNDAY - timedelta(weeks=weeks_ago), time.min)
        week_num = (218 - weeks_ago,) if group == "features_p12" else ()
        for pair in rng.sample(
            [(user, colleague) for user in range(5) for colleague in range(4)], 12
        ):
            values = [random_value(field.type) for field in FEATURE_ATTRIBUTES[group]]
            rows.append((*pair, week, *week_num, *values))
    return rows


def _generate_reviews(rng: random.Random) -> list[tuple]:
    recent_dates = ["2025-06-06", "2025-06-06 00:00:00"]
    recent_dates += ["2025-09-30 23:59:59", "2025-10-01", "2025-11-03"]
    old_dates = [
        "2025-06-05 23:59:59",
        "2025-05-04",
        "2025-03-09 02:30:00",
        "2019-12-31",
        *_INVALID_TIMESTAMPS,
    ]
    long_comments = ["я" * 50, "😀" * 50, " " * 50]
    long_comments += ["Полезный курс, много практики. Тренер объясняет понятно!"]
    short_comments = ["я" * 49, "😀" * 49, "е́" * 4, "хорошо\n"]
    # Review counts per course: (recent long, old long, recent short, old short).
    review_counts = {
        1: (12, 30, 0, 0),
        2: (10, 5, 2, 3),
        3: (9, 5, 2, 3),
        4: (9, 0, 40, 0),
        5: (0, 10, 0, 0),
        6: (510, 0, 20, 5),
        7: (3, 600, 0, 7),
        8: (2, 2, 2, 2),
        404: (15, 0, 1, 0),
        None: (11, 1, 1, 1),
    }
    categories = (
        (recent_dates, long_comments),
        (old_dates, long_comments),
        (recent_dates, short_comments),
        (old_dates, short_comments),
    )
    reviews = [
        (course_id, rng.choice(dates), rng.choice(comments))
        for course_id, counts in review_counts.items()
        for (dates, comments), count in zip(categories, counts, strict=True)
        for _ in range(count)
    ]
    reviews += [
        (course_id, recent_dates[0], invalid_comment)
        for course_id in (1, 405)
        for invalid_comment in (None, "", "я" * 6)
    ]
    rng.shuffle(reviews)
    tags = [None, "", ";", "Темп; темп ;;ЗВУК", "\tтемп", "звук;😀;￮"]
    return [
        (
            *(review_id, created_at, course_id, "очно", review_id % 3, "Сессия"),
            *(
                rng.choice(old_dates),
                rng.choice(recent_dates),
                "Тестов Тест",
                _maybe_null(rng, review_id % 5, 0.3),
            ),
            *(comment, rng.choice([None, 0, 1, 5, 6]), rng.choice([None, -1, 3, 4])),
            *(rng.choice(tags), rng.choice(tags), "7, да", review_id % 4, None),
        )
        for review_id, (course_id, created_at, comment) in enumerate(reviews)
    ]


def _generate_catalog() -> list[tuple]:
    ratings = [
        4.0000005,
        None,
        float("nan"),
        3.0,
        1e30,
        4.9999996,
        float("inf"),
        2.5,
        1.0,
    ]
    return [
        (
            course_id,
            "Курс",
            "Открыт",
            f"Курс {course_id}",
            None,
            "",
            "О курсе",
            "Темп (2)",
            None,
            rating,
        )
        for course_id, rating in enumerate(ratings, start=1)
    ]


def _generate_search_hits(rng: random.Random) -> list[tuple]:
    raw_ids = ["7", "007", "12", "9" * 18] * 5 + [
        None,
        "",
        " 7",
        "7\n",
        "-7",
        "٧",
        "9" * 19,
    ]
    rows = [
        (
            _maybe_null(rng, f"{rng.choice('rrrR')}{rng.randrange(50)}"),
            rng.choice(raw_ids),
            rng.choice([None, "https://jobs.example/a", "https://jobs.example/B"]),
            None,
            rng.choice([1003, 1004, 10012, 1008, None]),
            rng.choice([None, "active"]),
            rng.choice(raw_ids),
        )
        for _ in range(400)
    ]
    duplicates_after_cast = [
        ("r1", owner_id, None, None, 1008, None, "1") for owner_id in ("7", "07")
    ]
    return _add_duplicates(rng, rows) + duplicates_after_cast


def _resume(rng: random.Random, resume_id: str) -> dict:
    def make_job() -> dict:
        entry = {
            "start": rng.choice(
                ["2020-01-31", "2020-02-30", "2020-1-1", "2020-01-01 10:00:00", ""]
            ),
            "end": rng.choice([None, "2019-01-01"]),
            "company": "Example Limited",
            "industries": rng.choice([None, [], [None], ["a", None, ""]]),
            "employer": rng.choice([None, {}, {"id": "5", "name": "Пример"}]),
            "position": rng.choice(_EDGE_CASE_TEXTS),
            "description": rng.choice(_EDGE_CASE_TEXTS),
        }
        return {name: value for name, value in entry.items() if rng.random() < 0.8}

    jobs = rng.choice([None, [], [make_job()], [make_job(), make_job()]])
    return {
        "id": resume_id,
        "last_name": _maybe_null(rng, "Тестов", 0.5),
        "title": rng.choice(_EDGE_CASE_TEXTS),
        "experience": jobs,
    }


def _generate_downloads(rng: random.Random) -> list[tuple]:
    payloads = [
        json.dumps(
            _resume(rng, f"r{rng.randrange(40)}") | {"unknown": [1, {"id": 2}]},
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        for _ in range(90)
    ]
    payloads += [' {"id": ""} \n', '{"id": "r45"}', *INVALID_PAYLOADS]
    rng.shuffle(payloads)
    timestamps = [datetime(2025, 11, 2, 1, 30), datetime(2025, 11, 2, 2)]
    timestamps += [datetime(2025, 3, 9, 2, 59, 59)]
    return [
        (download_id, rng.choice(timestamps), payload)
        for download_id, payload in enumerate(payloads)
    ]


def _resumes(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(20, 70):
        timestamps = [
            datetime(2025, 1, 1),
            datetime(2025, 5, 1),
            datetime(2025, 11, 2, 2),
        ]
        for saved_at in rng.sample(timestamps, rng.choice([1, 2])):
            resume = _resume(rng, f"r{i}")
            jobs = resume["experience"] and resume["experience"] + [None] * (i % 2)
            language = rng.choice([None, "ru", "en", "EN"])
            names = resume["last_name"], None, None
            rows.append(
                (resume["id"], *names, resume["title"], jobs, saved_at, language)
            )
    return _add_duplicates(rng, rows)
