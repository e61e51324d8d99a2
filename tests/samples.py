"""Small synthetic test tables covering edge cases that can occur in real data."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")
SECONDS_PER_YEAR = 31_557_600
FEED_START = datetime(2025, 3, 1, tzinfo=UTC)
HUGE_ID = 2**62


def random_ratings(n, users=40, movies=25, seed=0):
    """Generate ratings with user and movie biases, long-tailed IDs for both, and duplicate pairs."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user_id = int(users * rng.random() ** 2)
        movie_id = int(movies * rng.random() ** 2)
        rating = round(2 * rng.gauss(2.5 + movie_id % 4 / 3 + user_id % 3 / 3, 0.8)) / 2
        rows.append(
            (
                user_id,
                movie_id,
                min(5.0, max(0.5, rating)),
                rng.randrange(45 * SECONDS_PER_YEAR, 49 * SECONDS_PER_YEAR),
            )
        )
    return rows


def make_edge_case_ratings():
    rows = random_ratings(1500, users=150, movies=90)
    rows += [(35, 0, 4.0, 46 * SECONDS_PER_YEAR)] * 400
    rows += [
        (36, movie_id, 1 + movie_id % 9 / 2, 47 * SECONDS_PER_YEAR + movie_id)
        for movie_id in range(3, 140)
    ]
    rows += [(1000 + k, 1000 + k % 40, 3.0 + k % 3, None) for k in range(60)]
    rows += [(500, k % 30, 2.0 + k % 5 / 2, 46 * SECONDS_PER_YEAR) for k in range(95)]
    rows += [
        (None, 1, 3.0, 5),
        (None, 1, 4.0, 5),
        (1, None, 3.0, 5),
        (None, None, None, None),
        (1, 1, None, 5),
        (1, 1, NAN, 5),
        (1, 1, NAN, 5),
        (1, 1, INF, 5),
        (1, 1, -INF, 5),
        (2, 1, -1.0, -1),
        (2, 2, 10.0, 0),
        (2, 3, 3.25, 253_402_300_799),
        (2, 4, 0.0, 253_402_300_800),
        (HUGE_ID, -7, 5.0, HUGE_ID),
        (-7, HUGE_ID, 0.5, -HUGE_ID),
        (34, 1, 2.0, None),
        (34, 1, 1.0, 50 * SECONDS_PER_YEAR),
        (34, 1, 1.5, 50 * SECONDS_PER_YEAR),
    ]
    return rows


def make_edge_case_movies():
    genres = [
        "Caper",
        "Caper|Noir",
        "Noir|Caper",
        "caper",
        " Caper |Caper|",
        "",
        None,
        "Vérité",
    ]
    titles = [
        "Twin (2001)",
        "twin (2001)",
        'A "b". `c`: d\\e\t',
        None,
        "",
        " Pad ",
        "映画 (1999)",
    ]
    rows = [
        (movie_id, titles[movie_id % 7], genres[movie_id % 8])
        for movie_id in range(100)
        if movie_id != 2
    ]
    return [*rows, (9999, "Never Rated (2020)", "Period")]


def make_edge_case_feed():
    rng = random.Random(1)
    ratings = random_ratings(260, users=180, movies=150, seed=2)
    ratings += [(500, k, 4.5, 55 * SECONDS_PER_YEAR) for k in range(12)]
    ratings += [
        (7000, 0, 1 + k % 4.0, 55 * SECONDS_PER_YEAR + k % 3) for k in range(130)
    ]
    ratings += [
        (35, 0, 4.0, 46 * SECONDS_PER_YEAR),
        (1000, 1000, 1.0, None),
        (34, 1, 5.0, 49 * SECONDS_PER_YEAR),
    ]
    ratings += [(None, 1, 3.0, 5), (1, None, 3.0, 5), (1, 1, NAN, 5), (1, 1, None, 5)]
    ratings += [(1, 1, 10.0, -5), (1, 2, 2.0, HUGE_ID)]
    events = [
        (HUGE_ID + k, *row, FEED_START + timedelta(hours=rng.randrange(24 * 20)))
        for k, row in enumerate(ratings)
    ]
    events += events[:15] + [events[20]] * 150
    rng.shuffle(events)
    return events


def make_edge_case_requests():
    """Build requests just inside and outside the week before an event, plus null and unknown IDs."""
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    lead_times = [
        week,
        week + microsecond,
        timedelta(),
        -microsecond,
        timedelta(days=2),
    ]
    requests = [
        (user_id, movie_id, logged_at - lead_times[k % 5])
        for k, (_, user_id, movie_id, _, _, logged_at) in enumerate(
            make_edge_case_feed()[:120]
        )
    ]
    requests += [(None, 1, FEED_START)] * 60 + [
        (1, None, FEED_START),
        (8888, 8888, FEED_START),
    ]
    return [(k, *request) for k, request in enumerate(requests)]


def make_edge_case_export():
    """Build a text export of most edge-case ratings, with duplicates and rows not in the table."""
    rows = (
        make_edge_case_ratings()[200:1700]
        + make_edge_case_ratings()[1850:]
        + random_ratings(300, seed=5)
    )
    lines = [
        "::".join("" if value is None else str(value) for value in row) for row in rows
    ]
    lines += [" 35 ::00::4::1451649600", "7::7::2.5::", "", "1,2,3,4"]
    return [(k, f"part-{k % 3}.dat", line) for k, line in enumerate(lines)]


def make_edge_case_tables():
    return {
        "ratings": make_edge_case_ratings(),
        "movies": make_edge_case_movies(),
        "rating_lines": make_edge_case_export(),
        "rating_feed": make_edge_case_feed(),
        "score_requests": make_edge_case_requests(),
    }
