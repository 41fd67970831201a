"""Sessions and station alarms from streams that are cut in different ways and restarted."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from skyreel.operators import films, sessions
from skyreel.streaming import jobs

RATING_SCHEMA = "user_id long, movie_id long, rating string, rated_at long"
ARRIVAL_SCHEMA = "station string, received_at timestamp"
START = dt.datetime(2024, 1, 1)


def drained(spark, job, batches, schema, tmp_path, run_after=(1,)):
    """The job's result after all batches arrived; it is stopped and restarted after the given ones."""
    live = str(tmp_path / "live")
    for number, rows in enumerate(batches):
        path = f"{live}/part={number}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1e9 + number, 1e9 + number))
        if number in run_after or number == len(batches) - 1:
            stream = jobs.file_stream(spark, live, spark.createDataFrame([], schema + ", part int").schema, 1).drop("part")
            result = job(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    return result


def made_up_ratings():
    dice = random.Random(2)
    rows = [(dice.choice([1, 1, 1, 2, 3]), dice.randrange(9), dice.choice(["4", None, "five"]), dice.randrange(4_000_000)) for _ in range(150)]
    # Pauses of exactly a day and of one second more, and a repeated row.
    return rows + [(7, 1, "4", 0), (7, 1, "4", 86_400), (7, 2, "4", 172_801), (7, 2, "4", 172_801)]


def plain_sessions(rows):
    found = []
    by_user = defaultdict(list)
    for user, film, _, at in rows:
        by_user[user].append((at, film))
    for user, events in by_user.items():
        last = None
        for at, film in sorted(events):
            if last is None or at - last > 86_400:
                found.append([user, at, at, 0, set()])
            last = found[-1][2] = at
            found[-1][3] += 1
            found[-1][4].add(film)
    return sorted((user, start, end, n, len(films)) for user, start, end, n, films in found)


@pytest.mark.parametrize("parts", [1, 4])
def test_sessions_dont_depend_on_batches_or_their_order(spark, tmp_path, parts):
    rows = made_up_ratings()
    want = plain_sessions(rows)
    assert sorted(map(tuple, sessions.rating_sessions(spark.createDataFrame(rows, RATING_SCHEMA)).collect())) == want
    random.Random(parts).shuffle(rows)
    got = drained(spark, jobs.rating_sessions, [rows[i::parts] for i in range(parts)], RATING_SCHEMA, tmp_path)
    assert sorted(map(tuple, got.collect())) == want


def arrivals(*days):
    return [(station, START + dt.timedelta(days=day)) for station, day in days]


ROWS = arrivals(("a", 0), ("b", 0), ("a", 1), ("c", 2), ("a", 7), ("b", 7), ("b", 7), ("a", 8.5), ("d", 12), ("b", 14.5), ("b", 20), ("d", 21))


@pytest.mark.parametrize("cuts", [[12], [5, 12], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12], [6, 11, 12]])
def test_each_silence_raises_one_alarm(spark, tmp_path, cuts):
    batches = [ROWS[a:b] for a, b in zip([0, *cuts], cuts)]
    got = drained(spark, jobs.silent_station_alarms, batches, ARRIVAL_SCHEMA, tmp_path, run_after=(0, 3))
    week = dt.timedelta(days=7)
    # a and c stay silent, b and d return; b's first pause lasts exactly a week.
    want = [(s, at, at + week) for s, at in arrivals(("a", 8.5), ("b", 7), ("c", 2), ("d", 12))]
    assert sorted(map(tuple, got.collect())) == want


def test_alarm_is_raised_before_the_station_returns(spark, tmp_path):
    batches = [arrivals(("a", 0), ("b", 1)), arrivals(("b", 7.5))]
    got = drained(spark, jobs.silent_station_alarms, batches, ARRIVAL_SCHEMA, tmp_path)
    assert [r["station"] for r in got.collect()] == ["a"]


def test_means_before_a_rating_ignore_the_present_and_the_future(spark):
    rows = made_up_ratings()
    got = films.film_mean_before_rating(spark.createDataFrame(rows, RATING_SCHEMA)).collect()
    want = []
    for user, film, rating, at in rows:
        earlier = [float(r) for _, f, r, t in rows if f == film and t < at and r == "4"]
        want.append((user, film, rating, at, len(earlier), sum(earlier) / len(earlier) if earlier else None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
