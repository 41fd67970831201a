"""Ranges of film means against drawings of whole users, on made-up ratings."""

import numpy as np

from skyreel.operators import confidence
from skyreel.operators.confidence import film_mean_confidence

COLUMNS = "user_id long, movie_id long, rating string"


def made_up_ratings(random, users=300):
    rows = []
    for movie, share in enumerate((0.2, 0.6, 1.0)):
        for user in range(users):
            if random.random() < share:
                # Some users rate a film many times, always much alike.
                taste = random.normal(3, 1)
                times = 1 + 8 * (user % 11 == 0)
                rows += [(user, movie, f"{taste + random.normal(0, 0.1):.1f}") for _ in range(times)]
    return rows


def test_ranges_match_drawings_of_whole_users(spark, monkeypatch):
    random = np.random.default_rng(8)
    rows = made_up_ratings(random)
    extra = [(1, 7, "4.0")] * 50 + [(1, 8, "4.0")] * 49 + [(2, 0, None), (2, 0, "NaN"), (2, 0, "")]
    ratings = spark.createDataFrame(rows + extra, COLUMNS)
    found = {r.movie_id: r for r in film_mean_confidence(ratings).collect()}
    assert set(found) == {0, 1, 2, 7}
    np.testing.assert_allclose([found[7].avg_rating, found[7].low, found[7].high], 4.0)
    drawn = random.multinomial(300, [1 / 300] * 300, size=20_000)
    for movie in range(3):
        sums = np.zeros((300, 2))
        for user, film, rating in rows:
            if film == movie:
                sums[user] += float(rating), 1
        total, count = (drawn @ sums).T
        low, high = np.quantile(total / count, [0.025, 0.975])
        assert found[movie].ratings == sums[:, 1].sum()
        assert abs(found[movie].avg_rating - sums[:, 0].sum() / sums[:, 1].sum()) < 1e-9
        assert max(abs(found[movie].low - low), abs(found[movie].high - high)) <= 0.2 * (high - low)

    # Another row order and smaller groups change nothing.
    monkeypatch.setattr(confidence, "USERS_PER_GROUP", 50)
    monkeypatch.setattr(confidence, "USERS_AT_ONCE", 7)
    again = {r.movie_id: r for r in film_mean_confidence(ratings.orderBy("rating").repartition(3)).collect()}
    for movie, r in found.items():
        np.testing.assert_allclose(tuple(again[movie]), tuple(r))


def test_ranges_cover_the_true_mean_at_the_stated_rate(spark):
    random = np.random.default_rng(9)
    rows = [(int(u), m, f"{random.normal(3, 1):.3f}") for m in range(300) for u in random.choice(2000, 80, replace=False)]
    found = film_mean_confidence(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == 300
    assert 0.90 <= np.mean([r.low <= 3 <= r.high for r in found]) <= 0.98


def test_no_ratings_give_no_ranges(spark):
    assert film_mean_confidence(spark.createDataFrame([], COLUMNS)).count() == 0
