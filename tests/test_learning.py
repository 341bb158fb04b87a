"""Test the models against NumPy reference implementations or held-out listening data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.learning import paid_level, queries, recommendations, segments
from starforge.learning.forecast import forecast_port_arrivals
from starforge.learning.regression import fit_least_squares
from starforge.session import create_local_dataframe
from starforge.sources.tables import read_tables
from starforge.statements import inline_dependencies, load_statement
from tests.comparing import assert_matches_sql, assert_same_rows, run_reference_sql


@pytest.mark.parametrize("size", [1, 2, 6])
def test_regression_handles_collinear_and_constant_features(spark, size):
    rows = [
        (n * 1e6, n * 3e6, 0.1 * 3 if n % 2 else 0.3, 2.0 * n + 1) for n in range(size)
    ]
    df = create_local_dataframe(
        spark, rows, "x double, triple double, constant double, y double"
    )
    model = fit_least_squares(df, "y", ["x", "triple", "constant"])
    assert [row[0] for row in df.select(model.predict()).collect()] == pytest.approx(
        [row[3] for row in rows]
    )
    assert model.coefficients["constant"] == 0
    assert model.explained_variance == (None if size == 1 else pytest.approx(1))


def test_forecast_matches_least_squares_on_zero_filled_history(spark, folder):
    _, counts = run_reference_sql(load_statement("daily_port_arrivals"), folder)
    start_date = min(day for _, day, _ in counts)
    num_days = max((day - start_date).days for _, day, _ in counts) + 1
    design_matrix = np.array(
        [[day, *np.eye(7)[day % 7]] for day in range(num_days + 28)]
    )
    histories = defaultdict(lambda: np.zeros(num_days))
    for port, day, arrivals in counts:
        histories[port][(day - start_date).days] = arrivals
    expected = {
        (port, start_date + timedelta(num_days + offset)): max(value, 0)
        for port, history in histories.items()
        for offset, value in enumerate(
            design_matrix[num_days:]
            @ np.linalg.lstsq(design_matrix[:num_days], history)[0]
        )
    }
    forecast = {
        row[:2]: row.predicted
        for row in queries.port_arrivals_forecast(spark, folder).collect()
    }
    assert forecast == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(("last_day", "rows"), [(13.0, 0), (14.0, 28)])
def test_forecast_requires_two_weeks_of_history(spark, last_day, rows):
    arrivals_df = create_local_dataframe(
        spark,
        [("A", 1.0), ("A", last_day), (None, 99.0)],
        "i94port string, arrdate double",
    )
    assert forecast_port_arrivals(arrivals_df).count() == rows


def test_paid_model_matches_newtons_method_and_can_be_loaded(spark, folder, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    _, users = run_reference_sql(load_statement("listening_habits"), folder)
    features = np.array([[1, *user[2:]] for user in users])
    labels = np.array([user[1] for user in users], float)
    weights = np.zeros(4)
    penalty = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features / len(users)
            + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(users) + penalty @ weights,
        )

    scored_df = queries.paid_level_model(spark, folder, str(tmp_path / "model"))
    expected = {user[:2]: value for user, value in zip(users, probabilities)}
    assert {row[:2]: row.probability for row in scored_df.collect()} == pytest.approx(
        expected, rel=1e-3
    )
    features_df = paid_level.listening_habits(
        *read_tables(spark, folder, "activity_log")
    )
    assert_same_rows(
        paid_level.score_users(
            LogisticRegressionModel.load(str(tmp_path / "model")), features_df
        ),
        scored_df,
    )


@pytest.mark.parametrize("is_paid", [True, False])
def test_paid_model_overwrites_saved_model_and_handles_single_class_labels(
    spark, tmp_path, is_paid
):
    schema = "user_id long, is_paid boolean, log_plays double, log_sessions double, log_days double"
    features_df = create_local_dataframe(
        spark, [(1, is_paid, 0.0, 0.0, 0.0), (2, is_paid, 2.0, 1.0, 0.0)], schema
    )
    paid_level.train_paid_model(
        features_df.withColumn("is_paid", ~F.col("is_paid")), str(tmp_path / "model")
    )
    paid_level.train_paid_model(features_df, str(tmp_path / "model"))
    scored_df = paid_level.score_users(
        LogisticRegressionModel.load(str(tmp_path / "model")), features_df
    )
    assert [row.probability for row in scored_df.collect()] == [float(is_paid)] * 2


def test_users_are_assigned_to_nearest_segment_centroid(spark, folder, configure):
    assigned_df = queries.listener_segments(spark, folder)
    assert_matches_sql(
        assigned_df.drop("segment"), load_statement("day_part_shares"), folder
    )
    users_pdf = assigned_df.toPandas()
    centroids = users_pdf.groupby("segment")[segments.DAY_PARTS].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        users_pdf[segments.DAY_PARTS].values[:, None] - centroids.values, axis=2
    )
    assert np.mean(distances.argmin(axis=1) == users_pdf.segment) >= 0.98
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(queries.listener_segments(spark, folder), assigned_df)


@pytest.mark.parametrize("different", [1, 3, 4, 5, 6])
def test_every_segment_is_used_given_enough_distinct_feature_vectors(spark, different):
    night_shares = [0.0] * 500 + [1.0, 1e-4, 2e-4, 3e-4, 4e-4][: different - 1]
    rows = [
        (user, night, 1 - night, 0.0, 0.0) for user, night in enumerate(night_shares)
    ]
    shares_df = create_local_dataframe(
        spark,
        rows,
        "user_id long, night double, morning double, afternoon double, evening double",
    )
    assignments = (
        segments.assign_segments(shares_df)
        .select("night", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == different
    assert {row.segment for row in assignments} == set(range(min(different, 4)))


def test_recommends_unplayed_catalog_songs_to_every_listener(spark, folder):
    played_sql = """-- uses: plays
    SELECT user_id, list(song_id) FROM plays LEFT JOIN song_catalog ON title = song AND artist_name = artist
    WHERE user_id IS NOT NULL GROUP BY user_id"""
    played_by_user = dict(run_reference_sql(inline_dependencies(played_sql), folder)[1])
    candidate_ids = {
        row.song_id
        for row in recommendations.get_song_names(
            *read_tables(spark, folder, "song_catalog")
        ).collect()
    }
    recs_by_user = defaultdict(list)
    for row in (
        queries.song_recommendations(spark, folder).orderBy("position").collect()
    ):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= played_by_user.keys()
    for user, played_ids in played_by_user.items():
        unplayed_ids = candidate_ids - set(played_ids)
        recommended_ids = {row.song_id for row in recs_by_user[user]}
        assert recommended_ids <= unplayed_ids and len(recommended_ids) == min(
            10, len(unplayed_ids)
        )
        assert [row.position for row in recs_by_user[user]] == list(
            range(1, len(recommended_ids) + 1)
        )
        assert recs_by_user[user] == sorted(
            recs_by_user[user], key=lambda row: -row.score
        )


def test_recommendations_outperform_popularity_baseline_on_held_out_songs(spark):
    rng = random.Random(4)
    genres = [range(start, start + 40) for start in range(0, 200, 40)]
    plays, held_out = [
        (900, 999),
        (None, 0),
        *[(901, title) for title in range(195)],
    ], {}
    for user in range(400):
        held_out[user], *liked = rng.sample(genres[user % 5], 21)
        plays += [
            (user, title)
            for title in liked + rng.sample(range(200), 2)
            if title != held_out[user]
        ]
    events = [(user, "NextSong", str(title), str(title // 2)) for user, title in plays]
    catalog = [(str(title), str(title), str(title // 2)) for title in range(200)]
    recs = recommendations.recommend_songs(
        create_local_dataframe(
            spark, events, "user_id long, page string, song string, artist string"
        ),
        create_local_dataframe(
            spark, catalog, "song_id string, title string, artist_name string"
        ),
    ).collect()

    played = set(plays)
    popular_titles = [
        title for title, _ in Counter(title for _, title in plays).most_common()
    ]
    baseline_hits = sum(
        target in [t for t in popular_titles if (user, t) not in played][:10]
        for user, target in held_out.items()
    )
    hits = sum(held_out.get(row.user_id) == int(row.song_id) for row in recs)
    assert hits > 0.3 * len(held_out) > 3 * baseline_hits
    rec_counts = Counter(row.user_id for row in recs)
    assert (rec_counts[900], rec_counts[901]) == (10, 5)


def test_recommends_title_that_appears_only_in_later_release(spark):
    catalog = [
        *((song_id, "Tide", "Ana") for song_id in "123"),
        ("2", "Tide II", "Ana"),
        ("4", "Fog", "Bo"),
    ]
    events = [(1, "NextSong", "Fog", "Bo"), (2, "NextSong", "Tide", "Ana")]
    recs_df = recommendations.recommend_songs(
        create_local_dataframe(
            spark, events, "user_id long, page string, song string, artist string"
        ),
        create_local_dataframe(
            spark, catalog, "song_id string, title string, artist_name string"
        ),
    )
    expected = [(1, "1", "Tide"), (1, "2", "Tide II"), (2, "4", "Fog")]
    assert_same_rows(recs_df.select("user_id", "song_id", "title"), expected)


def test_candidate_pruning_reduces_shuffled_rows_without_changing_recommendations(
    spark, monkeypatch
):
    rng = random.Random(5)
    row_counts = []
    top_per_group = recommendations.top_per_group
    plays = [
        (user, title) for user in range(60) for title in rng.sample(range(400), 40)
    ]
    events = [
        (user, "NextSong", str(title), str(title))
        for user, title in plays
        for _ in range(rng.randint(1, 30))
    ]
    catalog = [(str(title), str(title), str(title)) for title in range(400)]
    events = create_local_dataframe(
        spark, events, "user_id long, page string, song string, artist string"
    )
    catalog = create_local_dataframe(
        spark, catalog, "song_id string, title string, artist_name string"
    )
    monkeypatch.setattr(
        recommendations,
        "top_per_group",
        lambda df, *args: row_counts.append(df.count()) or top_per_group(df, *args),
    )

    def collect_scores():
        return {
            row[:3]: row.score
            for row in recommendations.recommend_songs(
                events, catalog, iterations=2
            ).collect()
        }

    pruned_scores = collect_scores()
    assert row_counts == [60 * 10]
    monkeypatch.setattr(recommendations, "_HEAD", 0)
    assert (
        collect_scores() == pytest.approx(pruned_scores)
        and row_counts[1] > 3 * row_counts[0]
    )
