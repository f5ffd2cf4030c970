"""Test that the models meet their quality thresholds on holdout data, without data leakage."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
)
from clickloom.plans import predictions
from clickloom.plans.predictions import CUTOFF
from clickloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, create_df, create_log_df


def area_under_roc(scores, labels):
    positives = np.array(scores)[np.array(labels)]
    negatives = np.array(scores)[~np.array(labels)]
    return (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2


def read_quality_report(model_dir):
    return json.loads((model_dir / "quality.json").read_text())


def read_behavior_before_cutoff(spark, data_dir):
    return read_table(spark, data_dir, "behavior_log").where(col("epoch_s") < CUTOFF)


def test_propensity_meets_auc_threshold_without_data_leakage(spark, data_dir, tmp_path):
    rows = predictions.purchase_propensity(spark, data_dir, f"{tmp_path}/a").collect()
    auc = area_under_roc([row.score for row in rows], [row.bought for row in rows])
    assert auc >= 0.68 and read_quality_report(tmp_path / "a")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)
    train_only_rows = propensity.purchase_propensity(
        read_behavior_before_cutoff(spark, data_dir), CUTOFF, f"{tmp_path}/b"
    ).collect()
    assert {row.user_id: row.score for row in train_only_rows} == pytest.approx(
        {row.user_id: row.score for row in rows}
    )


def test_propensity_learns_that_daily_buyers_buy_again(spark, tmp_path):
    events = [
        (user, "buy" if user < 10 else "pv", -days * 86400 + 9)
        for user in range(20)
        for days in (1, 2)
    ]
    events += [
        (0, "buy", 0),
        (1, "buy", 86400),
        (2, "Buy", 5),
        (20, None, -CUTOFF),
        (21, "buy", 0),
        (None, "buy", -1),
    ]
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [
            (user, None, None, behavior, CUTOFF + offset_s)
            for user, behavior, offset_s in events
        ],
    )
    rows = sorted(
        propensity.purchase_propensity(behavior_df, CUTOFF, str(tmp_path)).collect()
    )
    assert [(row.user_id, row.bought) for row in rows] == [
        (user, user == 0) for user in range(21)
    ]
    assert all((row.score > 0.5) == (row.user_id < 10) for row in rows[:20])


def test_fraud_scores_meet_holdout_auc_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    clicks_df, reviews_df = (
        read_table(spark, data_dir, table)
        for table in ("ad_click_log", "ad_user_reviews")
    )
    rows = predictions.click_fraud_scores(spark, data_dir, f"{tmp_path}/a").collect()
    assert {(row.user_id,): row.click_cnt for row in rows} == to_multiset(
        clicks_df.select("user_id").dropna()
    )
    scores = {row.user_id: row.score for row in rows}
    holdout_rows = [
        row
        for row in reviews_df.where("holdout").dropna().collect()
        if row.user_id in scores
    ]
    auc = area_under_roc(
        [scores[row.user_id] for row in holdout_rows],
        [row.is_fraud == 1 for row in holdout_rows],
    )
    assert auc >= 0.8 and read_quality_report(tmp_path / "a")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)
    train_only_df = click_fraud.click_fraud_scores(
        clicks_df, reviews_df.where("NOT holdout"), f"{tmp_path}/b"
    )
    assert dict(train_only_df.select("user_id", "score").collect()) == pytest.approx(
        scores
    )


@pytest.mark.parametrize(
    ("reviews", "score"), [([], 0.5), ([(1, 0, False)], 0.0), ([(1, 1, False)], 1.0)]
)
def test_fraud_scores_are_valid_probabilities_with_too_few_reviews(
    spark, tmp_path, reviews, score
):
    clicks_df = create_log_df(
        spark, "ad_click_log", [(1, None, None, None, None), (None, 1, "", "", 1)]
    )
    scores_df = click_fraud.click_fraud_scores(
        clicks_df, create_df(spark, "ad_user_reviews", reviews), str(tmp_path)
    )
    assert to_multiset(scores_df) == to_multiset([(1, 1, score)])


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, data_dir, tmp_path
):
    users_pdf = predictions.user_segments(spark, data_dir, str(tmp_path)).toPandas()
    features = np.log1p(users_pdf[segments.COUNT_COLUMNS].to_numpy())
    labels = users_pdf.segment.to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    segments_pdf = (
        spark.read.parquet(f"{tmp_path}/segments").orderBy("segment").toPandas()
    )
    assert list(segments_pdf.users) == list(np.bincount(labels)) and np.allclose(
        segments_pdf.iloc[:, 2:], centroids
    )


def test_segments_handle_fewer_distinct_feature_vectors_than_clusters(spark, tmp_path):
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [(1, 1, 1, "pv", None), (2, 1, 1, "pv", 1), (3, 1, 1, None, 1)],
    )
    assert to_multiset(
        segments.user_segments(behavior_df, str(tmp_path)), "user_id", "segment"
    ) == to_multiset([(1, 1), (2, 1), (3, 0)])


def test_forecast_beats_previous_day_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    rows = sorted(
        predictions.category_view_forecast(spark, data_dir, f"{tmp_path}/a").collect()
    )
    views_df = (
        read_table(spark, data_dir, "behavior_log")
        .where("behavior = 'pv'")
        .select("category_id", "epoch_s")
    )
    hourly_views = Counter(
        (category, epoch_s // 3600 * 3600)
        for category, epoch_s in views_df.dropna().collect()
    )
    categories = sorted({category for category, hour in hourly_views if hour < CUTOFF})
    category_hours = [
        (category, CUTOFF + 3600 * hour)
        for category in categories
        for hour in range(24)
    ]
    assert [row[:2] + row[3:] for row in rows] == [
        (c, h, hourly_views[c, h], hourly_views[c, h - 86400])
        for c, h in category_hours
    ]
    errors = [
        sum(abs(row[name] - row.actual) for row in rows)
        for name in ("forecast", "day_before")
    ]
    assert min(row.forecast for row in rows) >= 0
    assert (
        errors[0] < errors[1] == read_quality_report(tmp_path / "a")["day_before_error"]
    )
    train_only_rows = sorted(
        forecast.category_view_forecast(
            read_behavior_before_cutoff(spark, data_dir), CUTOFF, f"{tmp_path}/b"
        ).collect()
    )
    assert [row.forecast for row in train_only_rows] == pytest.approx(
        [row.forecast for row in rows]
    )


def test_forecast_reproduces_daily_seasonality_despite_near_epoch_timestamps(
    spark, tmp_path
):
    views = [
        (1, CUTOFF + 3600 * hour - 86400 * days)
        for days in (1, 2, 3)
        for hour in (0, 0, 23)
    ]
    views += [(1, 5), (2, 5), (3, CUTOFF), (None, CUTOFF - 1), (4, None)]
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [(None, None, category, "pv", epoch_s) for category, epoch_s in views],
    )
    rows = sorted(
        forecast.category_view_forecast(behavior_df, CUTOFF, str(tmp_path)).collect()
    )
    assert [row.category_id for row in rows] == [1] * 24 + [2] * 24
    assert [row.forecast for row in rows] == pytest.approx(
        [2] + [0] * 22 + [1] + [0] * 24, abs=1e-9
    )


def test_forecast_trains_on_history_of_any_age(spark, tmp_path):
    hours = [
        CUTOFF + 3600 * hour - 86400 * days
        for days in (0, 60, 61, 62)
        for hour in range(24)
    ]
    behavior_df = create_log_df(
        spark, "behavior_log", [(None, None, 1, "pv", epoch_s) for epoch_s in hours * 3]
    )
    rows = forecast.category_view_forecast(behavior_df, CUTOFF, str(tmp_path)).collect()
    assert [row[2:] for row in rows] == [(pytest.approx(3), 3, 0)] * 24


def test_explode_ranks_spreads_skewed_user_across_partitions(spark):
    ranks_df = recommendations.explode_ranks(
        create_df(spark, "user_id long, place long", [(1, 9999), (2, 0)])
    )
    assert to_multiset(ranks_df) == to_multiset(
        [(2, 0), *((1, rank) for rank in range(10_000))]
    )
    assert max(to_multiset(ranks_df.selectExpr("spark_partition_id()")).values()) < 5000


def test_recommendations_exclude_seen_items_and_beat_popularity_hit_rate(
    spark, data_dir, tmp_path
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "behavior_log")
        .select("user_id", "item_id", "epoch_s")
        .dropna()
        .collect()
    ):
        (train_items if row.epoch_s < CUTOFF else holdout_items)[row.user_id].add(
            row.item_id
        )
    for row in sorted(
        predictions.item_recommendations(spark, data_dir, str(tmp_path)).collect()
    ):
        recs_by_user[row.user_id].append(row)
    item_popularity = Counter(item for seen in train_items.values() for item in seen)
    by_popularity = sorted(
        item_popularity, key=lambda item: (-item_popularity[item], item)
    )

    assert recs_by_user.keys() == train_items.keys()
    hits = Counter()
    for user, rows in recs_by_user.items():
        unseen = [item for item in by_popularity if item not in train_items[user]]
        recommended = {row.item_id for row in rows}
        assert len(recommended) == min(10, len(unseen)) and recommended <= set(unseen)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        relevant = holdout_items.get(user, set())
        hits.update(
            model=bool(recommended & relevant),
            popularity=bool(set(unseen[:10]) & relevant),
            returned=bool(relevant),
        )
    assert hits["model"] > hits["popularity"]
    for name in ("model", "popularity"):
        assert read_quality_report(tmp_path)[f"{name}_hit_rate"] == pytest.approx(
            hits[name] / hits["returned"]
        )


def test_recommendations_match_brute_force_scoring(spark, tmp_path, split_hot_keys):
    events = brute_force.random_log(
        1, 400, [[0] * 10 + list(range(25)), [1] * 9 + list(range(40))]
    )
    item_category = {item: item % 4 or None for item in range(40)}
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [
            (user, item, item_category[item], None, epoch_s)
            for _, user, item, epoch_s in events
        ],
    )
    interactions = {
        (user, item) for _, user, item, epoch_s in events if epoch_s < MIDNIGHT
    }
    item_popularity = Counter(item for _, item in interactions)
    category_totals = Counter(item_category[item] for _, item in interactions)

    expected, prior = {}, recommendations.PRIOR_ITEMS
    for user in {user for user, _ in interactions}:
        user_category_counts = Counter(
            item_category[item] for user_id, item in interactions if user_id == user
        )
        scores = []
        for item in item_popularity.keys() - {
            item for user_id, item in interactions if user_id == user
        }:
            category_total = category_totals[item_category[item]]
            affinity = (
                user_category_counts[item_category[item]]
                + prior * category_total / len(interactions)
            ) / (user_category_counts.total() + prior)
            scores.append(affinity * item_popularity[item] / category_total)
        scores.sort(reverse=True)
        expected |= {
            (user, rank): score for rank, score in enumerate(scores[:3], start=1)
        }
    rows = recommendations.item_recommendations(
        behavior_df, MIDNIGHT, str(tmp_path), count=3
    ).collect()
    assert {(row.user_id, row.row_num): row.score for row in rows} == pytest.approx(
        expected
    )


def test_each_deviation_from_account_profile_increases_anomaly_score(spark, tmp_path):
    # Synthetic accounts: user 1 logs in at noon from a home IP; user 2 fails every night from a server IP.
    noon = MIDNIGHT + 12 * 3600
    night = MIDNIGHT + 3600
    training_logins = [
        (1, "192.0.2.1", "success", noon),
        (2, "192.0.2.2", "fail", night),
    ] * 30
    login_anomalies.fit_profiles(
        create_log_df(spark, "login_log", training_logins), str(tmp_path)
    )
    attempts = [
        (1, "192.0.2.1", "success", noon),
        (1, "192.0.2.2", "success", noon),
        (1, "192.0.2.2", "success", night),
        (1, "192.0.2.2", "fail", night),
        (2, "192.0.2.2", "fail", night),
        (3, None, "success", noon),
        (None, None, "fail", noon),
    ]
    rows = (
        login_anomalies.score_logins(
            create_log_df(spark, "login_log", attempts), str(tmp_path)
        )
        .orderBy("seq")
        .collect()
    )
    (
        baseline,
        new_ip,
        new_ip_at_night,
        new_ip_at_night_failed,
        other_user_baseline,
        new_user,
    ) = (row.score for row in rows)
    assert baseline < new_ip < new_ip_at_night < new_ip_at_night_failed
    assert (
        other_user_baseline == pytest.approx(baseline)
        and new_user < new_ip_at_night_failed
    )


def test_holdout_logins_with_swapped_user_ids_score_as_anomalous(
    spark, data_dir, tmp_path
):
    genuine = (
        predictions.login_anomaly_scores(spark, data_dir, str(tmp_path))
        .orderBy("seq")
        .collect()
    )
    swapped = [
        (row.seq, other.user_id, *row[2:5])
        for row, other in zip(genuine, reversed(genuine))
    ]
    impostors = login_anomalies.score_logins(
        create_df(spark, "login_log", swapped), str(tmp_path)
    ).collect()
    labels = [False] * len(genuine) + [True] * len(impostors)
    assert area_under_roc([row.score for row in genuine + impostors], labels) >= 0.7


def test_labeled_intruders_score_higher_than_account_owners(spark, data_dir):
    reviews_df = (
        spark.read.parquet(table_path(data_dir, "login_reviews"))
        .dropna()
        .withColumnRenamed("login_seq", "seq")
    )
    rows = (
        predictions.login_anomaly_scores(spark, data_dir)
        .join(reviews_df, "seq")
        .collect()
    )
    assert (
        area_under_roc(
            [row.score for row in rows], [row.is_intruder == 1 for row in rows]
        )
        >= 0.7
    )
