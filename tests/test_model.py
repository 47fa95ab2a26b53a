"""The churn model: report arithmetic, split stability, fit quality, scoring laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.churn import label_low_engagement
from shoplytics.operators import model as m
from shoplytics.plans import churn


def test_report_on_a_known_confusion(spark):
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])), "label int, prediction int")
    rows = {r.row: r for r in m.classification_report(df).collect()}
    assert list(rows) == ["0", "1", "macro avg", "weighted avg", "accuracy"]
    assert rows["0"].precision == pytest.approx(1.0) and rows["0"].recall == pytest.approx(2 / 3)
    assert rows["0"].f1 == pytest.approx(0.8) and rows["0"].support == 3
    assert rows["1"].precision == pytest.approx(2 / 3) and rows["1"].recall == pytest.approx(1.0)
    assert rows["macro avg"].precision == pytest.approx(5 / 6) and rows["macro avg"].support == 5
    assert rows["weighted avg"].precision == pytest.approx(13 / 15)
    assert rows["weighted avg"].recall == pytest.approx(0.8)
    assert rows["accuracy"].f1 == pytest.approx(0.8) and rows["accuracy"].support == 5


def test_report_counts_undefined_ratios_as_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rows = {r.row: r for r in m.classification_report(df).collect()}
    assert (rows["1"].precision, rows["1"].recall, rows["1"].f1, rows["1"].support) == (0.0, 0.0, 0.0, 0)
    assert rows["accuracy"].precision == 1.0


def test_split_depends_only_on_key_and_seed(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "session_id")
    a = m.assign_split(ids, F.col("session_id"))
    b = m.assign_split(ids.repartition(7).orderBy(F.rand(3)), F.col("session_id"))
    joined = a.join(b.withColumnRenamed("split", "other"), "session_id")
    assert joined.where(F.col("split") != F.col("other")).count() == 0
    share = a.where(F.col("split") == "test").count() / 20000
    assert abs(share - 0.20) < 0.01


def _grid(spark):
    # Every (views, cart adds) pair with 0 <= carts <= views <= 40, a
    # deterministic duration and the low-engagement label.
    rows = [(v * 100 + c, v, c, 30 + (37 * v + 101 * c) % 570) for v in range(41) for c in range(v + 1)]
    df = spark.createDataFrame(rows, "session_id bigint, num_views bigint, num_cart_adds bigint, "
                                     "session_duration bigint")
    return df.withColumn("churn", label_low_engagement(F.col("num_views"), F.col("num_cart_adds")))


def test_forest_learns_the_rule_and_survives_save_and_load(spark, tmp_path):
    grid = m.assign_split(_grid(spark), F.concat_ws(":", "num_views", "num_cart_adds"))
    model = m.fit_forest(grid.where("split = 'train'"), "churn")
    held_out = m.predict(model, grid.where("split = 'test'"))
    accuracy = held_out.where(F.col("prediction") == F.col("churn")).count() / held_out.count()
    assert accuracy >= 0.95
    probs = held_out.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    path = m.save_model(model, str(tmp_path / "model"))
    again = m.predict(m.load_model(path), grid.where("split = 'test'"))
    left = {r.session_id: r.probability for r in held_out.collect()}
    right = {r.session_id: r.probability for r in again.collect()}
    assert left == right


def test_single_class_training_data_is_refused(spark):
    df = spark.createDataFrame([(1, 2, 3, 1), (4, 5, 6, 1)],
                               "num_views bigint, num_cart_adds bigint, session_duration bigint, churn int")
    with pytest.raises(m.SingleClassError):
        m.fit_forest(df, "churn")


def test_scoring_rows_with_missing_features_gives_null_scores(spark):
    grid = _grid(spark)
    model = m.fit_forest(grid, "churn", trees=5)
    df = spark.createDataFrame([(1, 20, 10, 60), (2, None, 3, 60)],
                               "id int, num_views bigint, num_cart_adds bigint, session_duration bigint")
    rows = {r.id: r for r in m.score_churn(model, df).collect()}
    assert rows[2].churn_probability is None and rows[2].churn_risk_level is None
    assert 0.0 <= rows[1].churn_probability <= 1.0 and rows[1].churn_risk_level in {"Low", "Medium", "High"}


def test_session_training_and_scoring_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = {r.row: r for r in churn.train_churn_from_sessions(spark, folder).collect()}
    usable = m.usable_rows(spark.read.parquet(os.path.join(folder, "training_sessions.parquet"))).count()
    assert report["accuracy"].support == report["0"].support + report["1"].support
    assert abs(report["accuracy"].support / usable - 0.2) < 0.03
    assert report["accuracy"].precision >= 0.9

    scored = churn.score_training_sessions(spark, folder)
    assert scored.count() == usable
    bad = scored.where((F.col("probability") > 0.5) & (F.col("prediction") != 1)
                       | (F.col("probability") < 0.5) & (F.col("prediction") != 0))
    assert bad.count() == 0
    evaluation = {r.row: r for r in churn.evaluate_churn_model(spark, folder).collect()}
    assert evaluation["accuracy"].precision >= 0.9
    assert evaluation["accuracy"].support == usable


def test_request_scoring_laws(spark, data_root):
    folder = os.path.join(data_root, "odd")
    results = churn.score_request_batch(spark, folder)
    total = spark.read.parquet(os.path.join(folder, "score_requests.parquet")).count()
    assert results.count() == total
    assert results.where(F.col("valid") != F.col("reason").isNull()).count() == 0
    assert results.where(~F.col("valid") & F.col("churn_probability").isNotNull()).count() == 0
    valid = results.where("valid")
    assert valid.where(~F.col("churn_probability").between(0.0, 1.0)).count() == 0
    per_features = valid.groupBy("num_views", "num_cart_adds", "session_duration").agg(
        F.count_distinct("churn_probability").alias("n"))
    assert per_features.where("n > 1").count() == 0


def test_live_scoring_takes_the_newest_whole_windows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    scored = churn.live_churn_scoring(spark, folder)
    rows = scored.collect()
    assert len(rows) == 100
    assert len({r.batch_time for r in rows}) == 1
    assert len({(r.window_start, r.window_end) for r in rows}) == 100
    for r in rows:
        assert r.churn_probability is None or 0.0 <= r.churn_probability <= 1.0


def test_funnel_training_report_is_consistent(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    report = {r.row: r for r in churn.train_churn_from_funnel(spark, folder, str(tmp_path / "m")).collect()}
    assert report["accuracy"].support == report["0"].support + report["1"].support
    for r in report.values():
        assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.recall <= 1.0 and 0.0 <= r.f1 <= 1.0
    majority = max(report["0"].support, report["1"].support) / report["accuracy"].support
    assert report["accuracy"].precision >= majority - 0.05


def test_fallback_fills_and_flags_unscored_rows(spark):
    df = spark.createDataFrame([(1, 0.42), (2, None)], "id int, churn_probability double")
    filled = {r.id: (r.churn_probability, r.scored) for r in m.score_fallback(df).collect()}
    assert filled == {1: (0.42, True), 2: (0.0, False)}
    assert [r.id for r in m.drop_unscored(df).collect()] == [1]


def test_refresh_appends_one_batch_per_refresh(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    target = str(tmp_path / "predictions")
    assert churn.refresh_live_scoring(spark, folder, target, period_seconds=0, refreshes=2) == 2
    stored = spark.read.parquet(target)
    assert stored.count() == 200
    assert stored.select("batch_time").distinct().count() == 2


def test_live_scoring_writes_nothing_without_windows(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    folder = str(tmp_path / "shop")
    sessions = spark.read.parquet(os.path.join(odd, "training_sessions.parquet"))
    sessions.write.parquet(os.path.join(folder, "training_sessions.parquet"))
    funnel = spark.read.parquet(os.path.join(odd, "funnel_snapshots.parquet"))
    funnel.limit(0).write.parquet(os.path.join(folder, "funnel_snapshots.parquet"))
    target = str(tmp_path / "predictions")
    assert churn.live_churn_scoring(spark, folder, predictions=target).count() == 0
    assert not os.path.exists(target)


def test_live_batch_matches_the_newest_summed_windows(spark, data_root):
    from shoplytics.plans import history
    from shoplytics.sources.tables import read_funnel_snapshots

    folder = os.path.join(data_root, "odd")
    batch = churn.live_churn_batch(churn.saved_session_model(spark, folder), read_funnel_snapshots(spark, folder))
    cols = ["window_start", "window_end", "num_views", "num_cart_adds", "session_duration"]
    expected = (history.window_features_summed(spark, folder)
                .orderBy(F.col("window_end").desc(), F.col("window_start").desc()).limit(100))
    assert {tuple(r) for r in batch.select(cols).collect()} == {tuple(r) for r in expected.select(cols).collect()}


def test_training_writes_its_report_and_replaces_the_model(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for train, path in ((churn.train_churn_from_sessions, churn.session_model_path(spark, folder)),
                        (churn.train_churn_from_funnel, churn.kept_path(spark, "funnel_churn_model", f"{folder}/funnel_snapshots.parquet"))):
        seen = []
        for _ in range(2):
            report = train(spark, folder)
            assert sorted(spark.read.parquet(churn.report_path(path)).collect()) == sorted(report.collect())
            seen.append(m.current_model(spark, path))
        assert None not in seen and seen[0] != seen[1]
        assert os.path.exists(seen[0].removeprefix("file:"))  # whoever loads the old model meanwhile finds it whole


def test_a_candidate_is_released_only_if_it_is_as_good(spark, data_root, tmp_path):
    folder, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "model")
    release = lambda: {r.model: (r.accuracy, r.serving) for r in churn.churn_model_release(spark, folder, path).collect()}
    first = release()
    assert first.keys() == {"candidate"} and first["candidate"][0] >= 0.9 and first["candidate"][1]
    weak = m.fit_forest(_grid(spark).withColumn("churn", 1 - F.col("churn")), "churn", trees=3)
    m.save_model(weak, path)
    after = release()
    assert after["current"][0] < 0.5 < after["candidate"][0] and after["candidate"][1] and not after["current"][1]
    serving = m.current_model(spark, path)
    m.save_candidate(weak, path)
    assert m.current_model(spark, path) == serving


def test_session_scores_are_stored_and_agree_with_the_model(spark, data_root, tmp_path):
    folder, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "predictions")
    rows = churn.session_churn_scoring(spark, folder, target)
    features = ["num_views", "num_cart_adds", "session_duration"]
    again = m.score_churn(churn.saved_session_model(spark, folder), rows.select("user_id", "session_start", *features))
    columns = ["user_id", "session_start", "churn_probability", "churn_risk_level"]
    assert rows.count() > 0 and rows.select(columns).exceptAll(again.select(columns)).count() == 0
    churn.session_churn_scoring(spark, folder, target)
    assert spark.read.parquet(target).exceptAll(rows).count() == rows.count()
    default = churn.kept_path(spark, "session_predictions", f"{folder}/event_messages.parquet")
    churn.session_churn_scoring(spark, folder)
    assert spark.read.parquet(default).exceptAll(rows).count() == 0
