import csv
import datetime
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_equals_sql, rows, run_sql
from tests.metrics import measure_rows_read
from tests.shop import MIDNIGHT_MS, insert, simulate_crash_before_commit, make_page_view
from tillhouse.functions.clock import DAY, MINUTE
from tillhouse.functions.labels import AGE_BANDS
from tillhouse.plans.expected import build_expected_sql
from tillhouse.plans.profile import devices, history, labels, models, scoring, segments


@pytest.fixture
def one_buyer(shop):
    # The contact details are synthetic.
    account = {
        "name": "Ann",
        "birthday": 5025,
        "email": "ann@example.com",
        "phone_num": "555-0100",
        "login_name": "ann7",
    }
    shop.deliver(
        "topic_db",
        insert("user_info", MIDNIGHT_MS, id=3, **account),
        insert("user_info_sup_msg", MIDNIGHT_MS, uid=3, height=170),
        insert(
            "order_info",
            MIDNIGHT_MS,
            id=7,
            user_id=3,
            total_amount="20.00",
            create_time=MIDNIGHT_MS,
        ),
        insert("order_detail", MIDNIGHT_MS, id=1, order_id=7, sku_id=1),
    )
    searches = [
        {"item_type": "keyword", "item": item} for item in ("手机", "台灯", "耳机")
    ]
    shop.deliver(
        "topic_log",
        *[
            make_page_view(MIDNIGHT_MS + 180_000 * n, page=page, uid="3", os="iOS 17")
            for n, page in enumerate(searches)
        ],
    )
    return str(shop.folder)


def test_age_as_of_date_is_configurable(spark, one_buyer):
    assert rows(
        labels.user_labels(spark, one_buyer, as_of=datetime.date(2008, 10, 4)),
        "age",
        "age_group",
    ) == [(24, "18-24")]


def test_negative_totals_are_written_to_rejects_and_kept_in_output(
    spark, shop, tmp_path
):
    shop.deliver(
        "topic_db",
        *[
            insert("order_info", MIDNIGHT_MS, id=total, user_id=3, total_amount=total)
            for total in ("-1", "0")
        ],
    )
    labelled_df = labels.order_labels(
        spark, str(shop.folder), rejects_dir=str(tmp_path / "rejects")
    )
    assert rows(labelled_df, "order_id", "price_range") == [("-1", None), ("0", "low")]
    assert rows(spark.read.parquet(str(tmp_path / "rejects")), "order_id") == [("-1",)]


def test_scores_cover_all_age_bands_and_export_omits_contact_details(
    warehouse, one_buyer
):
    warehouse.run(*scoring.build_scoring_stages())
    device_scores = (
        warehouse.read(scoring.DEVICE_SEARCH_SCORES).orderBy("stt").collect()
    )
    # The concatenation of the first two search terms happens to match a category name.
    assert [row.search_category for row in device_scores] == ["tech", "home", "unknown"]
    assert all(
        set(row.device_scores) == set(row.search_scores) == set(AGE_BANDS)
        for row in device_scores
    )

    exported_rows = read_exported_rows(warehouse)
    assert len(exported_rows) == 3
    assert not {"login_name", "user_level", "email", "phone_num"} & set(
        exported_rows[0]
    )


def test_late_order_rewrites_only_affected_export_day_after_restart(
    warehouse, shop, one_buyer
):
    later_ms = MIDNIGHT_MS + 5 * DAY
    shop.deliver("topic_log", make_page_view(later_ms, uid="4", os="iOS 17"))
    shop.deliver(
        "topic_db",
        insert("user_info", later_ms, id=4, birthday=5025),
        insert("user_info_sup_msg", later_ms, uid=4),
        insert(
            "order_info",
            later_ms,
            id=9,
            user_id=4,
            total_amount="20.00",
            create_time=later_ms,
        ),
        insert("order_detail", later_ms, id=2, order_id=9, sku_id=1),
    )
    initial_paths = scoring.get_score_export_paths(
        warehouse.run(*scoring.build_scoring_stages())
    )
    late_order = insert(
        "order_info",
        MIDNIGHT_MS - 1,
        id=8,
        user_id=3,
        total_amount="5000",
        create_time=MIDNIGHT_MS,
    )
    shop.deliver("topic_db", late_order)
    simulate_crash_before_commit(Path(warehouse.progress_dir, scoring.CSV_EXPORT))
    result = (
        warehouse.run(*scoring.build_scoring_stages())
        .read(scoring.SCORED_AGE_BANDS)
        .collect()
    )
    assert {row.order_id for row in result} == {"8", "9"}
    is_rewritten = {
        day: path != initial_paths[day]
        for day, path in scoring.get_score_export_paths(warehouse).items()
    }
    assert is_rewritten == {"2025-06-01": True, "2025-06-06": False}
    expected = [
        {name: str(value) for name, value in row.asDict().items()} for row in result
    ]
    assert sorted(read_exported_rows(warehouse), key=str) == sorted(expected, key=str)


def test_device_profiles_resume_from_two_compacted_rows_per_user(warehouse, shop):
    def make_search(uid, minute, item):
        return make_page_view(
            MIDNIGHT_MS + 60_000 * minute,
            page={"item_type": "keyword", "item": item},
            uid=uid,
        )

    batches = [
        [
            make_search("1", 0, "b,a"),
            make_search("1", 1, "c"),
            make_search("1", 3, None),
            make_search("1", 9, "d"),
            make_search("2", 9, "e"),
        ],
        [
            make_search("1", 10, "a"),
            make_search("2", 12, "f"),
            make_search("2", 15, "e"),
            make_search("3", 0, "g"),
        ],
        [make_search("1", 12, "h"), make_search("2", 3, "late")],
    ]
    for messages in batches:
        shop.deliver("topic_log", *messages)
        warehouse.run(devices.start_activity, devices.start_device_profiles)
        profiles = warehouse.read(devices.DEVICE_PROFILES).toArrow()
        assert_equals_sql(
            profiles, build_expected_sql("device_profile_windows"), shop.folder
        )

    compacted_rows = (
        warehouse.read(devices.CONDENSED_ACTIVITY).orderBy("uid", "window_ms").collect()
    )
    assert [(row.uid, row.pv, row.search_item) for row in compacted_rows] == [
        ("1", 5, ["a", "b,a", "c", "d"]),
        ("1", 1, ["h"]),
        ("2", 3, ["e", "f", "late"]),
        ("2", 1, ["e"]),
        ("3", 1, ["g"]),
    ]


def test_late_event_recomputes_from_preceding_stored_profile(spark, warehouse, shop):
    timestamps = [MIDNIGHT_MS + 6 * MINUTE * step for step in range(40_000)]
    shop.deliver(
        "topic_log",
        *[
            make_page_view(ts, uid="1", ch="" if ts == MIDNIGHT_MS else "web")
            for ts in timestamps
        ],
    )
    warehouse.run(devices.start_activity, devices.start_device_profiles)
    shop.deliver("topic_log", make_page_view(timestamps[-2] - 1, uid="1", ch="late"))
    warehouse.run(devices.start_activity)
    assert (
        measure_rows_read(spark, lambda: warehouse.run(devices.start_device_profiles))
        < len(timestamps) / 3
    )
    recent_df = warehouse.read(devices.DEVICE_PROFILES).filter(
        f"ts >= {timestamps[-3]}"
    )
    assert rows(recent_df, "pv", "ch") == [
        (39_998, ",web"),
        *[(pv, ",late,web") for pv in (39_999, 40_000, 40_001)],
    ]


def read_exported_rows(warehouse):
    part_files = [
        part
        for path in scoring.get_score_export_paths(warehouse).values()
        for part in Path(path).glob("part-*")
    ]
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_search_page_in_launch_event_is_ignored(spark, shop):
    search_page = {"item_type": "keyword", "item": "手机"}
    shop.deliver(
        "topic_db",
        insert("user_info", MIDNIGHT_MS, id=1),
        insert("user_info", MIDNIGHT_MS, id=2),
    )
    launch_event = {
        **make_page_view(MIDNIGHT_MS, page=search_page, uid="2"),
        "start": {},
    }
    shop.deliver(
        "topic_log",
        make_page_view(MIDNIGHT_MS, page=search_page, uid="1"),
        launch_event,
    )
    assert rows(
        history.user_age_scores(spark, str(shop.folder)).filter("is_best"), "uid"
    ) == [("1",)]


def test_profile_documents_are_nested_json(spark, one_buyer, tmp_path):
    history.user_profile_document(
        spark, one_buyer, documents_dir=str(tmp_path / "documents")
    )
    document = json.loads(
        "".join(part.read_text() for part in (tmp_path / "documents").glob("part-*"))
    )
    assert list(document) == [
        "uid",
        "uname",
        "base",
        "device",
        "log",
        "purchase",
        "computed",
        "ts_ms",
        "ds",
    ]
    assert document["purchase"] == {
        "sku_id": "1",
        "tm_name": "Acme",
        "b1_name": "Gadgets",
    }


@pytest.mark.parametrize("model", [models.age_band_model, models.gender_model])
def test_models_beat_majority_class_baseline_on_held_out_users(spark, test_data, model):
    users = model(spark, str(test_data / "sf0.1")).collect()
    held_out = [user for user in users if user.split == "test"]
    assert len(held_out) >= 300
    assert all(user.predicted is not None for user in users)
    majority_count = Counter(user.label for user in held_out).most_common(1)[0][1]
    assert sum(
        user.predicted == user.label for user in held_out
    ) >= majority_count + 0.15 * len(held_out)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    users_df = spark.range(80).selectExpr(
        "string(id) AS uid", "if(id < 30, 'F', 'M') AS label"
    )
    tokens_df = spark.range(75).selectExpr(
        "string(id) AS uid", "string(id div 20) AS token", "2 AS weight"
    )
    examples_df = models.build_training_table(users_df, tokens_df)
    altered_df = examples_df.withColumn(
        "label", F.expr("if(split = 'test', 'F', label)")
    ).repartition(7)
    predictions = []
    for name, df in (("first", examples_df), ("second", altered_df)):
        models.train(df, models.GENDERS, str(tmp_path / name))
        predictions.append(
            rows(models.predict(df, str(tmp_path / name)), "uid", "probabilities")
        )
    assert len(predictions[0]) == 80
    assert predictions[0] == predictions[1]


def test_model_predicts_without_labelled_data(spark, one_buyer):
    assert rows(models.gender_model(spark, one_buyer)) == [
        ("3", "unlabelled", None, "F", 0.5)
    ]


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, test_data):
    _, purchases = run_sql(
        build_expected_sql("category_purchases"), test_data / "sf0.01"
    )
    users = segments.user_segments(spark, str(test_data / "sf0.01")).collect()
    assert sorted(user.user_id for user in users) == sorted(
        {user for user, _ in purchases}
    )

    purchase_counts = Counter(purchases)
    categories = sorted({category for _, category in purchases})
    features = np.array(
        [
            [
                purchase_counts[user.user_id, category] / user.line_count
                for category in categories
            ]
            for user in users
        ]
    )
    assert np.allclose(features.sum(axis=1), 1)
    segment_ids, assignments = np.unique(
        [user.segment for user in users], return_inverse=True
    )
    assert set(segment_ids) <= set(range(8))
    centroids = np.array(
        [
            features[assignments == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    reported_distances = np.array([user.distance for user in users])
    assert np.allclose(
        reported_distances,
        distances[np.arange(len(users)), assignments],
        rtol=0,
        atol=1e-6,
    )
    assert np.mean(reported_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert np.sum(reported_distances**2) <= 0.65 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )


def test_segments_with_single_buyer(spark, one_buyer):
    assert rows(segments.user_segments(spark, one_buyer)) == [("3", 1, 0, 0.0)]
