"""Check random, approximate or partly unspecified query output against brute-force results and documented bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest

from cardsieve.plans import all_queries
from tests.support import assert_same_rows, connect_duckdb, to_tuples

NOT_NULL_FILTER = "card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL"


class Tables:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.connection = connect_duckdb(folder)

    def run(self, name):
        return all_queries()[name](self.spark, self.folder)

    def sql(self, statement):
        return to_tuples(self.connection.sql(statement).to_arrow_table())

    def records(self, statement):
        return self.connection.sql(statement).to_arrow_table().to_pylist()


@pytest.fixture(scope="module", params=["standard", "awkward"])
def tables(request, spark, shuffling_spark, data_dir, awkward_dir):
    return (
        Tables(spark, data_dir)
        if request.param == "standard"
        else Tables(shuffling_spark, awkward_dir)
    )


def assert_percentile(value, values, quantile, relative_error):
    values, count = sorted(values), len(values)
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    assert min_rank <= max_rank
    assert (
        min_rank - (1 + count * relative_error)
        <= quantile * count
        <= max_rank + (1 + count * relative_error)
    )


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def compute_expected_card_features(tables):
    payments = tables.records(
        f"SELECT * FROM card_transactions WHERE {NOT_NULL_FILTER}"
    )
    payments_by_mcc = group_rows(payments, "mcc")
    cards = {}
    for card_number, rows in group_rows(payments, "card_number").items():
        latest = max(rows, key=lambda row: (row["ts"], row["transaction_id"]))
        labels = [row["is_fraud"] for row in rows if row["is_fraud"] is not None]
        mcc_labels = [row["is_fraud"] for row in payments_by_mcc[latest["mcc"]]]
        cards[card_number] = {
            "card_number": card_number,
            "amounts": [row["amount"] for row in rows],
            "labels": labels,
            "transaction_count": len(rows),
            "avg_amount": mean(row["amount"] for row in rows),
            "max_amount": max(row["amount"] for row in rows),
            "unique_merchants": len({row["merchant_name"] for row in rows} - {None}),
            "fraud_tx_count": sum(labels) if labels else None,
            "fraud_ratio": mean(labels),
            "fraud_ratio_per_mcc": (
                None
                if mean(mcc_labels) is None
                else mcc_labels.count(1) / len(mcc_labels)
            ),
        }
        for days in (7, 30, 60):
            window_rows = [
                row for row in rows if (row["ts"] - latest["ts"]).days >= -days
            ]
            cards[card_number][f"avg_amount_{days}d"] = mean(
                row["amount"] for row in window_rows
            )
    return cards


def test_card_feature_table(tables):
    result_df = tables.run("card_feature_table")
    cards = compute_expected_card_features(tables)
    exact_df = result_df.drop("p95_amount")
    assert_same_rows(
        exact_df, [[card[name] for name in exact_df.columns] for card in cards.values()]
    )
    for row in result_df.collect():
        assert_percentile(
            row.p95_amount, cards[row.card_number]["amounts"], 0.95, 1 / 1000
        )


def test_card_training_set(tables):
    exact_df = tables.run("card_training_set").drop("p95_amount")
    cards = compute_expected_card_features(tables).values()
    assert "card_number" not in exact_df.columns
    assert_same_rows(
        exact_df,
        [
            [label, *map(card.get, exact_df.columns[1:])]
            for card in cards
            for label in card["labels"]
        ],
    )


def test_live_card_summary(tables):
    result_df = tables.run("live_card_summary")
    cards = compute_expected_card_features(tables)
    exact_df = result_df.drop("p95_amount", "unique_merchants")
    assert_same_rows(
        exact_df, [[card[name] for name in exact_df.columns] for card in cards.values()]
    )
    for row in result_df.collect():
        card = cards[row.card_number]
        assert_percentile(row.p95_amount, card["amounts"], 0.95, 1 / 100)
        assert (
            abs(row.unique_merchants - card["unique_merchants"])
            <= 0.1 * card["unique_merchants"]
        )


def test_score_quantiles_by_segment(tables):
    scores_by_segment = {
        (entry_type, card_type): scores
        for entry_type, card_type, scores in tables.sql(
            """SELECT entry_type, card_type, list(score) FROM scored_transactions
            LEFT JOIN (SELECT DISTINCT transaction_id, entry_type, card_type FROM daily_transactions)
            USING (transaction_id) WHERE NOT isnan(score) GROUP BY ALL"""
        )
    }
    rows = tables.run("score_quantiles_by_segment").collect()
    assert len(rows) == len(scores_by_segment)
    for row in rows:
        scores = scores_by_segment[row.entry_type, row.card_type]
        assert row[2:6] == pytest.approx(
            (len(scores), min(scores), max(scores), mean(scores))
        )
        for value, quantile in zip(row[6:], (0.5, 0.95, 0.99), strict=True):
            assert_percentile(value, scores, quantile, 1 / 1000)


def test_high_amount_feature_table(tables):
    result_df = tables.run("high_amount_feature_table")
    expected_sql = "SELECT transaction_id, amount, merchant_id, channel, IF(amount > 500, 1, 0) FROM web_transactions"
    assert_same_rows(result_df.drop("id"), tables.sql(expected_sql))
    rows = to_tuples(result_df)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert_same_rows(result_df.repartition(3), rows)


def test_customer_feature_catalog(tables):
    catalog = tables.run("customer_feature_catalog").collect()
    table = tables.run("customer_feature_table").toArrow()
    assert {row.feature: row.filled_rows for row in catalog} == {
        name: len(table) - table[name].null_count for name in table.column_names[1:]
    }
    assert (len(catalog), catalog[0].primary_key, catalog[0].row_count) == (
        16,
        "customer_id",
        len(table),
    )
    assert json.loads(catalog[0].tags)["window_sizes"] == "7,14,30,60,90"


def test_recent_detection_summary(tables):
    rows = tables.sql(
        "SELECT score, amount, is_fraud FROM scored_transactions ORDER BY ts DESC, transaction_id DESC"
    )
    frauds = [
        (score or 0, amount or 0) for score, amount, label in rows[:1000] if label == 1
    ]
    detected = [amount for score, amount in frauds if score > 800]
    value_rate = sum(detected) / sum(amount for _, amount in frauds)
    expected = (
        f"{len(rows[:1000]):,}",
        str(len(detected)),
        f"${sum(detected):,.2f}",
        f"{len(detected) / len(frauds):.2%}",
    )
    assert to_tuples(tables.run("recent_detection_summary")) == [
        (800, *expected, f"{value_rate:.2%}")
    ]


def test_half_sample(tables):
    result_df = tables.run("half_sample")
    payments = tables.sql(
        "SELECT transaction_id, amount, is_fraud FROM daily_transactions"
    )
    assert_same_rows(result_df.drop("sampled"), payments)
    assignments = set(to_tuples(result_df.select("transaction_id", "sampled")))
    assert len(dict(assignments)) == len(assignments)
    assert abs(sum(dict(assignments).values()) - len(assignments) / 2) <= 3 * sqrt(
        len(assignments)
    )


def test_stratified_split(tables):
    result_df = tables.run("stratified_split")
    labelled_sql = "SELECT transaction_id, is_fraud, amount FROM daily_transactions WHERE is_fraud IS NOT NULL"
    assert_same_rows(result_df.drop("split"), tables.sql(labelled_sql))
    payments = set(to_tuples(result_df.select("transaction_id", "is_fraud", "split")))
    assert len({payment[0] for payment in payments}) == len(payments)
    counts = Counter(payment[1:] for payment in payments)
    for label in (True, False):
        assert (
            abs(
                counts[label, "test"]
                - 0.3 * (counts[label, "test"] + counts[label, "train"])
            )
            < 1
        )


def test_scoring_payloads(tables):
    result_df = tables.run("scoring_payloads")
    feature_cols = ["amount", "merchant_id", "high_amount"]
    expected_sql = "SELECT transaction_id, amount, merchant_id, IF(amount > 500, 1, 0) FROM web_transactions"
    assert_same_rows(
        result_df.select("transaction_id", *feature_cols), tables.sql(expected_sql)
    )
    for row in result_df.collect():
        values = [row[name] for name in feature_cols]
        split_payload = json.loads(row.split_json)
        assert json.loads(row.records_json) == {
            "dataframe_records": [dict(zip(feature_cols, values))]
        }
        assert split_payload == {
            "dataframe_split": {"columns": feature_cols, "data": [values]}
        }
        assert not any(
            isinstance(value, float)
            for value in split_payload["dataframe_split"]["data"][0][1:]
        )


def test_any_rule_flags(tables):
    result_df = tables.run("any_rule_flags")
    expected_sql = """SELECT transaction_id, (entry_mode = 'manual') IS TRUE, (amount > 300) IS TRUE,
        (mcc NOT IN ('5411', '5812')) IS TRUE, (city = 'London') IS TRUE FROM card_transactions"""
    assert_same_rows(result_df.drop("flagged"), tables.sql(expected_sql))
    payments = set(result_df.collect())
    assert len({row.transaction_id for row in payments}) == len(payments)
    city_only = {row for row in payments if row.watched_city and not any(row[1:4])}
    assert all(row.flagged == any(row[1:4]) for row in payments - city_only)
    assert abs(
        sum(row.flagged for row in city_only) - 0.2 * len(city_only)
    ) <= 3 + 2.4 * sqrt(len(city_only))


def test_risk_profile_flags(tables):
    result_df = tables.run("risk_profile_flags")
    expected_sql = """SELECT transaction_id,
        (mcc IN ('5732', '5812', '5094') AND amount > 100 AND amount < 500 AND age BETWEEN 20 AND 30) IS TRUE AS fits,
        CASE WHEN NOT fits THEN 0 WHEN card_type = 'debit' THEN 1 WHEN card_type = 'credit' THEN 2 ELSE 0 END / 100
        FROM daily_transactions LEFT JOIN cardholders USING (customer_id)"""
    assert_same_rows(result_df.drop("flagged"), tables.sql(expected_sql))
    payments = set(result_df.collect())
    expected_flags = sum(row.flag_rate for row in payments)
    assert all(row.flagged is False for row in payments if not row.flag_rate)
    assert abs(sum(row.flagged for row in payments) - expected_flags) <= 3 + 6 * sqrt(
        expected_flags
    )


def test_relabel_and_compare_versions(tables):
    (row,) = tables.run("relabel_and_compare_versions").collect()
    ((n_rows, n_frauds, n_labelled, n_large),) = tables.sql(
        "SELECT count(*), sum(is_fraud), count(is_fraud), count(*) FILTER (WHERE amount > 900) FROM web_transactions"
    )
    assert (row.rows_v0, row.rows_v1, row.frauds_v0) == (n_rows, n_rows, n_frauds)
    assert (row.unlabelled_v0, row.unlabelled_v1, row.over_900_count) == (
        n_rows - n_labelled,
        0,
        n_large,
    )
    rows_per_id = tables.sql(
        "SELECT count(*) FROM web_transactions WHERE (amount > 900) IS NOT TRUE GROUP BY transaction_id"
    )
    stddev = sqrt(0.03 * 0.97 * sum(count**2 for (count,) in rows_per_id))
    assert (
        row.frauds_v1 >= n_large
        and abs(row.frauds_v1 - n_large - 0.03 * (n_rows - n_large)) <= 3 + 6 * stddev
    )


def test_version_history(tables):
    payments = tables.sql("SELECT transaction_id, is_fraud FROM daily_transactions")
    rows_per_id, labels = Counter(key for key, _ in payments), dict(payments)
    expected = [(0, "WRITE", len(payments), 0, 0, 0, 0)]
    for version in (1, 2, 3):
        day = 30 * version
        batch_sql = f"SELECT transaction_id, is_fraud FROM label_updates WHERE label_day = {day} ORDER BY update_id"
        updates = tables.sql(batch_sql)
        matched_updates = {key: label for key, label in updates if key in labels}
        n_changed = sum(
            rows_per_id[key]
            for key, label in matched_updates.items()
            if label != labels[key]
        )
        n_unmatched = len(dict(updates)) - len(matched_updates)
        n_matched = sum(map(rows_per_id.get, matched_updates))
        expected.append(
            (
                version,
                "MERGE",
                len(payments),
                len(updates),
                n_unmatched,
                n_matched,
                n_changed,
            )
        )
        labels |= matched_updates
    rows = sorted(tables.run("version_history").collect())
    assert [row[:2] + row[3:] for row in rows] == expected
    assert [row.committed_at for row in rows] == sorted(
        row.committed_at for row in rows
    )


def get_geolocated_payments(tables):
    rows = tables.sql(
        """SELECT transaction_id, is_fraud, feature1, feature2, feature3 FROM case_transactions
        WHERE feature1 + feature2 + feature3 IS NOT NULL ORDER BY transaction_id"""
    )
    return (
        [row[0] for row in rows],
        [row[1] for row in rows],
        np.array([row[2:] for row in rows]),
    )


def test_nearest_transactions_approx(tables):
    ids, labels, points = get_geolocated_payments(tables)
    index_by_id = {key: i for i, key in enumerate(ids)}
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    kth_distances = np.sort(distances, axis=1)[:, 10]
    neighbors = group_rows(
        sorted(tables.run("nearest_transactions_approx").collect()), "transaction_id"
    )
    hits = 0
    assert sorted(neighbors) == ids
    for key, rows in neighbors.items():
        neighbor_indices = [index_by_id[row.neighbor_id] for row in rows]
        assert [row.neighbor_rank for row in rows] == list(range(1, 11))
        assert len(set(neighbor_indices) - {index_by_id[key]}) == 10
        assert rows == sorted(rows, key=lambda row: (row.distance, row.neighbor_id))
        assert [row.neighbor_is_fraud for row in rows] == [
            labels[i] for i in neighbor_indices
        ]
        assert np.allclose(
            [row.distance for row in rows],
            distances[index_by_id[key], neighbor_indices],
        )
        hits += sum(
            distances[index_by_id[key], neighbor_indices]
            <= kth_distances[index_by_id[key]]
        )
    assert hits >= 0.95 * 10 * len(ids)


def test_pca_coordinates(tables):
    ids, labels, points = get_geolocated_payments(tables)
    rows = sorted(tables.run("pca_coordinates").collect())
    assert [(row.transaction_id, row.is_fraud) for row in rows] == list(
        zip(ids, labels)
    )
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred, full_matrices=False).Vh
    ]
    assert np.allclose(
        [row[1:4] for row in rows], centred @ np.transpose(axes), atol=1e-6
    )


def test_similarity_view(tables):
    view_df = tables.run("similarity_view")
    assert_same_rows(
        view_df.select(view_df.columns[:7]), tables.run("nearest_transactions")
    )
    for query_row, *neighbors in group_rows(
        sorted(view_df.collect(), key=lambda row: row[:2]), "transaction_id"
    ).values():
        for row in neighbors:
            assert np.linalg.norm(
                np.subtract(row[7:10], query_row[7:10])
            ) == pytest.approx(row.distance, abs=1e-6)
            assert row.color == {1: "red", 0: "green", None: "grey"}[row.is_fraud]
            assert row.caption.startswith(row.neighbor_id)
