"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyshelf.models import genre
from tallyshelf.models.forecast import forecast_sales
from tallyshelf.models.recommend import recommend
from tallyshelf.models.retention import predict_retention
from tallyshelf.plans import predictions
from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.store import TableStore
from tests.support import batch, book, read_rows, rows, sale, stored

OCTOBER = date(2024, 10, 1)


def test_genre_model_is_accurate_and_reusable_after_saving(spark, medium_dir, tmp_path):
    predicted = predictions.predict_genre(spark, medium_dir, str(tmp_path)).toPandas()
    labelled = predicted.dropna(subset="given_genre")
    assert predicted.book_id.is_unique and set(predicted.predicted_genre) <= set(
        labelled.given_genre
    )
    assert (
        len(labelled) >= 200
        and (labelled.given_genre == labelled.predicted_genre).mean() >= 0.6
    )

    unlabelled_df = genre.extract_book_features(
        Dataset(spark, medium_dir).read("books_feed")
    ).where("given_genre IS NULL")
    actual_df = genre.predict(
        unlabelled_df, TableStore(spark, str(tmp_path)).read(genre.GENRE_MODEL)
    )
    expected = predicted[predicted.given_genre.isna()]
    assert rows(actual_df, "book_id", "predicted_genre") == sorted(
        zip(expected.book_id, expected.predicted_genre)
    )


def test_genre_prediction_has_no_label_leakage(spark, dataset):
    one_labelled = dataset(
        books_feed=[
            book("1", 1, genre="old"),
            book("1", 2, genre="poems"),
            book("2", 2, genre=None),
        ]
    )
    assert rows(predictions.predict_genre(spark, one_labelled.folder)) == [
        ("1", "poems", None),
        ("2", None, "poems"),
    ]
    two_labelled = dataset(
        books_feed=[
            book("1", genre="poems", title="Odes"),
            book("2", genre="maps", title=None),
        ]
    )
    assert rows(predictions.predict_genre(spark, two_labelled.folder)) == [
        ("1", "poems", "maps"),
        ("2", "maps", "poems"),
    ]


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(medium_dir, "sales_fact"):
        (train if row["sale_date"] < OCTOBER else holdout)[
            row["client_name"], row["client_nip"]
        ].add(row["book_id"])
    buyer_counts = Counter(book_id for books in train.values() for book_id in books)
    popular = sorted(
        buyer_counts, key=lambda book_id: (-buyer_counts[book_id], book_id)
    )
    recs_by_client = defaultdict(list)
    for name, tax_id, *rec in rows(predictions.recommend_books(spark, medium_dir)):
        recs_by_client[name, tax_id].append(rec)

    assert recs_by_client.keys() == train.keys()
    hits = baseline_hits = 0
    for client, recs in recs_by_client.items():
        ranks, books, scores = zip(*recs)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(books) & (buyer_counts.keys() - train[client])) == 5
        hits += len(holdout[client] & set(books))
        baseline_hits += len(
            holdout[client] & set([b for b in popular if b not in train[client]][:5])
        )
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unpurchased_books_when_few_remain(dataset):
    purchases = {"everything": range(30), "nearly": range(28)}
    fact = [
        stored(f"{name}{n}", client_name=name, book_id=str(n))
        for name in purchases
        for n in purchases[name]
    ]
    recs_df = recommend(dataset(sales_fact=fact).read("sales_fact"), iterations=1)
    assert rows(recs_df, "client_name", "book_id") == [
        ("nearly", "28"),
        ("nearly", "29"),
    ]


def test_forecast_beats_yearly_mean_without_data_leakage(spark, medium_dir):
    start = date(2024, 12, 4)
    fact_df = Dataset(spark, medium_dir).read("sales_fact")
    daily_sales = Counter(
        (row["country"], row["sale_date"])
        for row in read_rows(medium_dir, "sales_fact")
    )
    forecast = rows(predictions.forecast_daily_sales(spark, medium_dir))

    def yearly_mean(country):
        return (
            sum(daily_sales[country, start - timedelta(lag)] for lag in range(1, 365))
            / 364
        )

    assert len(forecast) == 28 * len({country for country, _ in daily_sales})
    assert all(
        actual == daily_sales[country, day] and predicted >= 0
        for country, day, actual, predicted in forecast
    )
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error <= 0.9 * sum(
        abs(actual - yearly_mean(country)) for country, _, actual, _ in forecast
    )
    history_only_forecast = rows(
        forecast_sales(fact_df.where(col("sale_date") < start), start)
    )
    assert [row[3] for row in history_only_forecast] == [row[3] for row in forecast]


@pytest.mark.parametrize("history_days", [3, 60, 700])
def test_constant_sales_produce_constant_forecast(dataset, history_days):
    fact = [
        stored(f"{lag}/{n}", OCTOBER - timedelta(lag))
        for lag in range(1, history_days + 1)
        for n in (1, 2)
    ]
    fact.append(stored("stray", date(1900, 1, 1), country="ZZ"))
    forecast = rows(
        forecast_sales(dataset(sales_fact=fact).read("sales_fact"), OCTOBER, horizon=7)
    )
    assert [row[3] for row in forecast] == pytest.approx([2] * 7 + [0] * 7)


@pytest.mark.parametrize("days_back", [100, 360, 500, 700])
def test_forecast_is_robust_to_single_outlier_date(dataset, days_back):
    fact = [
        stored(f"{lag}/{n}", OCTOBER - timedelta(lag))
        for lag in range(1, 31)
        for n in range(10)
    ]
    fact.append(stored("stray", OCTOBER - timedelta(days_back)))
    forecast = rows(
        forecast_sales(dataset(sales_fact=fact).read("sales_fact"), OCTOBER)
    )
    assert [row[3] for row in forecast] == pytest.approx([10] * 28, rel=0.05)


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    clients = predictions.segment_clients(spark, medium_dir).toPandas()
    today, sales = date(2025, 1, 1), defaultdict(list)
    for row in read_rows(medium_dir, "sales_fact"):
        if row["sale_date"] < today:
            sales[row["client_name"], row["client_nip"]].append(
                ((today - row["sale_date"]).days, row["netto_value"])
            )
    actual_rfm = clients[[*CLIENT_KEY, "recency_days", "sale_count", "net"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual_rfm) == sorted(
        (*key, min(s)[0], len(s), sum(net for _, net in s)) for key, s in sales.items()
    )
    features = np.log1p(
        clients[["recency_days", "sale_count", "net"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(clients.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.3 * (features**2).to_numpy().sum()
    assert list(
        features.net.groupby(clients.segment).mean().sort_values(ascending=False).index
    ) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "amounts",
    [["-5", "0"], ["1", "2", "3"], ["1000", "1000.01", "1000.02", "1000.03", "9"]],
)
def test_distinct_points_are_assigned_distinct_segments(spark, dataset, amounts):
    fact = [
        stored(str(n), client_nip=str(n), netto_value=net)
        for n, net in enumerate(amounts + amounts[:1] * 300)
    ]
    clients = predictions.segment_clients(
        spark, dataset(sales_fact=fact).folder, date(2025, 2, 1)
    ).toPandas()
    segments_per_point = clients.groupby(
        clients.net.astype(float).clip(lower=0)
    ).segment.unique()
    assert sorted(np.concatenate(list(segments_per_point))) == list(
        range(1, len(segments_per_point) + 1)
    )


def test_segmentation_handles_single_client(spark, dataset):
    folder = dataset(sales_fact=[stored("1", date(2024, 12, 31))]).folder
    assert rows(
        predictions.segment_clients(spark, folder), "recency_days", "segment"
    ) == [(1, 1)]


def test_retention_model_meets_auc_threshold_without_data_leakage(spark, medium_dir):
    retention_df = predictions.predict_client_return(spark, medium_dir)
    clients = retention_df.toPandas().set_index(list(CLIENT_KEY)).sort_index()
    sales = (
        pd.DataFrame(read_rows(medium_dir, "sales_fact"))
        .set_index(list(CLIENT_KEY))
        .sale_date
    )
    assert clients.past_sales.to_dict() == Counter(sales[sales < OCTOBER].index)
    assert list(clients.returned) == list(
        clients.index.isin(sales[sales.between(OCTOBER, date(2024, 12, 31))].index)
    )

    score_diffs = np.subtract.outer(
        *(
            clients.probability[clients.returned == flag].to_numpy()
            for flag in (True, False)
        )
    )
    assert np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2 >= 0.75

    history_df = (
        Dataset(spark, medium_dir).read("sales_fact").where(col("sale_date") < OCTOBER)
    )
    assert rows(
        predict_retention(history_df, OCTOBER, timedelta(92)).drop("returned")
    ) == rows(retention_df.drop("returned"))


def test_retention_prediction_works_without_training_examples(spark, dataset):
    fact = [
        stored("1", date(2024, 9, 1)),
        stored("2", date(2024, 9, 2)),
        stored("3", date(1, 1, 1), client_nip="-"),
    ]
    churned, active = rows(
        predictions.predict_client_return(spark, dataset(sales_fact=fact).folder),
        "probability",
    )
    assert 0 == churned[0] < active[0] < 1


def test_flags_injected_anomalies_and_excludes_invalid_sales(spark, dataset):
    def make_valid_sale(sales_id, quantity, price=10, **overrides):
        amounts = {
            "netto_value": str(quantity * price),
            "brutto_value": f"{quantity * price * 1.23:.2f}",
        }
        return sale(
            sales_id,
            quantity_sold=str(quantity),
            unit_price=str(price),
            **amounts,
            **overrides,
        )

    fact = [
        stored(f"s{n}", book_id=str(1 + n % 2), quantity_sold=str(1 + n % 3))
        for n in range(90)
    ]
    fact += [
        stored(f"w{n}", book_id="3", client_name="Depot", quantity_sold=str(180 + n))
        for n in range(40)
    ]
    fact += [
        stored("typo", unit_price="1000"),
        stored("unreadable", quantity_sold="2 szt"),
    ]
    incoming = {
        None: [
            make_valid_sale("1", 2),
            make_valid_sale("2", -1),
            make_valid_sale("3", 200, book_id="3", client_name="Depot"),
        ],
        "price_for_book": [make_valid_sale("4", 2, price=100, book_id="2")],
        "quantity_for_book": [make_valid_sale("5", 200, client_name="Depot")],
        "quantity_for_client": [make_valid_sale("6", 200, book_id="3")],
    }
    incoming[None].append(make_valid_sale("7", 2, book_id="4", client_name="Newcomer"))
    data = dataset(
        sales_fact=fact,
        feed_batches=[batch(1)],
        books_feed=[book("1"), book("2", netto_value="100"), book("3"), book("4")],
        sales_feed=[row for sales in incoming.values() for row in sales]
        + [sale("8", netto_value="5")],
    )
    expected = [
        (row["sales_id"], reason is not None, reason)
        for reason, sales in incoming.items()
        for row in sales
    ]
    scored_df = predictions.score_unusual_sales(spark, data.folder)
    assert rows(scored_df, "sales_id", "unusual", "reason") == sorted(expected)


def test_anomaly_rate_is_low_on_realistic_data(spark, medium_dir):
    (anomaly_rate,) = (
        predictions.score_unusual_sales(spark, medium_dir)
        .selectExpr("avg(int(unusual))")
        .first()
    )
    assert 0 < anomaly_rate < 0.03
