"""Test that models beat their holdout baselines, avoid data leakage and handle edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fareledger.functions.labels import KNOWN_BANDS
from fareledger.models import ages, demand, recommendations, segments
from fareledger.plans import predictions
from fareledger.sources import tables
from tests import odd_tables
from tests.brute_force import group_by
from tests.support import (
    APPROVED,
    CANCELED,
    to_multiset,
    make_sale,
    create_sales_df,
    tuples,
    write_tables,
)

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
EDGE_CASE_TABLES = odd_tables.build_tables()


def get_booking_dates(tickets):
    approved_tickets = (
        t for t in tickets if t.sale_status == APPROVED and t.purchase_date
    )
    bookings = group_by(approved_tickets, lambda t: (t.customer_id, t.booking_ref))
    return {
        booking: min(ticket.purchase_date for ticket in rows)
        for booking, rows in bookings.items()
        if None not in booking
    }


def load_approved_sales(spark, data_dir):
    sales_df = tables.sales(spark, data_dir).where(col("sale_status") == APPROVED)
    return sales_df.dropna(subset="purchase_date").toArrow().to_pandas()


def test_propensity_beats_constant_baseline(spark, sample_dir):
    scored_pdf = (
        predictions.repurchase_propensity(spark, sample_dir).toArrow().to_pandas()
    )
    labels = scored_pdf.booked_again.astype(float)
    assert ((scored_pdf.probability - labels) ** 2).mean() < 0.85 * labels.var(ddof=0)


def test_propensity_scores_each_customer_once_without_temporal_leakage(
    spark, odd_dir, tmp_path
):
    bookings_by_customer = group_by(
        get_booking_dates(EDGE_CASE_TABLES["ticket_sales"]).items(),
        lambda item: item[0][0],
    )
    expected = {
        customer: (
            prior_count,
            any(OCTOBER <= day <= date(2024, 12, 31) for _, day in bookings),
        )
        for customer, bookings in bookings_by_customer.items()
        if (prior_count := sum(day < OCTOBER for _, day in bookings))
    }
    scores = sorted(tuples(predictions.repurchase_propensity(spark, odd_dir)))
    assert [row[:3] for row in scores] == [
        (key, *expected[key]) for key in sorted(expected)
    ]

    pre_cutoff_sales = [
        t
        for t in EDGE_CASE_TABLES["ticket_sales"]
        if t.purchase_date and t.purchase_date < OCTOBER
    ]
    data_dir = write_tables(
        tmp_path, ticket_sales=pre_cutoff_sales, buyers=EDGE_CASE_TABLES["buyers"]
    )
    pre_cutoff_scores = sorted(
        tuples(predictions.repurchase_propensity(spark, data_dir))
    )
    assert [row[3] for row in pre_cutoff_scores] == pytest.approx(
        [row[3] for row in scores]
    )


def test_risk_ranks_cancelled_bookings_higher_and_is_calibrated(spark, sample_dir):
    scored_pdf = predictions.cancellation_risk(spark, sample_dir).toArrow().to_pandas()
    canceled = scored_pdf.was_canceled
    mean_rank = scored_pdf.probability.rank()[canceled].mean()
    roc_auc = (mean_rank - (canceled.sum() + 1) / 2) / (~canceled).sum()
    assert roc_auc > 0.6
    assert scored_pdf.probability.mean() == pytest.approx(canceled.mean(), abs=0.02)


def test_risk_scores_each_booking_once_without_target_leakage(spark, odd_dir, tmp_path):
    tickets = EDGE_CASE_TABLES["ticket_sales"]
    canceled = {
        (t.customer_id, t.booking_ref) for t in tickets if t.sale_status == CANCELED
    }
    holdout_dates = {
        booking: day
        for booking, day in get_booking_dates(tickets).items()
        if day >= JULY
    }
    scores = sorted(tuples(predictions.cancellation_risk(spark, odd_dir)))
    assert [row[:4] for row in scores] == [
        (*b, holdout_dates[b], b in canceled) for b in sorted(holdout_dates)
    ]

    latest_bookings = {
        booking[0]: booking for booking in sorted(holdout_dates, key=holdout_dates.get)
    }.values()
    refunds = [
        make_sale(1, *booking, str(holdout_dates[booking]), CANCELED)
        for booking in latest_bookings
    ]
    data_dir = write_tables(
        tmp_path, ticket_sales=tickets + refunds, buyers=EDGE_CASE_TABLES["buyers"]
    )
    scores_with_refunds = sorted(tuples(predictions.cancellation_risk(spark, data_dir)))
    assert [row[4] for row in scores_with_refunds] == pytest.approx(
        [row[4] for row in scores]
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    segments_pdf = (
        predictions.customer_segments(spark, sample_dir).toArrow().to_pandas()
    )
    log_features = np.log1p(segments_pdf[["recency_days", "purchases", "net_tickets"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.purchases.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() > 0.97
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        < 0.3 * scaled_features.size
    )


@pytest.mark.parametrize("points", [1, 3, 5, 6])
def test_segment_count_matches_distinct_points_up_to_five(spark, points):
    tickets = [
        make_sale(1, n, "A", f"2024-12-{20 + n % points}") for n in range(2 * points)
    ]
    segments_df = segments.segment_customers(
        create_sales_df(spark, tickets), date(2024, 12, 31)
    )
    assignments = set(tuples(segments_df.select("recency_days", "segment")))
    assert len(assignments) == points
    assert {segment for _, segment in assignments} == set(range(1, min(points, 5) + 1))


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    visits_pdf = load_approved_sales(spark, sample_dir).dropna(
        subset=["customer_id", "destination"]
    )
    is_train = visits_pdf.purchase_date < JULY
    train_visits = visits_pdf[is_train].groupby("customer_id").destination.agg(set)
    holdout_visits = visits_pdf[~is_train].groupby("customer_id").destination.agg(set)
    visitor_counts = visits_pdf[is_train].groupby("destination").customer_id.nunique()
    popular_destinations = list(
        visitor_counts.sort_values(ascending=False, kind="stable").index
    )
    recommendations_df = predictions.destination_recommendations(spark, sample_dir)
    recs_by_customer = group_by(tuples(recommendations_df), lambda row: row[0])
    assert set(recs_by_customer) == set(train_visits.index)
    hits = baseline_hits = 0
    for customer in train_visits.index.intersection(holdout_visits.index):
        unvisited = [
            dest for dest in popular_destinations if dest not in train_visits[customer]
        ]
        hits += any(
            dest in holdout_visits[customer]
            for _, _, dest in recs_by_customer[customer]
        )
        baseline_hits += any(dest in holdout_visits[customer] for dest in unvisited[:5])
    assert hits > 1.2 * baseline_hits


def test_recommends_five_unvisited_destinations_or_all_remaining(
    spark, odd_dir, split_keys
):
    visits = {
        (t.customer_id, t.destination)
        for t in EDGE_CASE_TABLES["ticket_sales"]
        if t.sale_status == APPROVED and t.purchase_date and t.purchase_date < JULY
    }
    visits = {visit for visit in visits if None not in visit}
    destinations = {dest for _, dest in visits}
    recommendations_df = recommendations.recommend_destinations(
        tables.sales(spark, odd_dir), JULY, groups=3
    )
    recs_by_customer = group_by(sorted(tuples(recommendations_df)), lambda row: row[0])
    for customer, customer_visits in group_by(visits, lambda visit: visit[0]).items():
        unvisited = destinations - {dest for _, dest in customer_visits}
        recommended = {dest for _, _, dest in recs_by_customer[customer]}
        assert recommended <= unvisited and len(recommended) == min(5, len(unvisited))
        assert [row[1] for row in recs_by_customer[customer]] == list(
            range(1, len(recommended) + 1)
        )


def test_age_band_imputation_beats_majority_class_baseline(spark, sample_dir):
    imputed_pdf = (
        predictions.age_band_imputation(spark, sample_dir).toArrow().to_pandas()
    )
    holdout_pdf = imputed_pdf[imputed_pdf.held_out]
    baseline_accuracy = (
        holdout_pdf.known_band
        == imputed_pdf[~imputed_pdf.held_out].known_band.mode()[0]
    ).mean()
    assert (
        holdout_pdf.known_band == holdout_pdf.predicted_band
    ).mean() > baseline_accuracy + 0.15


def test_age_band_imputation_covers_every_buyer_without_holdout_leakage(
    spark, odd_dir, split_keys
):
    imputed_df = predictions.age_band_imputation(spark, odd_dir).drop("known_band")
    rows = tuples(imputed_df)
    matched_ids = {row[1] for row in EDGE_CASE_TABLES["ticket_sales"]} & {
        row[0] for row in EDGE_CASE_TABLES["buyers"]
    }
    assert sorted(row[0] for row in rows) == sorted(matched_ids - {None})
    assert {row[2] for row in rows} <= set(KNOWN_BANDS)

    is_holdout = col("customer_id") % 5 == 0
    perturbed_df = tables.customers(spark, odd_dir).withColumn(
        "age", col("age") + when(is_holdout, 25).otherwise(0)
    )
    reimputed_df = ages.impute_age_bands(
        tables.sales(spark, odd_dir), perturbed_df, is_holdout
    )
    assert to_multiset(reimputed_df.drop("known_band")) == to_multiset(imputed_df)


def test_forecast_beats_naive_last_week_baseline(spark, sample_dir):
    sales_pdf = load_approved_sales(spark, sample_dir).fillna(
        {"destination": "Não Informado"}
    )
    last_week_pdf = sales_pdf[
        sales_pdf.purchase_date.between(date(2024, 10, 28), date(2024, 11, 3))
    ]
    holdout_pdf = sales_pdf[
        sales_pdf.purchase_date.between(date(2024, 11, 4), date(2024, 12, 29))
    ]
    train_destinations = set(
        sales_pdf[sales_pdf.purchase_date < date(2024, 11, 4)].destination
    )
    forecast_pdf = (
        predictions.destination_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(forecast_pdf) == 8 * len(train_destinations)
    assert (
        forecast_pdf.actual_tickets.sum()
        == holdout_pdf.destination.isin(train_destinations).sum()
    )
    baseline = forecast_pdf.destination.map(
        last_week_pdf.destination.value_counts()
    ).fillna(0)
    squared_error = (
        (forecast_pdf.forecast_tickets - forecast_pdf.actual_tickets) ** 2
    ).sum()
    assert squared_error < 0.8 * ((baseline - forecast_pdf.actual_tickets) ** 2).sum()


def test_forecast_ignores_future_sales_and_keeps_inactive_destinations(spark):
    cutoff = date(2024, 11, 4)
    train_sales = [make_sale(1, 1, "A", "2024-11-03")] * 12 + [
        make_sale(1, 1, "A", "0001-01-01", to="quiet")
    ]
    holdout_sales = [
        make_sale(1, 1, "A", day)
        for day in ("2024-11-10", "2024-11-11", "2024-11-18", None)
    ]
    holdout_sales.append(make_sale(1, 1, "A", "2024-11-04", to="new"))
    assert sorted(
        tuples(
            demand.forecast_demand(
                create_sales_df(spark, train_sales + holdout_sales), cutoff, 2
            )
        )
    ) == [
        ("X", cutoff, 1, 2.0),
        ("X", date(2024, 11, 11), 1, 2.0),
        ("quiet", cutoff, 0, 0.0),
        ("quiet", date(2024, 11, 11), 0, 0.0),
    ]


def test_forecast_captures_yearly_seasonality():
    weekly_totals = {
        week: 20_000 if -52 <= week < -40 else 10_000 for week in range(-60, 0)
    }
    assert demand.forecast_totals(weekly_totals, 4)[1:] == pytest.approx(
        [20_000] * 3, rel=0.01
    )
