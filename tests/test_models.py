"""Tests for model row coverage, accuracy on held-out data, and target leakage."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from salesfolio.expected import expected_sql
from salesfolio.models.categories import item_category_model
from salesfolio.models.forecast import spend_forecast
from salesfolio.models.lapse import account_lapse_risk
from salesfolio.models.learning import fit_ridge_blend
from salesfolio.models.quote_wins import quote_win_model
from salesfolio.models.recommendations import item_recommendations
from salesfolio.models.segments import account_segments
from tests.comparing import ask, assert_same_rows, expected, collect_records, values
from tests.messy import generate_messy_tables
from tests.warehouses import day, quote, sale

TODAY_SQL = "(SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1)"
HISTORY_JOIN_SQL = "fact_sales JOIN dim_customer USING (customer_key) JOIN dim_fiscaldates ON date_key = invoice_date_key"


@pytest.fixture(params=["messy", "sample"])
def warehouse(request, messy_source, sample_data):
    """Return a warehouse path and whether its data has learnable patterns. The messy data is random noise."""
    return (
        (messy_source, False)
        if request.param == "messy"
        else (str(sample_data / "sf0.1"), True)
    )


def collect_and_verify(result_df, source, sql) -> pd.DataFrame:
    """Assert that the result matches ``sql`` on the columns it selects, then return the full result in pandas."""
    actual_table = result_df.toArrow()
    expected_table = ask(source, sql)
    assert_same_rows(
        actual_table.select(expected_table.column_names).to_pylist(),
        expected_table.to_pylist(),
    )
    return actual_table.to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_known_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(25):
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances(points, centroids).argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segments_do_not_depend_on_partitioning(spark, sample_data, with_settings):
    source = str(sample_data / "sf0.01")
    baseline = values(account_segments(spark, source), "cust", "segment")
    with_settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert values(account_segments(spark, source), "cust", "segment") == baseline


def test_lapse_risk_outperforms_days_idle_baseline(spark, warehouse):
    source, has_patterns = warehouse
    sql = f"""SELECT cutoff, ship_to_id, min(cutoff - dt) FILTER (dt <= cutoff) AS days_idle,
                     if(cutoff < {TODAY_SQL}, NOT bool_or(dt BETWEEN cutoff + 1 AND cutoff + 91), NULL) AS lapsed
              FROM (SELECT *, unnest([{TODAY_SQL}, {TODAY_SQL} - 91]) AS cutoff FROM {HISTORY_JOIN_SQL})
              GROUP BY 1, 2 HAVING bool_or(dt BETWEEN cutoff - 363 AND cutoff)"""
    result = collect_and_verify(account_lapse_risk(spark, source), source, sql)
    assert result.risk.between(0, 1).all()
    if has_patterns:
        holdout = result.dropna().astype({"lapsed": bool})
        assert area_under_curve(holdout.risk, holdout.lapsed) > area_under_curve(
            holdout.days_idle, holdout.lapsed
        )


def test_forecast_outperforms_previous_month_baseline(spark, warehouse):
    source, has_patterns = warehouse
    month = "(SELECT date_fiscal_yyyymm::INT FROM dim_fiscaldates WHERE daily_flag = 1)"
    sql = f"""SELECT target::VARCHAR AS fiscal_month, ship_to_id,
                     if(target < {month}, coalesce(sum(extended_price) FILTER (sold = target), 0), NULL) AS actual
              FROM (SELECT *, date_fiscal_yyyymm::INT AS sold, unnest([{month}, {month} - 1]) AS target FROM {HISTORY_JOIN_SQL})
              GROUP BY target, ship_to_id HAVING min(sold) < target"""
    result = collect_and_verify(spend_forecast(spark, source), source, sql)
    assert np.isfinite(result.forecast).all()
    if has_patterns:
        baseline_sql = f"""SELECT ship_to_id, sum(extended_price)::DOUBLE AS previous
                     FROM {HISTORY_JOIN_SQL} WHERE date_fiscal_yyyymm::INT = {month} - 2 GROUP BY ALL"""
        holdout = (
            result.dropna()
            .astype({"actual": float})
            .merge(ask(source, baseline_sql).to_pandas(), how="left")
            .fillna(0)
        )
        assert (holdout.forecast - holdout.actual).abs().sum() < (
            holdout.previous - holdout.actual
        ).abs().sum()
        assert holdout.forecast.sum() == pytest.approx(holdout.actual.sum(), rel=0.25)


def test_ridge_blend_fits_with_only_six_rows(spark):
    train_df = spark.range(1, 7).selectExpr(
        "1000D * id AS a", "900D * (id % 3) AS b", "2 * a - b AS actual"
    )
    blend = fit_ridge_blend(train_df, ["a", "b"], "actual")
    assert train_df.selectExpr(f"max(abs(({blend}) / actual - 1))").first()[0] < 0.01


def test_recommendations_exclude_purchased_items_and_outperform_popularity_baseline(
    spark, warehouse
):
    source, has_patterns = warehouse
    sql = f"""SELECT DISTINCT ship_to_id, item_id, dt <= {TODAY_SQL} - 91 AS in_training
              FROM {HISTORY_JOIN_SQL} WHERE item_id IS NOT NULL AND qty_shipped > 0 AND dt <= {TODAY_SQL}"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for row in ask(source, sql).to_pylist():
        (train_items if row["in_training"] else holdout_items)[row["ship_to_id"]].add(
            row["item_id"]
        )
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    for row in sorted(
        collect_records(item_recommendations(spark, source)), key=lambda row: row["r"]
    ):
        recommendations[row["ship_to_id"]].append(row)
    assert recommendations.keys() == {
        account
        for account, items in train_items.items()
        if len(items) < len(buyer_counts)
    }
    for account, rows in recommendations.items():
        items = {
            row["item_id"] for row in rows if row["item_id"] in buyer_counts
        } - train_items[account]
        assert (
            len(items)
            == len(rows)
            == min(10, len(buyer_counts) - len(train_items[account]))
        )
        assert [
            row["r"] for row in sorted(rows, key=lambda row: -row["score"])
        ] == list(range(1, len(rows) + 1))
        assert all(
            row["bought_later"] == (row["item_id"] in holdout_items[account])
            for row in rows
        )
    if has_patterns:
        popular_items = sorted(
            buyer_counts, key=lambda item: (-buyer_counts[item], item)
        )
        baseline = {
            account: list(
                islice((i for i in popular_items if i not in train_items[account]), 10)
            )
            for account in train_items
        }
        hits = sum(
            row["bought_later"] for rows in recommendations.values() for row in rows
        )
        assert hits > sum(
            len(holdout_items[account].intersection(items))
            for account, items in baseline.items()
        )


def test_recommends_remaining_items_when_account_has_purchased_nearly_all(
    spark, source_with
):
    lines = [sale(1, 200, item_id=f"item{n}") for n in range(30)] + [
        sale(1, 200, item_id="rare", customer_key=2)
    ]
    recommendations = values(
        item_recommendations(spark, source_with(fact_sales=lines)),
        "ship_to_id",
        "item_id",
    )
    assert recommendations[0] == ("AAAAA000", "rare")
    assert [account for account, _ in recommendations[1:]] == ["BBBBB000"] * 10


def test_quote_win_model_outperforms_overall_win_rate_baseline(spark, warehouse):
    source, has_patterns = warehouse
    quotes = f"(SELECT *, {TODAY_SQL} - quoted AS age FROM ({expected_sql('quote_conversion')}))"
    sql = f"SELECT order_no, quoted, if(age >= 90, won, NULL) AS won FROM {quotes} WHERE age < 270"
    result = collect_and_verify(quote_win_model(spark, source), source, sql)
    assert result.win_chance.between(0, 1, inclusive="neither").all()
    if has_patterns:
        win_rate = ask(source, f"SELECT avg(won::INT) FROM {quotes} WHERE age >= 360")[
            0
        ][0].as_py()
        holdout = result.dropna().astype({"won": bool})
        model_log_loss, baseline_log_loss = (
            -np.log(np.where(holdout.won, p, 1 - p)).mean()
            for p in (holdout.win_chance, win_rate)
        )
        assert model_log_loss < baseline_log_loss


def test_category_model_outperforms_majority_class_baseline(spark, warehouse):
    source, has_patterns = warehouse
    sql = """SELECT item_key, known_cat, item_key % 5 = 0 AS held_out, coalesce(trim(item_desc, ' '), '') = '' AS blank
             FROM dim_item LEFT JOIN (
                 SELECT item_key, cat AS known_cat FROM fact_sales JOIN dim_productgroup USING (product_group_key)
                 WHERE cat <> '0' GROUP BY item_key, cat
                 QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY count(*) DESC, cat) = 1
             ) USING (item_key)"""
    result = collect_and_verify(
        item_category_model(spark, source).selectExpr(
            "*", "suggested_cat IS NULL AS blank"
        ),
        source,
        sql,
    )
    if has_patterns:
        majority_class = result[~result.held_out].known_cat.mode()[0]
        holdout = result[result.held_out].dropna()
        assert (holdout.suggested_cat == holdout.known_cat).mean() > 2 * (
            holdout.known_cat == majority_class
        ).mean()


@pytest.mark.parametrize(
    ("model", "back_test", "key", "score", "first_unseen_day"),
    [
        (account_lapse_risk, f"cutoff = '{day(91)}'", "ship_to_id", "risk", 90),
        (spend_forecast, "fiscal_month = '202403'", "ship_to_id", "forecast", 52),
        (quote_win_model, "true", "order_no", "win_chance", 269),
    ],
)
def test_future_invoices_do_not_leak_into_predictions(
    spark, source_with, model, back_test, key, score, first_unseen_day
):
    tables = generate_messy_tables()
    # Add a long-lapsed account so that the training data contains both classes.
    tables["fact_sales"].append(sale(5, 300, customer_key=40))
    scores_before = dict(
        values(model(spark, source_with(**tables)).where(back_test), key, score)
    )
    tables["fact_sales"] += [
        sale(5000, days_ago, customer_key=number % 42, order_no=f"O{number}")
        for number in range(450, 750)
        for days_ago in (first_unseen_day, 1)
    ]
    scores_after = dict(
        values(model(spark, source_with(**tables)).where(back_test), key, score)
    )
    assert len(set(scores_before.values())) > 1
    assert scores_after == pytest.approx(scores_before)


def test_models_handle_single_sale(spark, source_with):
    source = source_with(fact_sales=[sale(35, 30)], fact_orders=[quote(1)])
    assert values(account_segments(spark, source)) == [("AAAAA000", 0, 0.0)]
    assert values(account_lapse_risk(spark, source), "days_idle", "risk") == [(30, 0.5)]
    assert values(spend_forecast(spark, source), "actual", "forecast") == [(None, 28.0)]
    assert values(quote_win_model(spark, source), "won", "win_chance") == [(None, 0.5)]
    assert values(item_category_model(spark, source), "suggested_cat") == [("FIX",)]
    assert item_recommendations(spark, source).isEmpty()
