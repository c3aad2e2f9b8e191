"""Tests for the ML models against NumPy reference results and on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from bankmart.analytics.rfm import compute_rfm_metrics
from bankmart.models import amounts, inactivity, queries, segments
from bankmart.sources.tables import MART_TRANSACTIONS, STAGED_TRANSACTIONS, read_table
from tests import builders
from tests.comparison import assert_rows, collect_rows

TEST_START_DATE = date(2024, 2, 1)
CUTOFF = date(2023, 4, 1)


def load(data_dir, table):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return pdf.assign(day=pd.to_datetime(pdf.transaction_date))


def create_data_dir(df, table, folder):
    df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def signed_log(values):
    return np.sign(values) * np.log1p(np.abs(values))


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def test_amount_model_matches_least_squares_fit(spark, sample_dir, tmp_path):
    pdf = load(sample_dir, STAGED_TRANSACTIONS)
    dob = pd.to_datetime(pdf.customer_dob)
    pdf["age"] = pdf.day.dt.year - dob.dt.year + 100 * (dob >= pdf.day)
    pdf = pdf.query(
        "18 <= age <= 100 & gender in ['M', 'F'] & amount > 0 & account_balance >= 0"
    )
    features = np.column_stack(
        [np.ones(len(pdf)), pdf.age, np.log1p(pdf.account_balance), pdf.gender == "F"]
    )
    label = np.log(pdf.amount.to_numpy())
    is_train = (pdf.day < pd.Timestamp(TEST_START_DATE)).to_numpy()
    coefficients = np.linalg.lstsq(features[is_train], label[is_train])[0]
    predictions = features[~is_train] @ coefficients, label[is_train].mean()
    errors = [rmse(prediction - label[~is_train]) for prediction in predictions]

    path = str(tmp_path / "model")
    result_df = queries.fit_amount_by_age(spark, sample_dir, model_path=path)
    assert_rows(
        result_df, [(is_train.sum(), (~is_train).sum(), *coefficients, *errors)]
    )
    assert errors[0] < errors[1]
    assert PipelineModel.load(path).stages[-1].intercept == pytest.approx(
        coefficients[0]
    )


@pytest.mark.parametrize(
    "records",
    [
        [{}],
        [{"amount": 10.0}, {"amount": 1000.0}],
        [{"amount": 10.0}, {"amount": 70.0, "gender": "M", "account_balance": 9.0}],
        [
            {"amount": 2.0**n, "customer_dob": date(1990 - n * n, 1, 1)}
            for n in range(5)
        ],
    ],
    ids=["one row", "constant features", "collinear features", "one varying feature"],
)
def test_underdetermined_fit_matches_least_squares_predictions(
    spark, tmp_path, records
):
    staged_df = builders.staged(spark, *records)
    fit = amounts.fit_and_test(
        staged_df, TEST_START_DATE, str(tmp_path / "model")
    ).first()
    pdf = amounts.build_amount_examples(staged_df).toPandas()
    features = np.column_stack(
        [np.ones(len(pdf)), pdf.age, pdf.log_balance, pdf.is_female]
    )
    predictions = features @ [
        fit.intercept,
        fit.age_coef,
        fit.balance_coef,
        fit.female_coef,
    ]
    assert predictions == pytest.approx(
        features @ np.linalg.lstsq(features, pdf.log_amount)[0], abs=1e-6
    )
    assert (fit.test_rows, fit.test_rmse, fit.baseline_rmse) == (0, None, None)


def test_amount_coefficients_and_metrics_are_null_without_training_rows(
    spark, tmp_path
):
    staged_df = builders.staged(
        spark, {"transaction_date": TEST_START_DATE}, {"amount": 0.0}
    )
    result_df = amounts.fit_and_test(
        staged_df, TEST_START_DATE, str(tmp_path / "model")
    )
    assert_rows(result_df, [(0, 1, *[None] * 6)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segments_converge_with_inertia_no_worse_than_spending_quintiles(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    path = str(tmp_path / "segmentation.json")
    result_df = queries.segment_customers(spark, data_dir, path)
    pdf = result_df.toPandas().sort_values(
        ["total_amount", "customer_id"], ignore_index=True
    )
    assert sorted(pdf.customer_id) == sorted(
        set(load(data_dir, MART_TRANSACTIONS).customer_id)
    )
    assert set(pdf.segment) == set(range(5))

    log_spending = np.log1p(pdf.total_amount.clip(0))
    features = [pdf.recency_days, np.log(pdf.transaction_count), log_spending]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis=1,
    )
    centroids = points.groupby(pdf.segment).mean().to_numpy()
    nearest = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == pdf.segment) >= 0.97

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(pdf.segment) <= compute_inertia(pdf.index * 5 // len(pdf))
    loaded_model = segments.Segmentation.load(spark, path)
    assert_rows(loaded_model.assign(result_df.drop("segment")), collect_rows(result_df))


@pytest.mark.parametrize(
    ("totals", "used"),
    [
        ([], 0),
        ([5.0] * 9, 1),
        ([5.0, 5.0, 7.0, -1.0], 3),
        ([1.0] * 500 + [1.01, 1.1, 9.0, 1e12], 5),
    ],
    ids=["nobody", "all alike", "three points", "five points of unequal weight"],
)
def test_assigns_one_segment_per_distinct_point_up_to_segment_limit(
    spark, totals, used
):
    rows = [{"customer_id": f"C{i}", "amount": total} for i, total in enumerate(totals)]
    rfm_df = compute_rfm_metrics(builders.transactions(spark, *rows))
    segmented_df = (
        segments.fit_segments(rfm_df).assign(rfm_df).select("total_amount", "segment")
    )
    assert sorted(segment for _, segment in segmented_df.distinct().collect()) == list(
        range(used)
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_inactivity_model_outperforms_recency_baseline(spark, sample_dir, tmp_path):
    path = str(tmp_path / "model")
    result_pdf = queries.predict_inactive_customers(
        spark, sample_dir, model_path=path
    ).toPandas()
    result_pdf = result_pdf.set_index("customer_id").sort_index()

    pdf = load(sample_dir, MART_TRANSACTIONS)
    cutoff = pd.Timestamp(CUTOFF)
    recency = (cutoff - pdf[pdf.day < cutoff].groupby("customer_id").day.max()).dt.days
    returning_ids = pdf[pdf.day.between(cutoff, "2023-06-30")].customer_id
    assert result_pdf.recency_days.to_dict() == recency.to_dict()
    assert list(result_pdf.inactive) == list(~result_pdf.index.isin(returning_ids))

    baseline_auc = roc_auc(result_pdf.recency_days, result_pdf.inactive)
    assert roc_auc(result_pdf.probability, result_pdf.inactive) > baseline_auc
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf.inactive.mean(), abs=0.1
    )

    features_df = inactivity.build_customer_features(
        read_table(spark, sample_dir, MART_TRANSACTIONS), CUTOFF
    )
    probability_col = inactivity.InactivityModel.load(spark, path).probability()
    assert_rows(
        features_df.select("customer_id", probability_col),
        result_pdf.probability.items(),
    )


def test_future_data_does_not_leak_into_predictions(spark, odd_dir, tmp_path):
    transactions_df = read_table(spark, odd_dir, MART_TRANSACTIONS)
    history_df = transactions_df.where(transactions_df.transaction_date < CUTOFF)
    with_future_df, without_future_df = (
        queries.predict_inactive_customers(spark, folder).select(
            "customer_id", "probability"
        )
        for folder in (
            odd_dir,
            create_data_dir(history_df, MART_TRANSACTIONS, tmp_path),
        )
    )
    assert_rows(with_future_df, collect_rows(without_future_df))


def test_training_cutoff_skips_sparse_quarter(spark):
    days = [date(2022, month, day) for month in (5, 8, 11) for day in (1, 2, 3)]
    days.append(date(2023, 2, 1))
    transactions_df = builders.transactions(
        spark, *({"transaction_date": day} for day in days)
    )
    assert inactivity.find_training_cutoff(transactions_df, CUTOFF) == date(2022, 10, 1)


@pytest.mark.parametrize(
    "first_month", [1, 12], ids=["no earlier outcome", "one outcome only"]
)
def test_insufficient_history_falls_back_to_recency_ranking(
    spark, tmp_path, caplog, first_month
):
    first_day = date(2023 if first_month == 1 else 2022, first_month, 5)
    rows = [
        {"customer_id": customer_id, "transaction_date": day}
        for customer_id, last_day in (
            ("QUIET", date(2023, 1, 9)),
            ("BUSY", date(2023, 3, 30)),
        )
        for day in (first_day, last_day)
    ]
    transactions_df = builders.transactions(spark, *rows)
    result_df = inactivity.predict_inactivity(
        transactions_df, CUTOFF, str(tmp_path / "model")
    )
    probabilities = dict(collect_rows(result_df.select("customer_id", "probability")))
    assert 0 <= probabilities["BUSY"] < probabilities["QUIET"] <= 1
    assert "too little history" in caplog.text
    loaded_model = inactivity.InactivityModel.load(spark, str(tmp_path / "model"))
    features_df = inactivity.build_customer_features(transactions_df, CUTOFF)
    scored_df = features_df.select("customer_id", loaded_model.probability())
    assert not loaded_model.learned
    assert_rows(scored_df, [("BUSY", 3 / 95), ("QUIET", 83 / 175)])


def test_balance_estimates_outperform_median_on_held_out_rows(
    spark, sample_dir, caplog
):
    pdf = load(sample_dir, STAGED_TRANSACTIONS)
    is_train = pdf.account_balance.notna() & (pdf.day < pd.Timestamp(TEST_START_DATE))
    with caplog.at_level("INFO", "bankmart"):
        result_pdf = queries.impute_missing_balance(spark, sample_dir).toPandas()
    assert sorted(result_pdf.arrival_id) == sorted(pdf[~is_train].arrival_id)
    assert np.isfinite(result_pdf.estimated_balance).all()

    actual = signed_log(result_pdf.account_balance)
    model_mae = (signed_log(result_pdf.estimated_balance) - actual).abs().mean()
    baseline_mae = (
        (signed_log(pdf[is_train].account_balance.median()) - actual).abs().mean()
    )
    assert model_mae < 0.7 * baseline_mae
    assert caplog.records[-1].args == pytest.approx(
        (actual.count(), model_mae, baseline_mae)
    )


def test_held_out_balances_do_not_leak_into_estimates(spark, odd_dir, tmp_path):
    staged_df = read_table(spark, odd_dir, STAGED_TRANSACTIONS)
    split_date = date(2023, 1, 1)
    factor = 1 + 99 * (staged_df.transaction_date >= split_date).cast("int")
    altered_df = staged_df.withColumn(
        "account_balance", staged_df.account_balance * factor
    )
    before_df, after_df = (
        queries.impute_missing_balance(spark, folder, split_date).drop(
            "account_balance"
        )
        for folder in (
            odd_dir,
            create_data_dir(altered_df, STAGED_TRANSACTIONS, tmp_path),
        )
    )
    assert np.isfinite(before_df.toPandas().estimated_balance).all()
    assert_rows(after_df, collect_rows(before_df))


def test_balance_estimates_are_null_without_training_rows(spark, tmp_path):
    staged_df = builders.staged(
        spark, {"transaction_date": TEST_START_DATE}, {"account_balance": None}
    )
    data_dir = create_data_dir(staged_df, STAGED_TRANSACTIONS, tmp_path)
    result_df = queries.impute_missing_balance(spark, data_dir)
    assert_rows(result_df, [(0, 500.0, None), (1, None, None)])
