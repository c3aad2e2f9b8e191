"""Linear regression of log transaction amount on customer age, balance and gender."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, log, log1p, sqrt

from bankmart import schema
from bankmart.functions.columns import double
from bankmart.maintenance.staged import with_plausible_age

# Maps each feature to the output column for its coefficient.
_FEATURE_COEF_COLUMNS = {
    "age": "age_coef",
    "log_balance": "balance_coef",
    "is_female": "female_coef",
}


def build_amount_examples(staged_df: DataFrame) -> DataFrame:
    """Filter to records valid for the model and add the features and ``log_amount`` label."""
    valid_df = with_plausible_age(staged_df).filter(
        col("gender").isin(*schema.GENDERS)
        & (col("amount") > 0)
        & (col("account_balance") >= 0)
    )
    return valid_df.withColumns(
        {
            "log_balance": log1p("account_balance"),
            "is_female": (col("gender") == "F").cast("double"),
            "log_amount": log("amount"),
        }
    )


def fit_amount_model(examples_df: DataFrame) -> PipelineModel:
    """Fit ordinary least squares in a single pass using the normal equation solver."""
    # The tolerance matters only when the features are collinear and the solver has to iterate.
    regression = LinearRegression(
        labelCol="log_amount", solver="normal", tol=1e-14, maxIter=1000
    )
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_COEF_COLUMNS), outputCol="features"
    )
    return Pipeline(stages=[assembler, regression]).fit(examples_df)


def fit_and_test(staged_df: DataFrame, test_from: date, model_path: str) -> DataFrame:
    """Train on records before ``test_from``, save the model and evaluate it on the rest.

    Returns one row with the coefficients, the test RMSE and the baseline RMSE of always predicting
    the training mean. With no training records, no model is fitted and these values are null.
    """
    examples_df = build_amount_examples(staged_df)
    is_training = col("transaction_date") < test_from
    train_df = examples_df.filter(is_training)
    test_df = examples_df.filter(~is_training)
    train_rows, train_mean = train_df.agg(count("*"), avg("log_amount")).first()

    coefficients = dict.fromkeys(["intercept", *_FEATURE_COEF_COLUMNS.values()])
    predictions_df = test_df.withColumn("prediction", double(None))
    if train_rows:
        model = fit_amount_model(train_df)
        model.save(model_path)
        lr_model = model.stages[-1]
        weights = lr_model.coefficients.toArray().tolist()
        coefficients = dict(zip(coefficients, [lr_model.intercept, *weights]))
        predictions_df = model.transform(test_df)

    return predictions_df.agg(
        lit(train_rows).cast("bigint").alias("train_rows"),
        count("*").alias("test_rows"),
        *(double(value).alias(name) for name, value in coefficients.items()),
        _rmse(col("prediction")).alias("test_rmse"),
        _rmse(double(train_mean)).alias("baseline_rmse"),
    )


def _rmse(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("log_amount")) ** 2))
