"""Logistic regression scored with native column expressions, and ROC AUC evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordered import with_running_totals
from tallyframe.sources.workspace import eager_checkpoint

# Task completion order affects the last digits of the coefficients, so round for reproducibility.
COEFFICIENT_PLACES = 4


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on a 0/1 label and return a probability expression over the features.

    L2 regularization scales inversely with row count, so it stabilizes small samples and is
    negligible for large ones. Unless both classes are present, returns the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(labelCol=label_col, regParam=2 / num_rows, tol=1e-5).fit(
        assembled_df
    )
    log_odds = F.lit(round(model.intercept, COEFFICIENT_PLACES))
    for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True):
        log_odds += F.col(name) * round(float(weight), COEFFICIENT_PLACES)
    return 1 / (1 + F.exp(-log_odds))


def compute_roc_auc(
    df: DataFrame, label_col: str, rankings: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each named score, returning `ranking`, class counts and `auc`.

    Higher scores should indicate label 1. Ties count as half, and null scores rank lowest.
    """
    scores = df.select(
        label_col,
        *[score.cast("double").alias(name) for name, score in rankings.items()]
    )
    counts_by_score = eager_checkpoint(
        scores.unpivot(label_col, list(rankings), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
        )
    )
    cumulative_counts = with_running_totals(
        counts_by_score, ["score"], {"negatives": "negatives"}, ["ranking"]
    )
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    fraction_below = F.try_divide(negatives_below, "total_negatives")
    return cumulative_counts.groupBy("ranking").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            F.sum(F.col("positives") * fraction_below), F.sum("positives")
        ).alias("auc"),
    )
