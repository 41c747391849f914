"""Shared utilities for supervised models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

HOLDOUT_MODULUS = 5


def is_held_out(key_column: str) -> Column:
    """True for the deterministic 20% of examples held out from training for evaluation."""
    return col(key_column) % HOLDOUT_MODULUS == 0


def evaluate_accuracy(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return one row with the labelled example count, accuracy and majority-class share."""
    class_counts = (
        predictions.filter(isnotnull(label_column))
        .groupBy(label_column)
        .agg(
            count("*").alias("n"),
            count_if(col(label_column) == col(prediction_column)).alias("correct"),
        )
    )
    return class_counts.agg(
        coalesce(F.sum("n"), lit(0)).alias("examples"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )
