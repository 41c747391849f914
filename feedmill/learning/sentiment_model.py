"""Commit sentiment classifier trained on human ratings, which captures slang that lexicons miss."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from feedmill.functions.columns import let
from feedmill.functions.sentiment import LABELS, is_negated, words
from feedmill.learning.common import is_held_out
from feedmill.sources.tables import create_literal_df

_NUM_HASH_FEATURES = 2**16
# Weight of the empty placeholder that keeps a label in the model even if it has no training examples.
_PLACEHOLDER_WEIGHT = 1e-6


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into labelled training rows and all other rows; an invalid `sentiment` becomes null."""
    has_valid_label = col("sentiment").isin(*LABELS)
    cleaned = ratings.withColumn("sentiment", when(has_valid_label, col("sentiment")))
    is_train = isnotnull("sentiment") & ~is_held_out("label_id")
    return cleaned.filter(is_train), cleaned.filter(~is_train)


def train(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on hashed words in one pass. Save it with `save`, read it with `load`."""
    label = array_position(lit(list(LABELS)), col("sentiment")) - 1
    examples = train_df.select(
        _extract_terms().alias("terms"), label.alias("label"), lit(1.0).alias("weight")
    )
    placeholders = create_literal_df(
        train_df.sparkSession,
        [
            {"terms": [], "label": i, "weight": _PLACEHOLDER_WEIGHT}
            for i in range(len(LABELS))
        ],
        "terms array<string>, label bigint, weight double",
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight", smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(examples.union(placeholders))


def load(path: str) -> PipelineModel:
    """Load a model fitted by `train` and saved at `path`."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `predicted` label of each row's `message` and the model's `confidence` in it."""
    scored = model.transform(df.withColumn("terms", _extract_terms()))
    return scored.select(
        *df.columns,
        get(lit(list(LABELS)), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _extract_terms() -> Column:
    """Tokenize `message`, prefixing words shortly after a negation so they become distinct terms."""

    def mark_negations(tokens: Column) -> Column:
        def to_term(word: Column, index: Column) -> Column:
            return when(is_negated(tokens, index), concat(lit("not "), word)).otherwise(
                word
            )

        return transform(tokens, to_term)

    return let(words("message"), mark_negations)
