"""Predict a ticket's class from its title and description."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
)

_NUM_HASH_FEATURES = 1 << 16


def _tokenize_ticket() -> Column:
    """Tokenize the full title and description. Title tokens count twice because they are the most informative."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}{3,}"), 0)

    title_tokens = tokenize(col("name"))
    return concat(
        title_tokens, title_tokens, array_distinct(tokenize(col("content")))
    ).alias("words")


def fit(labelled_tickets: DataFrame) -> PipelineModel:
    """Train a naive Bayes classifier for ``categoria``, which needs one pass over the text and no vocabulary."""
    train_df = labelled_tickets.select("categoria", _tokenize_ticket())
    if train_df.isEmpty():
        raise ValueError("there are no classified tickets to learn from")
    indexer = StringIndexer(
        inputCol="categoria", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    # Each task emits a full term-count vector per class, so limit the number of partitions.
    num_partitions = train_df.sparkSession.sparkContext.defaultParallelism * 4
    nb_model = NaiveBayes(smoothing=0.05).fit(
        hashing_tf.transform(indexer.transform(train_df)).coalesce(num_partitions)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labelsArray[0]
    )
    return PipelineModel([hashing_tf, nb_model, label_decoder])


def predict_ticket_class(tickets: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each ticket's current ``categoria`` and its ``predicted`` class."""
    scored = model.transform(tickets.select("id", "categoria", _tokenize_ticket()))
    return scored.select("id", "categoria", "predicted")
