"""Classify product names by NCM chapter (the first two digits of the NCM code)."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    md5,
    mode,
    substring,
    transform,
    trim,
    when,
)

from carimbo.functions.text import is_known, tokenize
from carimbo.lines.conditions import has_classified_ncm
from carimbo.sources.scratch import materialize

# Tokens are hashed and there are at most 100 chapters, so model size is bounded regardless of data volume.
_NUM_FEATURES = 2**17

# Names are short and most hash buckets are empty, so the default smoothing of 1 would dominate the token counts.
_SMOOTHING = 0.01


def label_product_names(lines: DataFrame) -> DataFrame:
    """Label each product name with its most frequent chapter, holding out 3/16 for testing by name hash."""
    chapter = when(has_classified_ncm(), substring("produto_ncm", 1, 2))
    is_test = substring(md5("product_name"), 1, 1).isin("0", "1", "2")
    split = (
        when(col("chapter").isNull(), "unlabeled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return (
        lines.filter(is_known("produto_nome"))
        .groupBy(lower(trim("produto_nome")).alias("product_name"))
        .agg(mode(chapter, deterministic=True).alias("chapter"))
        .withColumn("data_split", split)
    )


def predict_chapters(lines: DataFrame) -> DataFrame:
    """Fit naive Bayes on the training split's tokens and add a ``predicted_chapter`` to every product name."""
    names = materialize(label_product_names(lines))
    # A name usually starts with the product type, so the first token is also added as a separate feature.
    tokens = tokenize("product_name")
    first_token = transform(
        F.slice(tokens, 1, 1), lambda token: concat(lit("^"), token)
    )
    tokenized = names.withColumn("tokens", concat(first_token, tokens))
    training = tokenized.filter(col("data_split") == "train")
    if training.isEmpty():
        return names.withColumn("predicted_chapter", lit(None).cast("string"))
    indexer = StringIndexer(inputCol="chapter", outputCol="label").fit(training)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""
    )
    model = Pipeline(stages=[hashing_tf, classifier]).fit(indexer.transform(training))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_chapter", labels=indexer.labels
    )
    return label_converter.transform(model.transform(tokenized)).select(
        *names.columns, "predicted_chapter"
    )
