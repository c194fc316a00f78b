"""Feature-hashed text embeddings. They need no trained model and capture lexical rather than semantic similarity."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    flatten,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

# A word is a run of letters and digits in the lower-cased text.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# A word's weight is its length in characters, capped at this value.
FULL_WEIGHT_LENGTH = 10


def distinct_words(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(WORD_PATTERN), 0)
    )


def word_weight(word: Column) -> Column:
    return least(length(word), lit(FULL_WEIGHT_LENGTH))


def with_hashed_embedding(df: DataFrame, text_col: str, dimensions: int) -> DataFrame:
    """Set ``embedding`` to the L2-normalised vector of a text column's hashed words, or null if it has no words.

    Each distinct word counts once. Short words are down-weighted because they are the most common in any
    language. The vector depends only on its own text, so stored embeddings never go stale.
    """
    weighted_terms = transform(
        distinct_words(text_col), lambda word: array_repeat(word, word_weight(word))
    )
    terms_df = df.withColumn("terms", flatten(weighted_terms))
    weights_df = HashingTF(
        inputCol="terms", outputCol="weights", numFeatures=dimensions
    ).transform(terms_df)
    normalised_df = Normalizer(inputCol="weights", outputCol="direction").transform(
        weights_df
    )
    embedding = when(size("terms") > 0, vector_to_array("direction", "float32"))
    return normalised_df.withColumn("embedding", embedding).drop(
        "terms", "weights", "direction"
    )
