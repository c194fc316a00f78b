"""Reject documents whose statistics are outliers for their language and source.

Each text is mapped to a feature vector of transformed statistics. The mean and covariance of the inliers are
estimated by the minimum covariance determinant (Rousseeuw and Van Driessen, 1999). It uses the most tightly
clustered half of the documents, so even a large fraction of low-quality text does not inflate the estimate.
A document is rejected when its Mahalanobis distance from that estimate is large.

That half is found by concentration steps over all documents. In each step, Spark computes every
document's distance from the current estimate and sums the moments of the vectors in narrow distance
bands. The innermost bands give the next estimate. The sums use partial aggregation, so a source
that holds most of the corpus does not cause skew.

Estimates from small groups are unreliable, so each source's estimate is shrunk toward its language's, and each
language's toward the corpus's. Shrinkage decreases as a group grows, so the same rule applies to all group sizes.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    size,
    sqrt,
    to_json,
    when,
    zip_with,
)

from tallyglass.llm.arrays import set_default_arrow_batch_size, rolling_hashes
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    repartition_if_small,
)
from tallyglass.sources.storage import ensure_checkpoint_dir

MIN_WORDS = 20
REPEAT_WINDOW, MOST_REPEATED_PERCENT = 8, 30
SYMBOLS = b"#*$%&|<>"

# The features of the vector, each with a minimum standard deviation that regularizes the covariance.
# Most documents have no symbols or repetition at all, which would otherwise make the covariance singular.
TOLERANCES = {
    "word_length": 0.06,
    "symbols": 0.025,
    "capitals": 0.05,
    "other_signs": 0.06,
    "duplicate_lines": 0.18,
    "repeated_words": 0.18,
    "doubled_words": 0.06,
}
# Texts with fewer words have noisier statistics, so their squared distance is scaled down proportionally.
STEADY_WORDS = 100
# Weight of the parent group's estimate during shrinkage, as an equivalent number of documents.
PRIOR_DOCUMENTS = 10
# An estimate has converged when a step reduces its determinant by less than roughly this fraction.
CONVERGENCE_TOLERANCE = 0.01

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNT_COLUMNS = (
    *_BASE_COUNT_COLUMNS,
    "n_lines",
    "n_capitals",
    "n_other_signs",
    "n_doubled_words",
)
_UPPERCASE_BYTES = string.ascii_uppercase.encode()
_OTHER_SYMBOLS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.whitespace).encode() + SYMBOLS
)
_CONTINUATIONS_AND_SPACES = bytes(range(0x80, 0xC0)) + string.whitespace.encode()
_NUM_FEATURES = len(TOLERANCES)
_FEATURE_PAIRS = list(combinations_with_replacement(range(_NUM_FEATURES), 2))
_BANDS_PER_LOG_UNIT = 40


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the counts listed in ``_COUNT_COLUMNS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int32, len(words)
    )
    window_hashes = rolling_hashes(word_ids, REPEAT_WINDOW)
    n_repeat_words = 0
    if not np.diff(np.sort(window_hashes)).all():
        _, inverse, occurrences = np.unique(
            window_hashes, return_inverse=True, return_counts=True
        )
        n_repeat_words = (
            REPEAT_WINDOW
            + np.minimum(
                np.diff(np.flatnonzero(occurrences[inverse] > 1)), REPEAT_WINDOW
            ).sum()
        )

    n_symbols, n_capitals, n_other_signs, n_ignored_bytes = (
        len(text) - len(text.translate(None, byte_class))
        for byte_class in (
            SYMBOLS,
            _UPPERCASE_BYTES,
            _OTHER_SYMBOLS,
            _CONTINUATIONS_AND_SPACES,
        )
    )
    base_counts = (
        len(words),
        len(text) - n_ignored_bytes,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        *base_counts,
        len(lines),
        n_capitals,
        n_other_signs,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute each row's text counts and ``base_failed`` flag (under 20 words, or over 30% of them repeated).

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts the words in 8-grams that occur more than once in the text.
    """
    set_default_arrow_batch_size(docs.sparkSession)

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                _compute_text_counts(text.as_py() or b"") for text in batch["text"]
            ]
            columns = np.array(counts, np.int64).reshape(-1, len(_COUNT_COLUMNS)).T
            passthrough = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch({**passthrough, **dict(zip(_COUNT_COLUMNS, columns))})

    too_repetitive = 100 * col("n_repeat_words") > MOST_REPEATED_PERCENT * col(
        "n_words"
    )
    return (
        repartition_if_small(
            docs.select(
                col("doc_id").cast("bigint"),
                "lang",
                "source",
                col("text").cast("binary"),
            )
        )
        .mapInArrow(
            compute_batch_counts,
            "doc_id bigint, lang string, source string, "
            + ", ".join(f"{n} bigint" for n in _COUNT_COLUMNS),
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _feature_vector() -> Column:
    """Build the feature vector. Log and arcsine square root transforms stabilize variance and approximate normality."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(col(numerator) / greatest(denominator, lit(1))))

    features = {
        "word_length": log1p(col("word_chars") / greatest("n_words", lit(1))),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "other_signs": arcsine_ratio("n_other_signs", "word_chars"),
        "duplicate_lines": arcsine_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
        "doubled_words": arcsine_ratio("n_doubled_words", "n_words"),
    }
    return array(*[features[name] for name in TOLERANCES])


def _squared_mahalanobis_distance(
    centre: str = "centre", precision: str = "precision"
) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, given a centre and a precision matrix's upper triangle."""
    deviations = [col("vector")[i] - col(centre)[i] for i in range(_NUM_FEATURES)]
    terms = [
        (1 if i == j else 2) * col(precision)[n] * deviations[i] * deviations[j]
        for n, (i, j) in enumerate(_FEATURE_PAIRS)
    ]
    return greatest(reduce(add, terms), lit(0.0))


def _chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom using its power series."""
    terms = (
        math.exp((dof / 2 + n) * math.log(x / 2) - math.lgamma(dof / 2 + n + 1))
        for n in range(80)
    )
    return math.exp(-x / 2) * sum(terms)


def consistency_factor(support_fraction: float) -> float:
    """Return the ratio of a normal sample's covariance to that of its innermost ``support_fraction``."""
    low, high = 0.0, 60.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, _NUM_FEATURES) < support_fraction
            else (low, middle)
        )
    return support_fraction / _chi_square_cdf(high, _NUM_FEATURES + 2)


def _concentration_step(
    bands: pa.Table, support_fraction: float, factor: float
) -> pa.Table:
    """Compute the next estimate from a population's innermost bands. The boundary band gets a fractional weight."""
    bands = bands.sort_by("band")
    counts = bands["n"].to_numpy()
    support_size = support_fraction * counts.sum()
    weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    moments = weights @ np.array(bands["sums"].to_pylist()) / support_size

    centre = moments[:_NUM_FEATURES]
    upper_indices = np.triu_indices(_NUM_FEATURES)
    second_moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
        _NUM_FEATURES:
    ]
    covariance = factor * (second_moments - np.outer(centre, centre)) + np.diag(
        np.square(list(TOLERANCES.values()))
    )
    log_determinant = np.linalg.slogdet(covariance)[1]
    return pa.table(
        {
            "population": bands["population"][:1],
            "n": [counts.sum()],
            "centre": [centre.tolist()],
            "precision": [np.linalg.inv(covariance)[upper_indices].tolist()],
            "log_determinant": [log_determinant],
            "gain": [bands["log_determinant"][0].as_py() - log_determinant],
        }
    )


def _broadcast_if_small(estimates: DataFrame, count: int) -> DataFrame:
    """Broadcast the estimates if small. Otherwise hint a sort-merge join, where AQE handles skew if they are materialized."""
    is_small = count <= int(
        estimates.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    return estimates.hint("broadcast" if is_small else "merge")


def fit_robust_estimates(
    vectors: DataFrame, support_fraction: float = 0.5
) -> DataFrame:
    """Fit a robust ``centre`` and ``precision`` of ``vector`` for each ``population``, along with its row count ``n``.

    Iteration starts from the medians, and each population is updated until its own estimate converges.
    Convergence is guaranteed because the tolerances give the determinant a lower bound.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    features = [col("vector")[i] for i in range(_NUM_FEATURES)]
    tolerances = list(TOLERANCES.values())
    # Round to bound the number of distinct values that each median has to count.
    medians = [
        expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY rint(100 * vector[{i}]))")
        for i in range(_NUM_FEATURES)
    ]
    unconverged = (
        vectors.groupBy("population")
        .agg(array(*[median / 100 for median in medians]).alias("centre"))
        .withColumn(
            "precision",
            lit([tolerances[i] ** -2 if i == j else 0.0 for i, j in _FEATURE_PAIRS]),
        )
        .withColumn("log_determinant", lit(math.inf))
        .checkpoint()
    )
    factor = consistency_factor(support_fraction)
    moment_sums = array(
        *[
            F.sum(moment)
            for moment in [
                *features,
                *[features[i] * features[j] for i, j in _FEATURE_PAIRS],
            ]
        ]
    )
    band = floor(_BANDS_PER_LOG_UNIT * log1p(_squared_mahalanobis_distance()))

    converged = []
    while (n_unconverged := unconverged.count()) or not converged:
        estimates = (
            vectors.join(_broadcast_if_small(unconverged, n_unconverged), "population")
            .groupBy("population", "log_determinant", band.alias("band"))
            .agg(F.count("*").alias("n"), moment_sums.alias("sums"))
            .groupBy("population")
            .applyInArrow(
                lambda bands: _concentration_step(bands, support_fraction, factor),
                "population string, n bigint, centre array<double>, precision array<double>, "
                "log_determinant double, gain double",
            )
            .checkpoint()
        )
        unconverged = estimates.filter(col("gain") > CONVERGENCE_TOLERANCE)
        converged.append(estimates.filter(col("gain") <= CONVERGENCE_TOLERANCE))
    return reduce(DataFrame.unionByName, converged).select(
        "population", "centre", "precision", "n"
    )


def _shrink_estimates(estimates: DataFrame, parent_estimates: DataFrame) -> DataFrame:
    """Shrink each estimate toward its ``parent`` population's, which is retained in the ``wider_*`` columns."""
    weight = col("n") / (col("n") + PRIOR_DOCUMENTS)
    columns = ("centre", "precision")
    parents = parent_estimates.select(
        col("population").alias("parent"),
        *[col(name).alias(f"wider_{name}") for name in columns],
    )
    return estimates.join(parents, "parent").withColumns(
        {
            name: zip_with(
                name,
                f"wider_{name}",
                lambda value, prior: prior + weight * (value - prior),
            )
            for name in columns
        }
    )


def evaluate_quality(
    docs: DataFrame, max_distance: float = 7.0, max_language_distance: float = math.inf
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, ``distance`` and ``language_distance``.

    A row is kept when it passes the base rules and neither distance exceeds its threshold. ``distance`` is measured
    against the rows of its ``lang`` and ``source`` that pass the base rules, and ``language_distance`` against those
    of its language. A large, uniformly low-quality source sets its own baseline, so only the latter detects it.

    A null language or source forms its own group. A null or empty text has no words, fails the base rules, and has
    null distances. Long texts are not truncated. Duplicate rows are all counted, rows with equal distances get
    the same result, other columns are ignored, and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    statistics = (
        compute_text_statistics(docs)
        .withColumn("vector", _feature_vector())
        .checkpoint()
    )
    population_keys = [
        to_json(array("lang", "source")),
        to_json(array("lang")),
        lit("[]"),
    ]
    vectors = statistics.filter(~col("base_failed")).select(
        explode(array(*population_keys)).alias("population"), "vector"
    )

    key = from_json("population", "array<string>")
    fitted = fit_robust_estimates(vectors).withColumn(
        "parent", to_json(F.filter(key, lambda _, i: i + 1 < size(key)))
    )
    level_counts = dict(fitted.groupBy(size(key)).count().collect())
    estimates = fitted.filter(size(key) == 0)
    for level in (1, 2):
        estimates = _shrink_estimates(
            fitted.filter(size(key) == level),
            _broadcast_if_small(estimates, level_counts.get(level - 1, 0)),
        )
    estimates = _broadcast_if_small(estimates.checkpoint(), level_counts.get(2, 0))

    def scaled_distance(*estimate_columns: str) -> Column:
        length_weight = least(col("n_words") / STEADY_WORDS, lit(1.0))
        return when(
            ~col("base_failed"),
            F.round(
                sqrt(_squared_mahalanobis_distance(*estimate_columns) * length_weight),
                3,
            ),
        )

    is_inlier = (col("distance") <= max_distance) & (
        col("language_distance") <= max_language_distance
    )
    return (
        statistics.withColumn("population", population_keys[0])
        .join(estimates, "population", "left")
        .withColumns(
            {
                "distance": scaled_distance(),
                "language_distance": scaled_distance("wider_centre", "wider_precision"),
            }
        )
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .select(
            "doc_id",
            *_BASE_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "distance",
            "language_distance",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics and quality filter result for every document in ``data_dir``."""
    return evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
