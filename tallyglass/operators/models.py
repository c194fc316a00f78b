"""Fraud, payment failure and churn models, and human-readable fraud rules extracted from a decision tree.

Each job saves its models to a *registry* with one directory per version: the Spark ML pipeline under
``model``, and its hyperparameters and holdout metrics under ``card``. The model card is written last,
so a version without one is incomplete.

An *example* has a binary ``label``, categorical features as string columns, and numeric features in the
array ``numbers``, whose length is stored in the column metadata as ``size``.
"""

import json
import math
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    sequence,
    signum,
    sqrt,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from tallyglass.operators.fraud_rules import format_in_operand
from tallyglass.sources.schemas import (
    DIMENSIONS,
    MEASURES,
    MISSING_CATEGORY,
    MISSING_NUMBER,
)
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    glob_paths,
    escape_partition_value,
    new_scratch_path,
    get_next_version_path,
)

VALIDATE_FROM = "2025-05-01"
TEST_FROM = "2025-06-01"
RULES_VERSION = "2025.06"
MAX_CONCURRENT_VERSIONS = 3
# The label, identifier and free-text columns of the customer table.
CHURN_EXCLUDED_COLUMNS = (
    "churned",
    "cust_xref_id",
    "account_ref",
    "portfolio_id",
    "employer_name",
    "agent_note",
)

# Tree models require finite features, so infinity and NaN are clipped to this magnitude.
MAX_FEATURE_MAGNITUDE = 1e300
# Session config key and default for a categorical column's maximum cardinality. Exceeding it raises an error.
CATEGORIES_SETTING = "spark.tallyglass.categoryValues"
CATEGORY_VALUES = "10000"
# Spark ML rejects empty attribute names, so every category value gets this prefix.
CATEGORY_PREFIX = "="
NUMERIC_BINS = 64
# Each iteration scans the training data; further iterations improve AUC by less than 0.001.
REGRESSION_MAX_ITER = 15
PROBABILITY_DECIMALS = 6

RULES_SCHEMA = "rule_id string, model_version string, conditions array<string>, confidence double, support bigint"
# A rule id combines the model version and the leaf number.
RULE_ID_FORMAT = "%s-r%02d"
# Matches a split or leaf line in a tree's toDebugString output; indentation gives the depth.
TREE_LINE_PATTERN = re.compile(
    r"(?m)^  ( *)(?:(?:If|Else) \(feature (\d+) (<=|>|in|not in) \{?(.*?)\}?\)|Predict: .*)$"
)

# Prior strength, in authorizations, for shrinking a processor type's forecast towards the overall rate.
PRIOR_AUTHS = 50
# Expected daily drift in the rate. Regularizes the slope so that noise is not fitted as a trend.
TYPICAL_DAILY_DRIFT = 2e-4
# Standard deviation of the true daily rate, including outages. Caps a day's weight regardless of volume.
DAILY_RATE_STDDEV = 0.03


def fit_category_indexer(
    training: DataFrame, categorical_cols: Sequence[str]
) -> StringIndexerModel:
    """Fit a StringIndexer on all values of each column. Raises ValueError if one exceeds the cardinality limit."""
    spark = training.sparkSession
    max_cardinality = int(spark.conf.get(CATEGORIES_SETTING, CATEGORY_VALUES))
    cardinalities = (
        training.unpivot([], list(categorical_cols), "category", "value")
        .distinct()
        .groupBy("category")
        .count()
    )
    if over_limit := dict(
        cardinalities.filter(col("count") > max_cardinality).collect()
    ):
        raise ValueError(
            f"too many values for a category: {over_limit}; leave these out or raise {CATEGORIES_SETTING}"
        )

    # Append an all-null row so that every column's labels include the missing category.
    indexer_input = training.select(*categorical_cols).unionByName(
        spark.range(0, 1, numPartitions=1).drop("id"), True
    )
    indexer = StringIndexer(
        inputCols=list(categorical_cols),
        outputCols=[f"{name}_index" for name in categorical_cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(indexer_input.withColumns(_prefix_categories(categorical_cols)))


def _prefix_categories(categorical_cols: Sequence[str]) -> dict[str, Column]:
    return {
        name: concat(lit(CATEGORY_PREFIX), coalesce(name, lit(MISSING_CATEGORY)))
        for name in categorical_cols
    }


def prepare_features(
    examples: DataFrame, indexer: StringIndexerModel, is_logistic: bool
) -> DataFrame:
    """Impute missing feature values, prefix the categories and convert the ``numbers`` array to a vector.

    Tree models use the raw numbers, clipped to a finite range. Logistic regression uses a signed square
    root and logarithm of each, which dampen outliers, plus a missing-value indicator.
    """
    size = examples.schema["numbers"].metadata["size"]
    if is_logistic:
        finite = transform(
            "numbers", lambda x: when(F.abs(x) < math.inf, x).otherwise(0.0)
        )
        numeric_features = concat(
            transform(finite, lambda x: signum(x) * sqrt(F.abs(x))),
            transform(finite, lambda x: signum(x) * log1p(F.abs(x))),
            transform(
                "numbers", lambda x: when(F.abs(x) < math.inf, 0.0).otherwise(1.0)
            ),
        )
        size *= 3
    else:
        imputed = transform("numbers", lambda x: coalesce(x, lit(MISSING_NUMBER)))
        numeric_features = transform(
            imputed,
            lambda x: greatest(
                least(x, lit(MAX_FEATURE_MAGNITUDE)), lit(-MAX_FEATURE_MAGNITUDE)
            ),
        )
    return (
        examples.withColumns(_prefix_categories(indexer.getInputCols()))
        .withColumn("numbers", array_to_vector(numeric_features))
        .withMetadata("numbers", {"ml_attr": {"num_attrs": size}})
    )


def fit_pipeline(
    training: DataFrame, indexer: StringIndexerModel, estimator: Estimator
) -> PipelineModel:
    """Fit a logistic regression, regression tree or random forest on examples with a binary ``label``.

    On 0/1 labels a regression tree splits like a classification tree and predicts probabilities,
    whereas Spark would merge a classification tree's leaves with the same majority class and lose their rates.
    """
    # Add one featureless row per class (Laplace smoothing) so that fitting succeeds when a class is absent.
    smoothing_rows = training.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        array_repeat(
            lit(None).cast("double"), training.schema["numbers"].metadata["size"]
        ).alias("numbers"),
    )
    is_logistic = isinstance(estimator, LogisticRegression)
    inputs = prepare_features(
        training.unionByName(smoothing_rows, allowMissingColumns=True),
        indexer,
        is_logistic,
    )

    stages, categorical_cols = [indexer], indexer.getOutputCols()
    encoded = indexer.transform(inputs)
    if is_logistic:
        one_hot_cols = [f"{name}_flags" for name in categorical_cols]
        encoder = OneHotEncoder(
            inputCols=categorical_cols, outputCols=one_hot_cols
        ).fit(encoded)
        stages, categorical_cols, encoded = (
            [indexer, encoder],
            one_hot_cols,
            encoder.transform(encoded),
        )
    else:
        max_cardinality = max(len(labels) for labels in indexer.labelsArray)
        estimator = estimator.copy(
            {estimator.maxBins: max(NUMERIC_BINS, max_cardinality + 1)}
        )
    assembler = VectorAssembler(
        inputCols=["numbers", *categorical_cols], outputCol="features"
    )

    features = assembler.transform(encoded).select("features", "label").persist()
    try:
        return PipelineModel([*stages, assembler, estimator.fit(features)])
    finally:
        features.unpersist()


def score(model: PipelineModel, examples: DataFrame, *keep: Column | str) -> DataFrame:
    """Return the ``keep`` columns and the positive-class ``probability``. Handles nulls and unseen categories."""
    is_logistic = isinstance(model.stages[-1], LogisticRegressionModel)
    probability = (
        vector_to_array("probability")[1] if is_logistic else col("prediction")
    )
    predictions = model.transform(
        prepare_features(examples, model.stages[0], is_logistic)
    )
    return predictions.select(
        *keep, F.round(probability, PROBABILITY_DECIMALS).alias("probability")
    )


def area_under_roc(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc`` of each group's labelled rows, counting ties as half; null if a class is absent.

    Scores are rounded to six decimals, so each window holds at most about a million rows regardless of input size.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy("probability"))
        - negatives / 2
    )
    return (
        scores.filter(col("label").isNotNull())
        .groupBy(*group_cols, "probability")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
        .groupBy(*group_cols)
        .agg(
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias("auc")
        )
    )


def get_model_params_json(model: PipelineModel) -> str:
    """Return the parameters of the pipeline's final stage as JSON."""
    return json.dumps(
        {
            param.name: value
            for param, value in model.stages[-1].extractParamMap().items()
        }
    )


def build_payment_examples(auths: DataFrame, label: Column) -> DataFrame:
    """Build deduplicated, labelled examples using only features known before authorization: dimensions and measures."""
    ensure_checkpoint_dir(auths.sparkSession)
    return (
        auths.select(
            "auth_id",
            "auth_ts",
            *DIMENSIONS,
            *MEASURES,
            label.cast("double").alias("label"),
        )
        .distinct()
        .withColumn("numbers", array(*[col(name).cast("double") for name in MEASURES]))
        .drop(*MEASURES)
        .checkpoint()
        .withMetadata("numbers", {"size": len(MEASURES)})
    )


def mine_rules(
    training: DataFrame,
    version_dir: str,
    version: str,
    max_depth: int = 5,
    min_support: int = 20,
) -> DataFrame:
    """Fit a decision tree on payment examples, save it under ``version_dir``, and return a rule per saved leaf."""
    tree = DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_support, leafCol="leaf", seed=0
    )
    fit_pipeline(
        training, fit_category_indexer(training, DIMENSIONS), tree
    ).write().overwrite().save(f"{version_dir}/model")
    model = PipelineModel.load(f"{version_dir}/model")

    # Parse the tree's debug string, collecting the split conditions on the path to each leaf.
    labels_by_col = dict(zip(DIMENSIONS, model.stages[0].labelsArray))
    path, leaf_conditions = [], []
    for indent, feature, operator, operand in TREE_LINE_PATTERN.findall(
        model.stages[-1].toDebugString
    ):
        del path[len(indent) :]
        if not feature:
            leaf_conditions.append(lit(path).cast("array<string>"))
            continue
        name = (*MEASURES, *DIMENSIONS)[int(feature)]
        if name in MEASURES:
            path.append(
                f"{name} {operator} {np.format_float_positional(float(operand), trim='-')}"
            )
            continue
        # The last index represents unseen categories. If the split includes it, list the complement and flip the operator.
        indexes = set(map(float, operand.split(",")))
        includes_unseen = len(labels_by_col[name]) in indexes
        values = [value.removeprefix(CATEGORY_PREFIX) for value in labels_by_col[name]]
        operand_values = [
            value
            for index, value in enumerate(values)
            if (index in indexes) != includes_unseen
        ]
        path.append(
            f"{name} {'in' if (operator == 'in') != includes_unseen else 'not in'} {format_in_operand(operand_values)}"
        )

    leaf_index = col("leaf").cast("int")
    return (
        score(model, training, "leaf", "label")
        .groupBy("leaf")
        .agg(avg("label").alias("confidence"), count("*").alias("support"))
        .select(
            format_string(RULE_ID_FORMAT, lit(version), leaf_index + 1).alias(
                "rule_id"
            ),
            lit(version).alias("model_version"),
            get(array(*leaf_conditions), leaf_index).alias("conditions"),
            "confidence",
            "support",
        )
    )


def fraud_rule_mining(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    version: str = RULES_VERSION,
    train_before: str = TEST_FROM,
    max_depth: int = 5,
    min_support: int = 20,
) -> DataFrame:
    """Convert decision tree leaves to human-readable fraud rules, with their training support and confidence.

    Rules are stored by model version and reused on later runs with the same version.
    """
    version_dir = f"{output or new_scratch_path(spark, 'fraud-rules')}/{escape_partition_value(version)}"
    if glob_paths(spark, f"{version_dir}/rules/_SUCCESS"):
        return spark.read.schema(RULES_SCHEMA).parquet(f"{version_dir}/rules")

    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet").filter(
        col("is_fraud").isNotNull()
        & (col("auth_ts") < lit(train_before).cast("timestamp_ntz"))
    )
    training = build_payment_examples(auths, col("is_fraud"))
    rules = mine_rules(training, version_dir, version, max_depth, min_support)
    rules.write.mode("overwrite").parquet(f"{version_dir}/rules")
    return spark.read.schema(RULES_SCHEMA).parquet(f"{version_dir}/rules")


def publish_monthly_rules(
    spark: SparkSession, auths: DataFrame, registry: str, *, least_lift: float = 2.0
) -> DataFrame:
    """Mine a fraud rule version for each month from all earlier labelled payments, and publish the high-lift rules.

    A rule is published when its confidence exceeds ``least_lift`` times the fraud rate of the training set.
    The ``published`` table has one partition per version, and published versions are never recomputed.
    """
    month = trunc(col("auth_ts").cast("date"), "month")
    labelled_month = when(col("is_fraud").isNotNull(), month)
    months, first_labelled_month = auths.agg(
        collect_set(month), F.min(labelled_month)
    ).first()
    table_path = f"{registry}/published"
    pending_months = [
        month_start
        for month_start in sorted(months)
        if first_labelled_month
        and first_labelled_month < month_start
        and not glob_paths(spark, f"{table_path}/from={month_start}/_SUCCESS")
    ]

    def publish_month(month_start: date) -> None:
        version = f"{month_start:%Y.%m}"
        training = examples.filter(month < month_start)
        rules = mine_rules(training, f"{registry}/{version}", version)
        fraud_rate = training.agg(avg("label")).first()[0]
        published = rules.filter(col("confidence") > least_lift * fraud_rate)
        published.write.mode("overwrite").parquet(f"{table_path}/from={month_start}")

    if pending_months:
        labelled = auths.filter(
            col("is_fraud").isNotNull() & (month < pending_months[-1])
        )
        measures = {
            name: nanvl(col(name).cast("double"), lit(MISSING_NUMBER))
            for name in MEASURES
        }
        examples = build_payment_examples(
            labelled.withColumns(measures), col("is_fraud")
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_VERSIONS) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(publish_month), month_start
                )
                for month_start in pending_months
            ]
        for future in futures:
            future.result()
    committed_paths = [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{table_path}/*/_SUCCESS")
    ]
    return spark.read.schema(RULES_SCHEMA).parquet(*committed_paths)


def mined_rule_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    version: str = RULES_VERSION,
    train_before: str = TEST_FROM,
) -> DataFrame:
    """Backtest a version's mined rules on labelled payments after its training period, before deployment.

    ``lift`` is a rule's fraud rate on this holdout set divided by the set's overall fraud rate.
    """
    output = output or new_scratch_path(spark, "fraud-rules")
    rules = fraud_rule_mining(
        spark, data_dir, output, version=version, train_before=train_before
    )
    model = PipelineModel.load(f"{output}/{escape_partition_value(version)}/model")
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet").filter(
        col("is_fraud").isNotNull()
        & (col("auth_ts") >= lit(train_before).cast("timestamp_ntz"))
    )

    holdout = build_payment_examples(auths, col("is_fraud"))
    holdout_counts = (
        score(model, holdout, "leaf", "label")
        .groupBy(
            format_string(
                RULE_ID_FORMAT, lit(version), col("leaf").cast("int") + 1
            ).alias("rule_id")
        )
        .agg(
            count("*").alias("later_support"),
            count_if(col("label") == 1).alias("later_frauds"),
        )
    )
    return (
        rules.join(holdout_counts, "rule_id", "left")
        .fillna(0, ["later_support", "later_frauds"])
        .withColumn("later_confidence", try_divide("later_frauds", "later_support"))
        .withColumn(
            "lift",
            try_divide("later_confidence", holdout.select(avg("label")).scalar()),
        )
    )


def fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    train_before: str = TEST_FROM,
) -> DataFrame:
    """Train on labelled authorizations before ``train_before`` and predict fraud probability from that date onwards."""
    version_dir = get_next_version_path(
        spark, output or new_scratch_path(spark, "fraud-model")
    )
    examples = build_payment_examples(
        spark.read.parquet(f"{data_dir}/card_auths.parquet"), col("is_fraud")
    )

    is_before_cutoff = col("auth_ts") < lit(train_before).cast("timestamp_ntz")
    training = examples.filter(is_before_cutoff & col("label").isNotNull())
    estimator = LogisticRegression(
        regParam=1e-3, elasticNetParam=0.5, maxIter=REGRESSION_MAX_ITER
    )
    fit_pipeline(training, fit_category_indexer(training, DIMENSIONS), estimator).save(
        f"{version_dir}/model"
    )

    model = PipelineModel.load(f"{version_dir}/model")
    scores = score(model, examples.filter(~is_before_cutoff), "auth_id", "label")
    scores.write.parquet(f"{version_dir}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{version_dir}/scores")

    model_card = area_under_roc(scores).select(
        "auc",
        lit(train_before).alias("train_before"),
        lit(get_model_params_json(model)).alias("settings"),
    )
    model_card.write.json(f"{version_dir}/card")
    auc = (
        spark.read.schema(model_card.schema)
        .json(f"{version_dir}/card")
        .select("auc")
        .scalar()
    )
    return scores.select(
        "auth_id",
        col("label").cast("boolean").alias("is_fraud"),
        "probability",
        auc.alias("auc"),
    )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    ignore: Sequence[str] = CHURN_EXCLUDED_COLUMNS,
) -> DataFrame:
    """Predict each customer's churn probability. Labelled customers with an id divisible by 5 form the test set.

    Multiple rows for a customer are merged by taking each column's maximum, so any true label marks them as churned.
    """
    ensure_checkpoint_dir(spark)
    version_dir = get_next_version_path(
        spark, output or new_scratch_path(spark, "churn-model")
    )
    customers = spark.read.parquet(f"{data_dir}/risk_customers.parquet")

    feature_schema = customers.drop(*ignore).schema
    numeric_cols = [
        field.name
        for field in feature_schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    categorical_cols = [
        field.name for field in feature_schema if isinstance(field.dataType, StringType)
    ]
    split = when(col("churned").isNull(), "unlabelled").when(
        col("cust_xref_id") % 5 == 0, "test"
    )
    examples = (
        customers.filter(col("cust_xref_id").isNotNull())
        .groupBy("cust_xref_id")
        .agg(
            array(*[F.max(name).cast("double") for name in numeric_cols]).alias(
                "numbers"
            ),
            *[F.max(name).alias(name) for name in ("churned", *categorical_cols)],
        )
        .withColumns(
            {"label": col("churned").cast("double"), "split": split.otherwise("train")}
        )
        .checkpoint()
        .withMetadata("numbers", {"size": len(numeric_cols)})
    )

    training = examples.filter(col("split") == "train")
    estimator = LogisticRegression(
        regParam=0.02, elasticNetParam=0.5, maxIter=REGRESSION_MAX_ITER
    )
    model = fit_pipeline(
        training, fit_category_indexer(training, categorical_cols), estimator
    )
    model.save(f"{version_dir}/model")

    scores = score(model, examples, "cust_xref_id", "churned", "split", "label")
    scores.write.parquet(f"{version_dir}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{version_dir}/scores")

    model_card = area_under_roc(scores.filter(col("split") == "test")).withColumn(
        "settings", lit(get_model_params_json(model))
    )
    model_card.write.json(f"{version_dir}/card")
    auc = (
        spark.read.schema(model_card.schema)
        .json(f"{version_dir}/card")
        .select("auc")
        .scalar()
    )
    return scores.drop("label").withColumn("auc", auc)


def decline_model_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    validate_from: str = VALIDATE_FROM,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Train three candidate models to predict payment failure, and register the one with the best validation AUC."""
    version_dir = get_next_version_path(
        spark, output or new_scratch_path(spark, "decline-model")
    )
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet").filter(
        col("approval_status").isNotNull()
    )

    split = (
        when(col("auth_ts") < lit(validate_from).cast("timestamp_ntz"), "train")
        .when(col("auth_ts") < lit(test_from).cast("timestamp_ntz"), "validation")
        .otherwise("test")
    )
    examples = build_payment_examples(
        auths, col("approval_status") != "approved"
    ).withColumn("split", split)
    training = examples.filter(col("split") == "train")
    holdout = examples.filter(col("split") != "train")
    indexer = fit_category_indexer(training, DIMENSIONS)
    estimators = {
        "decision_tree": DecisionTreeRegressor(
            maxDepth=6, minInstancesPerNode=50, seed=0
        ),
        "logistic_regression": LogisticRegression(
            regParam=1e-3, maxIter=REGRESSION_MAX_ITER
        ),
        "tree_ensemble": RandomForestRegressor(
            numTrees=20, maxDepth=6, minInstancesPerNode=20, seed=0
        ),
    }

    def fit_and_evaluate(
        estimator: Estimator,
    ) -> tuple[PipelineModel, dict[str, float | None]]:
        model = fit_pipeline(training, indexer, estimator)
        return model, dict(
            area_under_roc(score(model, holdout, "split", "label"), ["split"]).take(2)
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_and_evaluate), estimator)
            for estimator in estimators.values()
        ]
    trials = {name: future.result() for name, future in zip(estimators, futures)}
    validation_auc = {
        name: auc_by_split.get("validation")
        for name, (_, auc_by_split) in trials.items()
    }
    best_name = max(
        validation_auc,
        key=lambda name: -1 if validation_auc[name] is None else validation_auc[name],
    )

    model, auc_by_split = trials[best_name]
    model.save(f"{version_dir}/model")
    rescored = score(
        PipelineModel.load(f"{version_dir}/model"),
        examples.filter(col("split") == "test"),
        "label",
    )
    if not math.isclose(
        area_under_roc(rescored).first().auc or 0, auc_by_split.get("test") or 0
    ):
        raise RuntimeError(
            f"the saved {best_name} model scores differently from the fitted one"
        )

    split_counts = examples.agg(
        *[
            count_if(col("split") == split_name).alias(f"{split_name}_rows")
            for split_name in ("train", "validation", "test")
        ]
    )
    candidates = [
        split_counts.select(
            lit(name).alias("model"),
            "*",
            lit(auc_by_split.get("validation")).cast("double").alias("validation_auc"),
            lit(auc_by_split.get("test")).cast("double").alias("test_auc"),
            lit(name == best_name).alias("chosen"),
            lit(get_model_params_json(model)).alias("settings"),
        )
        for name, (model, auc_by_split) in trials.items()
    ]
    model_card = reduce(DataFrame.unionByName, candidates)
    model_card.write.json(f"{version_dir}/card")
    return (
        spark.read.schema(model_card.schema)
        .json(f"{version_dir}/card")
        .drop("settings")
    )


def processor_failure_forecast(
    spark: SparkSession, data_dir: str, *, first_day: str = TEST_FROM, days: int = 30
) -> DataFrame:
    """Forecast each processor type's daily failure rate from data before ``first_day``, alongside the actual rate.

    The model is a weighted ridge regression of rate on time for each type, solved in closed form
    in a single aggregation.
    """
    ensure_checkpoint_dir(spark)
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    daily_counts = (
        auths.filter(
            col("approval_status").isNotNull() & col("processor_type").isNotNull()
        )
        .select(
            "auth_id",
            "processor_type",
            col("auth_ts").cast("date").alias("day"),
            "approval_status",
        )
        .distinct()
        .groupBy("processor_type", "day")
        .agg(
            count("*").alias("auths"),
            count_if(col("approval_status") != "approved").alias("failed"),
        )
        .checkpoint()
    )

    start_date = lit(first_day).cast("date")
    history = daily_counts.filter(col("day") < start_date)
    day_offset = datediff("day", start_date)
    rate = col("failed") / col("auths")
    overall_rate = col("overall")
    bernoulli_variance = overall_rate * (1 - overall_rate)
    weight = 1 / (bernoulli_variance / col("auths") + DAILY_RATE_STDDEV**2)
    prior_weight = PRIOR_AUTHS / bernoulli_variance
    mean_offset = F.sum(weight * day_offset) / F.sum(weight)
    covariance = F.sum(weight * day_offset * rate) - mean_offset * F.sum(weight * rate)
    variance = F.sum(
        weight * day_offset * day_offset
    ) - mean_offset * mean_offset * F.sum(weight)
    coefficients = (
        history.withColumn(
            "overall",
            history.select((F.sum("failed") + 1) / (F.sum("auths") + 2)).scalar(),
        )
        .groupBy("processor_type", "overall")
        .agg(
            mean_offset.alias("mean_time"),
            (
                (F.sum(weight * rate) + prior_weight * overall_rate)
                / (F.sum(weight) + prior_weight)
            ).alias("level"),
            (covariance / (variance + TYPICAL_DAILY_DRIFT**-2)).alias("slope"),
        )
    )

    predicted_rate = col("level") + col("slope") * (day_offset - col("mean_time"))
    return (
        coefficients.withColumn(
            "day", explode(sequence(start_date, date_add(start_date, days - 1)))
        )
        .join(daily_counts, ["processor_type", "day"], "left")
        .select(
            "processor_type",
            "day",
            zeroifnull("auths").alias("auths"),
            rate.alias("actual_rate"),
            greatest(lit(0.0), least(lit(1.0), predicted_rate)).alias("predicted_rate"),
        )
    )
