"""List stored fraud rules and evaluate them against real authorizations.

A rule is a list of conditions, such as ``risk_score > 640.5``, that must all be true. Rules are
configuration, so they are compiled into predicates on the authorization scan: this avoids a join,
and only matches are shuffled. Rows with the same ``auth_id`` are duplicates and are counted once.
"""

import math
import operator
import re
from collections.abc import Iterable
from functools import cache, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_number,
    get,
    isnan,
    lit,
    nanvl,
    split,
    transform,
    translate,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallyglass.functions.text import quoted
from tallyglass.plans.skew import with_running_totals, repartition_if_small
from tallyglass.sources.schemas import MISSING_CATEGORY, MISSING_NUMBER

COMPARISON_OPERATORS = {
    "==": operator.eq,
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MINED_CONDITION_PATTERN = re.compile(r"(?s)(\S+) (<=|>|in|not in) (.*)")
# Maximum number of rules evaluated per scan; larger rule sets are split across multiple scans.
RULES_PER_SCAN = 500


def format_in_operand(values: Iterable[str]) -> str:
    """Format values as a pipe-delimited ``in`` operand, backslash-escaping any pipes and backslashes."""
    return "|".join(re.sub(r"[\\|]", r"\\\g<0>", value) for value in values)


def _parse_in_operand(operand: str) -> list[str]:
    return [
        re.sub(r"(?s)\\(.)", r"\1", value)
        for value in re.findall(r"(?s)((?:\\.|[^|])*)\|", operand + "|")
    ]


def match_rules(
    auths: DataFrame,
    rules: DataFrame,
    *columns: Column | str,
    mined: bool = False,
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Return ``auth_id``, the given columns and ``rule_id`` for each matching (row, rule) pair, keeping duplicates.

    Malformed or inapplicable conditions never match, and neither do conditions on null values.
    Rules ``mined`` from a decision tree also support ``in`` and ``not in``, impute missing values as
    the tree did, and raise ``ValueError`` on an invalid condition. ``auths`` may be a streaming DataFrame.
    """
    column_types = {field.name: field.dataType for field in auths.schema}

    @cache
    def compile_mined_condition(condition: str | None) -> Column:
        parsed = MINED_CONDITION_PATTERN.fullmatch(condition or "")
        name, op, operand = parsed.groups() if parsed else ("", "", "")
        if op in ("in", "not in") and isinstance(column_types.get(name), StringType):
            is_in = coalesce(auths[quoted(name)], lit(MISSING_CATEGORY)).isin(
                _parse_in_operand(operand)
            )
            return is_in if op == "in" else ~is_in
        if (
            op in COMPARISON_OPERATORS
            and isinstance(column_types.get(name), NumericType)
            and NUMBER_PATTERN.fullmatch(operand)
        ):
            value = nanvl(auths[quoted(name)].cast("double"), lit(MISSING_NUMBER))
            return COMPARISON_OPERATORS[op](
                coalesce(value, lit(MISSING_NUMBER)), float(operand)
            )
        raise ValueError(f"the condition {condition!r} cannot be read")

    @cache
    def compile_condition(condition: str | None) -> Column:
        parts = (condition or "").split(" ", 2)
        if len(parts) < 3 or parts[1] not in COMPARISON_OPERATORS:
            return lit(False)
        name, op, literal = parts
        if isinstance(column_types.get(name), StringType):
            return COMPARISON_OPERATORS[op](auths[quoted(name)], literal)
        if not isinstance(
            column_types.get(name), NumericType
        ) or not NUMBER_PATTERN.fullmatch(literal):
            return lit(False)
        comparison = COMPARISON_OPERATORS[op](auths[quoted(name)], float(literal))
        if ">" in op and isinstance(column_types[name], (FloatType, DoubleType)):
            # Spark orders NaN above every number, so exclude it from greater-than comparisons.
            return comparison & ~isnan(quoted(name))
        return comparison

    def match_batch(batch: list) -> DataFrame:
        # Concatenate the indices of matching rules into a string, which stays in whole-stage codegen,
        # unlike filtering an array. Only matches produce output rows.
        to_predicate = compile_mined_condition if mined else compile_condition
        rule_indices = [
            when(reduce(operator.and_, map(to_predicate, conditions or [None])), str(i))
            for i, (_, conditions) in enumerate(batch)
        ]
        matched_index = explode_outer(split(concat_ws(",", *rule_indices), ","))
        rule_ids = lit([rule_id for rule_id, _ in batch]).cast("array<string>")
        return (
            auths.select("auth_id", *columns, matched_index.alias("rule_id"))
            .filter(col("rule_id") != "")
            .withColumn("rule_id", get(rule_ids, col("rule_id").try_cast("int")))
        )

    rule_iter = rules.select("rule_id", "conditions").toLocalIterator()
    matches = match_batch(list(islice(rule_iter, rules_per_scan)))
    while batch := list(islice(rule_iter, rules_per_scan)):
        matches = matches.unionByName(match_batch(batch))
    return matches


def list_rules(rules: DataFrame) -> DataFrame:
    """Format rules for display, ranked by descending confidence."""
    confidence = when(F.abs("confidence") < math.inf, col("confidence"))
    # format_number rounds the exact binary value using HALF_EVEN. The only doubles that are exact ties
    # at two decimals are odd multiples of 1/8, so round those away from zero with round() first.
    tie_rounded = when(
        F.abs(confidence * 8) % 2 == 1, F.round(confidence, 2)
    ).otherwise(confidence)
    bullets = transform("conditions", lambda condition: concat(lit("- "), condition))

    with_sort_key = rules.withColumn("doubt", coalesce(-confidence, lit(math.inf)))
    return with_running_totals(
        with_sort_key, [], ["doubt", "rule_id"], place=lit(1)
    ).select(
        "rule_id",
        col("place").cast("int"),
        "model_version",
        concat_ws("\n", bullets).alias("conditions_text"),
        coalesce(translate(format_number(tie_rounded, 2), ",", ""), lit("")).alias(
            "confidence_text"
        ),
    )


def fraud_rule_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored rules in display format, ranked by descending confidence."""
    return list_rules(spark.read.parquet(f"{data_dir}/fraud_rules.parquet"))


def fraud_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's match count, and its observed confidence and recall on labelled payments."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    rules = spark.read.parquet(f"{data_dir}/fraud_rules.parquet")

    match_counts = (
        match_rules(repartition_if_small(auths), rules, "is_fraud")
        .distinct()
        .groupBy("rule_id")
        .agg(
            count("*").alias("matched"),
            count("is_fraud").alias("support"),
            count_if("is_fraud").alias("frauds"),
        )
    )
    total_frauds = (
        auths.filter(col("is_fraud")).select(count_distinct("auth_id")).scalar()
    )
    return (
        rules.join(match_counts, "rule_id", "left")
        .fillna(0, ["matched", "support", "frauds"])
        .select(
            "rule_id",
            "matched",
            "support",
            "frauds",
            try_divide("frauds", "support").alias("observed_confidence"),
            try_divide("frauds", total_frauds).alias("recall"),
            col("confidence").alias("stated_confidence"),
        )
    )


def backtest_versions(
    auths: DataFrame, rules: DataFrame, mined: bool = False
) -> DataFrame:
    """Compute monthly fraud detection metrics for each model version's combined rules on labelled payments."""
    auths = auths.filter(col("is_fraud").isNotNull())
    rules = rules.filter(col("model_version").isNotNull())

    month = trunc(col("auth_ts").cast("date"), "month").alias("month")
    flagged_totals = (
        match_rules(
            repartition_if_small(auths), rules, month, "is_fraud", "amount", mined=mined
        )
        .join(rules.select("rule_id", "model_version"), "rule_id")
        .drop("rule_id")
        .distinct()
        .groupBy("model_version", "month")
        .agg(
            count("*").alias("flagged"),
            count_if("is_fraud").alias("caught"),
            F.sum(when(col("is_fraud"), col("amount")))
            .cast("decimal(22,2)")
            .alias("caught_amount"),
        )
    )
    # Emit a row for every version and month, including months in which the version flags nothing.
    monthly_totals = (
        auths.select("auth_id", month, "is_fraud")
        .distinct()
        .groupBy("month")
        .agg(count("*").alias("auths"), count_if("is_fraud").alias("frauds"))
        .withColumn("versions", rules.select(collect_set("model_version")).scalar())
        .withColumn("model_version", explode("versions"))
    )
    return (
        monthly_totals.join(flagged_totals, ["model_version", "month"], "left")
        .fillna(0, ["flagged", "caught", "caught_amount"])
        .select(
            "model_version",
            "month",
            "auths",
            "frauds",
            "flagged",
            "caught",
            try_divide("caught", "flagged").alias("precision"),
            try_divide("caught", "frauds").alias("recall"),
            "caught_amount",
        )
    )


def fraud_version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stored model version's combined rules and report monthly fraud detection metrics."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    return backtest_versions(
        auths, spark.read.parquet(f"{data_dir}/fraud_rules.parquet")
    )
