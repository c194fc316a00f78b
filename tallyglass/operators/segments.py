"""Render customer segment definitions in human-readable form, and evaluate them against the customer table.

A request's ``payload`` is ``{"segments": [{"name": ..., "conditions": tree}]}``, where a tree
combines field-value comparisons with ``all``, ``any`` and ``not``. Trees are traversed iteratively,
so they may be of any depth. A malformed tree never fails a job.
"""

from collections.abc import Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    inline,
    isnan,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from tallyglass.functions.text import to_compact_json, parse_json, quoted
from tallyglass.plans.skew import hot_key_salts, repartition_if_small
from tallyglass.sources.storage import ensure_checkpoint_dir, new_scratch_path

# Display text for each comparison operator, and the default segment name.
OPERATOR_PHRASES = {
    "==": "equals",
    "=": "is",
    ">": "greater than",
    "<": "less than",
    ">=": "at least",
    "<=": "at most",
    "!=": "not equal to",
}
DEFAULT_NAME = "Unnamed Segment"

# Each operator's result when the customer's value is less than, equal to or greater than the rule's.
OPERATOR_TRUTH_TABLE = {
    "==": (False, True, False),
    "=": (False, True, False),
    ">": (False, False, True),
    "<": (True, False, False),
    ">=": (False, True, True),
    "<=": (True, True, False),
    "!=": (True, False, True),
}
# The type of parsed JSON value that each Spark type can be compared with.
COMPARABLE_TYPES = {NumericType: bytes, StringType: str, BooleanType: bool}
# Terminal states: sentinel step numbers past the end of every rule.
MEMBER, NOT_MEMBER = 2**31 - 1, 2**31 - 2


def iter_condition_trees(payload: str | None) -> Iterator[tuple[int, Any]]:
    """Yield each segment's 1-based number and condition tree, or nothing if the payload is malformed."""
    try:
        request = parse_json(payload)
    except ValueError:
        return
    if isinstance(request, dict) and isinstance(request.get("segments"), list):
        for segment_no, segment in enumerate(request["segments"], 1):
            yield segment_no, (
                segment.get("conditions") if isinstance(segment, dict) else None
            )


def parse_node(node: Any) -> tuple[str, list]:
    """Return a node's type and children. A bare array means ``all``; key precedence is ``all``, ``any``, ``not``."""
    match node:
        case list():
            return "all", node
        case {"all": children}:
            return ("all", children) if isinstance(children, list) else ("error", [])
        case {"any": children}:
            return ("any", children) if isinstance(children, list) else ("error", [])
        case {"not": child}:
            return "not", [child]
        case {"field": str(), "operator": str(), "value": _}:
            return "leaf", []
    return "error", []


def segment_rule_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all rule trees into one table of nodes, identified by paths such as 1.2.1, and flag malformed nodes."""
    requests = spark.read.parquet(f"{data_dir}/segment_requests.parquet").select(
        "request_id", "payload"
    )

    def flatten_trees(payload: str | None) -> list[tuple]:
        nodes = []
        for segment_no, tree in iter_condition_trees(payload):
            stack = [(tree, "1", None, 0)]
            while stack:
                node, path, parent_path, depth = stack.pop()
                node_type, children = parse_node(node)
                predicate = (
                    (node["field"], node["operator"], to_compact_json(node["value"]))
                    if node_type == "leaf"
                    else [None] * 3
                )
                nodes.append(
                    (segment_no, path, parent_path, depth, node_type, *predicate)
                )
                stack += [
                    (child, f"{path}.{position}", path, depth + 1)
                    for position, child in enumerate(children, 1)
                ]
        return nodes

    @pandas_udf(
        "array<struct<segment_no: int, node_path: string, parent_path: string, depth: int, node_type: string,"
        " field: string, operator: string, value: string>>"
    )
    def flatten_trees_udf(payloads: pd.Series) -> pd.Series:
        return payloads.map(flatten_trees)

    return repartition_if_small(requests).select(
        "request_id", inline(flatten_trees_udf("payload"))
    )


def readable_request(payload: str | None) -> str | None:
    """Render a request's segments as human-readable nested JSON, or return None if any part is malformed."""
    try:
        request = parse_json(payload)
    except ValueError:
        return None
    definitions = request.get("segments", []) if isinstance(request, dict) else None
    if not isinstance(definitions, list):
        return None

    # Each node starts as an empty placeholder in its parent, and is populated when popped from the stack.
    segments, stack = [], []
    for definition in definitions:
        name = (
            definition.get("name", DEFAULT_NAME)
            if isinstance(definition, dict)
            else None
        )
        if not isinstance(name, str):
            return None
        segments.append({"segmentName": name.replace("_", " ").title(), "rules": {}})
        stack.append((definition.get("conditions"), segments[-1]["rules"]))
    while stack:
        node, rendered = stack.pop()
        node_type, children = parse_node(node)
        placeholders = [{} for _ in children]
        stack += zip(children, placeholders)
        if node_type == "error":
            return None
        if node_type == "leaf":
            field = node["field"].replace("_", " ").title()
            value = node["value"]
            phrase = OPERATOR_PHRASES.get(node["operator"], node["operator"])
            display_value = (
                to_compact_json(value)
                if isinstance(value, (bytes, list, dict))
                else value
            )
            rendered.update(
                field=field,
                condition=phrase,
                value=value,
                description=f"{field} {phrase} {display_value}",
            )
        elif node_type == "not":
            rendered.update(type=node_type, child=placeholders[0])
        else:
            rendered.update(type=node_type, children=placeholders)
    return to_compact_json({"segments": segments})


def segment_translation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    table: str = "segment_requests",
) -> DataFrame:
    """Write each request's definitions as human-readable JSON. ``ok`` is false for malformed requests."""
    output = output or new_scratch_path(spark, "segments")
    requests = spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        "request_id", "payload"
    )

    @pandas_udf("string")
    def translate_udf(payloads: pd.Series) -> pd.Series:
        return payloads.map(readable_request)

    translations = (
        repartition_if_small(requests)
        .withColumn("readable", translate_udf("payload"))
        .select("request_id", col("readable").isNotNull().alias("ok"), "readable")
    )
    translations.write.mode("overwrite").parquet(f"{output}/readable_segments")
    return spark.read.schema(translations.schema).parquet(f"{output}/readable_segments")


def compile_decision_steps(tree: Any, value_types: Mapping[str, type]) -> list[tuple]:
    """Compile a tree into comparison steps with a jump target per outcome. Return an empty list if it is malformed.

    A step is ``(no, field, number, text, if_less, if_equal, if_greater, otherwise)``. Nodes are
    numbered in pre-order, so every jump goes forward.
    """
    nodes, stack = [], [(tree, [])]
    while stack:
        node, sibling_ids = stack.pop()
        node_type, children = parse_node(node)
        if node_type == "error":
            return []
        child_ids = []
        sibling_ids.append(len(nodes))
        nodes.append((node_type, node, child_ids))
        stack += [(child, child_ids) for child in reversed(children)]

    steps = []
    jump_targets = {0: (MEMBER, NOT_MEMBER)}
    for node_id, (node_type, node, children) in enumerate(nodes):
        if_true, if_false = jump_targets[node_id]
        if node_type == "not":
            jump_targets[children[0]] = if_false, if_true
        elif children:
            for child, next_sibling in zip(children, children[1:]):
                jump_targets[child] = (
                    (next_sibling, if_false)
                    if node_type == "all"
                    else (if_true, next_sibling)
                )
            jump_targets[children[-1]] = if_true, if_false
        elif (
            node_type == "leaf"
            and node["operator"] in OPERATOR_TRUTH_TABLE
            and type(node["value"]) is value_types.get(node["field"])
        ):
            value = node["value"]
            number, text = (
                (None, value) if isinstance(value, str) else (float(value), None)
            )
            targets = [
                if_true if is_satisfied else if_false
                for is_satisfied in OPERATOR_TRUTH_TABLE[node["operator"]]
            ]
            steps.append((node_id, node["field"], number, text, *targets, if_false))
        else:
            # An empty `all` is true. An empty `any` is false, as is an unsupported comparison.
            steps.append(
                (
                    node_id,
                    None,
                    None,
                    None,
                    None,
                    None,
                    None,
                    if_true if node_type == "all" else if_false,
                )
            )
    return steps


def match_segments(
    requests: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the well-formed segments, and the matching customer rows from each segment's portfolio.

    The number of definitions is unbounded, so they cannot be inlined into the query plan. Their
    compiled steps are joined to customers by portfolio and evaluated with a single ``F.aggregate``.
    A comparison with null or NaN is false, so its negation is true.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    value_types = {
        field.name: value_type
        for field in customers.schema
        for spark_type, value_type in COMPARABLE_TYPES.items()
        if isinstance(field.dataType, spark_type)
    }

    def compile_segments(payload: str | None) -> list[tuple]:
        return [
            (segment_no, steps)
            for segment_no, tree in iter_condition_trees(payload)
            if (steps := compile_decision_steps(tree, value_types))
        ]

    @pandas_udf(
        "array<struct<segment_no: int, steps: array<struct<no: int, field: string, number: double, text: string,"
        " if_less: int, if_equal: int, if_greater: int, otherwise: int>>>>"
    )
    def compile_segments_udf(payloads: pd.Series) -> pd.Series:
        return payloads.map(compile_segments)

    segments = (
        repartition_if_small(requests.select("request_id", "portfolio_id", "payload"))
        .select("request_id", "portfolio_id", inline(compile_segments_udf("payload")))
        .checkpoint()
    )

    # Read only the columns referenced by a rule, packed into one numeric array and one string array.
    referenced_columns = (
        segments.select(explode("steps.field").alias("field"))
        .agg(collect_set("field"))
        .first()[0]
    )
    string_columns = sorted(
        name for name in referenced_columns if value_types[name] is str
    )
    numeric_columns = sorted(
        name for name in referenced_columns if value_types[name] is not str
    )
    numeric_values = array(
        *[col(quoted(name)).cast("double") for name in numeric_columns]
    ).cast("array<double>")
    packed_customers = customers.where(
        col("portfolio_id").isNotNull() & col("cust_xref_id").isNotNull()
    ).select(
        "portfolio_id",
        "cust_xref_id",
        transform(numeric_values, lambda x: when(~isnan(x), x)).alias("numbers"),
        array(*map(quoted, string_columns)).cast("array<string>").alias("texts"),
    )

    def add_array_indexes(step: Column) -> Column:
        for index_field, names in (
            ("number_slot", numeric_columns),
            ("text_slot", string_columns),
        ):
            position = array_position(lit(names).cast("array<string>"), step["field"])
            step = step.withField(index_field, when(position > 0, position.cast("int")))
        return step

    def evaluate_step(next_step_no: Column, step: Column) -> Column:
        """Return the step's jump target for this customer, skipping steps before ``next_step_no``."""
        numeric_target, string_target = (
            when(value < rule_value, step["if_less"])
            .when(value > rule_value, step["if_greater"])
            .when(value == rule_value, step["if_equal"])
            .otherwise(step["otherwise"])
            for value, rule_value in (
                (element_at("numbers", step["number_slot"]), step["number"]),
                (element_at("texts", step["text_slot"]), step["text"]),
            )
        )
        return (
            when(step["no"] < next_step_no, next_step_no)
            .when(step["text_slot"].isNull(), numeric_target)
            .otherwise(string_target)
        )

    salt, all_salts = hot_key_salts(packed_customers, ["portfolio_id"])
    rules = segments.withColumn(
        "steps", transform("steps", add_array_indexes)
    ).withColumn("salt", all_salts)
    matches = (
        packed_customers.withColumn("salt", salt)
        # An explicit partition count prevents AQE coalescing: these rows are small but expensive to evaluate.
        .repartition(
            int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "portfolio_id",
            "salt",
        )
        # Both sides can grow large, and Spark would underestimate their array sizes and broadcast one.
        .hint("merge")
        .join(rules, ["portfolio_id", "salt"])
        .where(aggregate("steps", lit(0), evaluate_step) == MEMBER)
        .select("portfolio_id", "request_id", "segment_no", "cust_xref_id")
    )
    return segments.drop("steps"), matches


def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each segment's members: the customers in its portfolio with at least one row that satisfies its rule."""
    requests = spark.read.parquet(f"{data_dir}/segment_requests.parquet")
    customers = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    _, matches = match_segments(requests, customers)
    return matches.select("request_id", "segment_no", "cust_xref_id").distinct()


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's member count and share of its portfolio, including empty segments."""
    requests = spark.read.parquet(f"{data_dir}/segment_requests.parquet")
    customers = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    segments, matches = match_segments(requests, customers)

    member_counts = matches.groupBy("request_id", "segment_no").agg(
        count_distinct("cust_xref_id").alias("members")
    )
    portfolio_sizes = customers.groupBy("portfolio_id").agg(
        count_distinct("cust_xref_id").alias("customers")
    )
    salt, all_salts = hot_key_salts(segments, ["portfolio_id"])
    return (
        segments.withColumn("salt", salt)
        .join(
            portfolio_sizes.withColumn("salt", all_salts),
            ["portfolio_id", "salt"],
            "left",
        )
        .join(member_counts, ["request_id", "segment_no"], "left")
        .fillna(0, ["members", "customers"])
        .select(
            "request_id",
            "segment_no",
            "members",
            "customers",
            try_divide("members", "customers").alias("share"),
        )
    )


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared member count and Jaccard similarity for each pair of overlapping segments in a portfolio.

    Customers with identical memberships are aggregated first, so pairs are generated per distinct
    combination of segments instead of per customer, and only for segments that share a member.
    """
    requests = spark.read.parquet(f"{data_dir}/segment_requests.parquet")
    customers = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    _, matches = match_segments(requests, customers)

    combinations = (
        matches.groupBy("portfolio_id", "cust_xref_id")
        .agg(
            sort_array(collect_set(struct("request_id", "segment_no"))).alias(
                "segments"
            )
        )
        .groupBy("segments")
        .agg(count("*").alias("customers"))
        .checkpoint()
    )
    exploded = repartition_if_small(combinations).select(
        "*", posexplode("segments").alias("index", "a")
    )
    segment_a_keys = [
        col("a.request_id").alias("request_a"),
        col("a.segment_no").alias("segment_a"),
    ]
    remaining_segments = F.slice("segments", col("index") + 2, size("segments"))
    sizes = exploded.groupBy(*segment_a_keys).agg(F.sum("customers").alias("size_a"))
    intersections = (
        exploded.select(
            *segment_a_keys,
            inline(remaining_segments).alias("request_b", "segment_b"),
            "customers",
        )
        .groupBy("request_a", "segment_a", "request_b", "segment_b")
        .agg(F.sum("customers").alias("shared"))
    )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return (
        intersections.join(sizes, ["request_a", "segment_a"])
        .join(
            sizes.toDF("request_b", "segment_b", "size_b"), ["request_b", "segment_b"]
        )
        .select(*intersections.columns, jaccard.alias("overlap"))
    )


def segment_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's authorization count, fraud count and approval rate, pre-aggregating by customer."""
    requests = spark.read.parquet(f"{data_dir}/segment_requests.parquet")
    customers = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    _, matches = match_segments(requests, customers)

    customer_totals = (
        auths.where(
            col("cust_xref_id").isNotNull() & col("approval_status").isNotNull()
        )
        .select(
            "auth_id",
            "cust_xref_id",
            "is_fraud",
            (col("approval_status") == "approved").alias("approved"),
        )
        .distinct()
        .groupBy("cust_xref_id")
        .agg(
            count("*").alias("auths"),
            count_if("is_fraud").alias("frauds"),
            count_if("approved").alias("approved"),
        )
    )
    return (
        matches.select("request_id", "segment_no", "cust_xref_id")
        .distinct()
        .join(customer_totals, "cust_xref_id")
        .groupBy("request_id", "segment_no")
        .agg(
            F.sum("auths").alias("auths"),
            F.sum("frauds").alias("frauds"),
            (F.sum("approved") / F.sum("auths")).alias("approval_rate"),
        )
    )
