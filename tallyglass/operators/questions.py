"""Answer free-text questions sent to the assistant in batch, using the payment and customer tables.

Phrase matching parses each question into a metric, a grouping, filters, and a period relative to the request date.
Questions that cannot be parsed are reported, never guessed at. Equivalent questions are deduplicated into one
*analysis*.

The payments matching each requested filter are partitioned into *tiles* of bounded size, which co-locate a customer's
payments, and are shuffled as compressed blocks. A task computes all of the filter's analyses from its tile, so payments
are not replicated per grouping, metric or period. Tiles also co-locate a portfolio unless it is large. Per-portfolio
results, whose number grows with both questions and customers, are therefore final without another shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    month,
    nullif,
    nullifzero,
    pmod,
    regexp_extract,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    trim,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from tallyglass.functions.batches import combine_batches
from tallyglass.functions.text import normalise_whitespace
from tallyglass.operators.insights import without_copies
from tallyglass.plans.skew import broadcast_if_small, hot_key_salts, salted_join
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    new_scratch_path,
    write_version,
)


class Metric(NamedTuple):
    """A metric definition: its phrase regex, its per-row SQL expression, and whether to average or sum the values."""

    phrases: str
    value: str
    is_mean: bool = False


PAYMENT_METRICS = {
    "approval_rate": Metric(
        "approval rate", "approval_status = 'approved'", is_mean=True
    ),
    "timeout_rate": Metric(
        "time-?out rate", "approval_status = 'timed_out'", is_mean=True
    ),
    "fraud_share": Metric("fraud (?:share|rate)", "is_fraud", is_mean=True),
    "wallet_share": Metric(
        "wallet (?:uptake|share)", "wallet IS NOT NULL", is_mean=True
    ),
    "mean_amount": Metric(
        "(?:mean|average) (?:ticket|amount)|basket size", "amount", is_mean=True
    ),
    "declines": Metric("decline count|declines", "approval_status = 'declined'"),
    "retries": Metric("retry count|retries", "attempt_no > 1"),
    "failed_checks": Metric(
        "failed (?:checks|verifications)", "verification_status = 'failed'"
    ),
    "refund_volume": Metric("refund volume", "IF(txn_type = 'refund', abs(amount), 0)"),
    "payments": Metric("payment count|number of payments", "1"),
}
# These metrics count each customer once, among those with a payment matching the requested filters and period.
CUSTOMER_METRICS = {
    "active_customers": Metric("active (?:cards|customers)", "1"),
    "churn_rate": Metric("churn (?:risk|rate)", "churned", is_mean=True),
    "credit_use": Metric("credit (?:use|utili[sz]ation)", "utilization", is_mean=True),
    "late_payments": Metric("late payments", "late_pay_cnt"),
    "accounts_in_first_year": Metric("new accounts", "tenure_months < 12"),
}
DATASETS = {"card_auths": PAYMENT_METRICS, "risk_customers": CUSTOMER_METRICS}
METRICS = PAYMENT_METRICS | CUSTOMER_METRICS
CUSTOMER_COLUMNS = (
    "portfolio_id",
    "plan_level",
    "churned",
    "utilization",
    "late_pay_cnt",
    "tenure_months",
)

# Maps each grouping phrase to the SQL expression for its group key.
GROUPINGS = {
    "portfolio": "portfolio_id",
    "plan": "plan_level",
    "issuer": "issuer_bank",
    "processor": "processor",
    "channel": "channel",
    "currency": "local_currency",
    "country": "merchant_country",
    "category": "merchant_category",
    "network": "card_network",
    "device": "device_type",
    "card tier": "card_tier",
    "entry mode": "entry_mode",
    "merchant size": "merchant_size",
    "check method": "verification_method",
    "hour": "lpad(CAST(hour(auth_ts) AS STRING), 2, '0')",
    "weekday": "date_format(auth_ts, 'EEEE')",
}
GROUP_BY_PATTERN = r"(?:\b(?:per|by|against|across|rows:)|/) "
MONTHS = "january february march april may june july august september october november december".split()
SLICE_COLUMNS = ("dataset", "grouping", "category", "card_country", "on_weekends")
ANALYSIS_COLUMNS = (*SLICE_COLUMNS, "metric", "first_day", "last_day", "left_out")
FILTER_COLUMNS = ["category", "card_country"]
# Session config key and default for the number of payments, and of analyses, per tile.
PAYMENTS_SETTING = "spark.tallyglass.tilePayments"
TILE_PAYMENTS = "500000"
# Approximate number of (group, day) or (group, analysis) totals that a task holds in memory at once.
TOTALS_PER_STEP = 200_000

_TOTALS_SCHEMA = (
    "analysis_id string, is_mean boolean, group string, total double, behind bigint"
)


def _parse_period(text: Column, today: Column) -> Column:
    """Return the first and last day of the period in ``text``, or null if no period is recognised."""
    week_start = trunc(today, "week")
    month_start = trunc(today, "month")
    lookback_days = regexp_extract(
        text, r"\b(?:over|last|past) (\d{1,5}) days\b", 1
    ).try_cast("int")
    since_month = nullifzero(
        array_position(lit(MONTHS), regexp_extract(text, r"\bsince (\w+)", 1))
    ).cast("int")
    periods = [
        (text.rlike(r"\btoday\b"), today, today),
        (text.rlike(r"\byesterday\b"), today - 1, today - 1),
        (text.rlike(r"\blast week\b"), week_start - 7, week_start - 1),
        (text.rlike(r"\blast month\b"), add_months(month_start, -1), month_start - 1),
        *[
            (
                text.rlike(rf"\b(?:this {unit}|{unit} to date)\b"),
                trunc(today, unit),
                today,
            )
            for unit in ("week", "month", "quarter", "year")
        ],
        (lookback_days > 0, today - lookback_days + 1, today),
        (
            since_month > 0,
            add_months(month_start, -pmod(month(today) - since_month, lit(12))),
            today,
        ),
    ]
    return coalesce(
        *[
            when(is_match, array(first_day, last_day))
            for is_match, first_day, last_day in periods
        ]
    )


def parse_questions(requests_df: DataFrame) -> DataFrame:
    """Parse each request into ``ANALYSIS_COLUMNS``, setting ``problem`` if it cannot be answered.

    A question without a period covers all data up to its request date. Answerable questions get an ``analysis_id``.
    """
    text = col("text")
    today = col("ts").cast("date")

    def extract_or_null(pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    matched_metric = coalesce(
        *[
            when(text.rlike(rf"\b(?:{metric.phrases})\b"), lit([dataset, name]))
            for dataset, metrics in DATASETS.items()
            for name, metric in metrics.items()
        ]
    )
    parse_error = (
        when(text.isNull(), "no_question")
        .when(col("metric").isNull(), "unknown_metric")
        .when(
            col("grouping").isNull() & text.rlike(GROUP_BY_PATTERN), "unknown_grouping"
        )
        .when(
            col("period").isNull()
            & text.rlike(r"\b(?:before|after|since|until|during|last)\b"),
            "unknown_period",
        )
    )
    return (
        requests_df.select(
            "request_id", "ts", normalise_whitespace(lower("message")).alias("text")
        )
        .withColumns({"asked": matched_metric, "period": _parse_period(text, today)})
        .withColumns(
            {
                "dataset": col("asked")[0],
                "metric": col("asked")[1],
                "grouping": extract_or_null(
                    rf"{GROUP_BY_PATTERN}({'|'.join(GROUPINGS)})\b"
                ),
                "category": translate(
                    extract_or_null(
                        r"(?:\b(?:for|only|at|filter:) |/ |\()(\w+(?: \w+)?) shops\b"
                    ),
                    " ",
                    "_",
                ),
                "card_country": extract_or_null(r"\bcards from (\w+)"),
                "on_weekends": text.rlike(r"\b(?:on|at) weekends\b"),
                "first_day": col("period")[0],
                "last_day": coalesce(col("period")[1], today),
                "left_out": extract_or_null(
                    r"\b(?:leave out|except|excluding) ([\w-]+)"
                ),
            }
        )
        .withColumn("problem", parse_error)
        .withColumn(
            "analysis_id",
            when(col("problem").isNull(), md5(to_json(struct(*ANALYSIS_COLUMNS)))),
        )
        .select("request_id", "problem", "analysis_id", *ANALYSIS_COLUMNS)
        .distinct()
    )


def payment_facts(auths: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Join deduplicated payments to the latest customer records and select filter, grouping and metric columns."""
    latest_customers_df = (
        customers_df.filter(col("cust_xref_id").isNotNull())
        .groupBy("cust_xref_id")
        .agg(F.max(struct("updated_ts", *CUSTOMER_COLUMNS)).alias("newest"))
        .select("cust_xref_id", "newest.*")
    )
    salt, all_salts = hot_key_salts(auths, ["cust_xref_id"])
    metric_exprs = [
        expr(f"double({metric.value}) AS {name}") for name, metric in METRICS.items()
    ]
    return (
        without_copies(auths)
        .withColumn("salt", salt)
        .join(
            latest_customers_df.withColumn("salt", all_salts),
            ["cust_xref_id", "salt"],
            "left",
        )
        .select(
            col("cust_xref_id").alias("customer"),
            col("auth_ts").cast("date").alias("day"),
            lower(trim("merchant_category")).alias("category"),
            lower(trim("issuer_country")).alias("card_country"),
            array(
                *[expr(sql_expr).cast("string") for sql_expr in GROUPINGS.values()]
            ).alias("groups"),
            *metric_exprs,
        )
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative keys. Downcasting lets NumPy radix sort small keys."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def _find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys. Keys must be non-negative."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)).tolist(), len(keys)]
        )
    ]


def _pack_tile_blocks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Serialise each chunk of payments into one compressed Parquet ``block`` per tile listed in ``tiles``."""
    for chunk in combine_batches(batches, chunk_rows):
        tile_ids = pc.list_flatten(chunk["tiles"]).to_numpy()
        rows = pc.list_parent_indices(chunk["tiles"]).to_numpy()
        chunk = chunk.drop_columns("tiles").combine_chunks()
        order = _stable_argsort(tile_ids)
        for run in _find_key_runs(tile_ids[order]):
            block = pa.BufferOutputStream()
            pq.write_table(
                chunk.take(rows[order[run]]),
                block,
                write_statistics=False,
                store_schema=False,
            )
            yield pa.record_batch(
                {
                    "tile": [tile_ids[order[run.start]]],
                    "block": [block.getvalue().to_pybytes()],
                }
            )


def _deduplicate_daily_visits(
    rows: np.ndarray, customer: np.ndarray, group: np.ndarray, day: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate row indices, already sorted by customer and day, to one visit per customer, group and day.

    Also returns ``min_starts``: the day after the customer's previous visit in the group, or 0 if there is none.
    A visit only counts in periods that start on or after that day, so each customer counts once per period and group.
    """
    rows = rows[_stable_argsort(group[rows])]
    customer = customer[rows]
    group = group[rows]
    day = day[rows]
    min_starts = np.zeros(len(rows), np.int64)
    min_starts[1:] = np.where(
        (customer[1:] == customer[:-1]) & (group[1:] == group[:-1]), day[:-1] + 1, 0
    )
    return rows[min_starts <= day], min_starts[min_starts <= day]


def _iter_period_totals(
    cells: np.ndarray,
    min_starts: np.ndarray,
    values: pa.Array,
    shape: tuple[int, int],
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (period, group, sum, non-null count) for each period and group with at least one visit.

    ``cells`` holds each visit's flat index in a day-by-group grid. Visits must be sorted by ``min_starts`` and periods
    by ``starts``, so each visit is added to the grid once, before the first period in which it can count.
    """
    weights = (
        np.ones(len(cells)),
        values.fill_null(0).to_numpy(),
        values.is_valid().cast(pa.float64()).to_numpy(),
    )
    grid = np.zeros((len(weights), *shape))
    num_added = 0
    batch_size = max(1, TOTALS_PER_STEP // shape[1])
    eligible_counts = np.searchsorted(min_starts, starts, "right")
    for offset in range(0, len(starts), batch_size):
        batch_starts = starts[offset : offset + batch_size]
        batch_ends = ends[offset : offset + batch_size]
        totals = []
        for run in _find_key_runs(batch_starts):
            start = batch_starts[run.start]
            new_visits = slice(num_added, eligible_counts[offset + run.start])
            if new_visits.stop > num_added:
                for accumulator, weight in zip(grid, weights):
                    np.add.at(
                        accumulator.ravel(), cells[new_visits], weight[new_visits]
                    )
                num_added = new_visits.stop
            totals.append(
                grid[:, start : batch_ends[run].max()].cumsum(axis=1)[
                    :, batch_ends[run] - start - 1
                ]
            )
        visit_counts, sums, value_counts = np.concatenate(totals, axis=1)
        period, group = np.nonzero(visit_counts)
        yield offset + period, group, sums[period, group], value_counts[
            period, group
        ].astype(np.int64)


def _aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate one tile's payments into a sum (``total``) and non-null count (``behind``) per analysis and group."""
    tile = pa.Table.from_batches(list(batches))
    analyses, blocks = (
        tile.drop_columns("block").filter(tile["block"].is_null()),
        tile["block"].drop_null(),
    )
    if not len(analyses) or not len(blocks):
        return
    groupings, metrics = (
        pc.unique(analyses[name]).drop_null().to_pylist()
        for name in ("grouping", "metric")
    )
    columns = ["customer", "day", "on_weekend", "is_spread", *groupings, *metrics]
    facts = pa.concat_tables(
        pq.ParquetFile(
            pa.BufferReader(block.as_buffer()), read_dictionary=groupings
        ).read(columns, use_threads=False)
        for block in blocks
    )
    facts = {name: facts[name].combine_chunks() for name in columns}
    unique_days, day = np.unique(facts["day"].to_numpy(), return_inverse=True)
    customer = facts["customer"].dictionary_encode().indices.fill_null(-1).to_numpy()
    customer_order = np.lexsort((day, customer))
    on_weekend, is_split = (
        facts[name].to_numpy(zero_copy_only=False)
        for name in ("on_weekend", "is_spread")
    )

    def aggregate_analyses(analysis_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compute totals for analyses that differ only in metric, period and excluded group."""
        spec, group_names, group = (
            analysis_batch[:1].to_pylist()[0],
            pa.nulls(1, pa.string()),
            np.zeros(len(day), np.int64),
        )
        if spec["grouping"]:
            group_names = pa.concat_arrays(
                [group_names, facts[spec["grouping"]].dictionary]
            )
            group += facts[spec["grouping"]].indices.fill_null(-1).to_numpy() + 1
        row_mask = on_weekend | (not spec["on_weekends"])
        if spec["is_spread"] is not None:
            row_mask &= is_split == spec["is_spread"]
        if DATASETS[spec["dataset"]] is CUSTOMER_METRICS:
            rows, min_starts = _deduplicate_daily_visits(
                customer_order[(row_mask & (customer >= 0))[customer_order]],
                customer,
                group,
                day,
            )
        else:
            rows = np.flatnonzero(row_mask)
            min_starts = np.zeros(row_mask.sum(), np.int64)

        lowercase_names = pa.array(
            [name and name.lower() for name in group_names.to_pylist()], pa.string()
        ).dictionary_encode()
        lowercase_codes = lowercase_names.indices.fill_null(-1).to_numpy()
        excluded_codes = (
            pc.index_in(analysis_batch["left_out"], lowercase_names.dictionary)
            .fill_null(-2)
            .to_numpy()
        )
        starts = analysis_batch["start"].to_numpy()
        ends = analysis_batch["end"].to_numpy()
        metric_runs = _find_key_runs(
            analysis_batch["metric"].dictionary_encode().indices.to_numpy()
        )

        # Process high-cardinality groupings one bucket of groups at a time to bound memory use.
        bucket_size = min(len(group_names), max(1, TOTALS_PER_STEP // len(unique_days)))
        bucket = group[rows] // bucket_size
        order = _stable_argsort(bucket * len(unique_days) + min_starts)
        for run in _find_key_runs(bucket[order]):
            bucket_rows = rows[order[run]]
            bucket_min_starts = min_starts[order[run]]
            group_offset = bucket[order[run.start]] * bucket_size
            cells = day[bucket_rows] * bucket_size + group[bucket_rows] - group_offset
            shape = (len(unique_days), bucket_size)
            for metric_run in metric_runs:
                values = facts[analysis_batch["metric"][metric_run.start].as_py()].take(
                    bucket_rows
                )
                period_totals = _iter_period_totals(
                    cells,
                    bucket_min_starts,
                    values,
                    shape,
                    starts[metric_run],
                    ends[metric_run],
                )
                for period_idx, local_group_idx, total, value_count in period_totals:
                    analysis_idx = metric_run.start + period_idx
                    group_idx = group_offset + local_group_idx
                    is_included = (
                        lowercase_codes[group_idx] != excluded_codes[analysis_idx]
                    )
                    yield pa.record_batch(
                        {
                            "analysis_id": analysis_batch["analysis_id"].take(
                                analysis_idx[is_included]
                            ),
                            "is_mean": analysis_batch["is_mean"].take(
                                analysis_idx[is_included]
                            ),
                            "group": group_names.take(group_idx[is_included]),
                            "total": total[is_included],
                            "behind": value_count[is_included],
                        }
                    )

    # Convert each period to a half-open range [start, end) of indices into the tile's distinct days.
    start = np.searchsorted(
        unique_days, analyses["first_day"].fill_null(int(unique_days[0])).to_numpy()
    )
    end = np.searchsorted(unique_days, analyses["last_day"].to_numpy(), "right")
    analyses = (
        analyses.append_column("start", pa.array(start))
        .append_column("end", pa.array(end))
        .filter(start < end)
    )
    for batch in analyses.sort_by(
        [(name, "ascending") for name in ("kind", "metric", "start")]
    ).to_batches():
        for run in _find_key_runs(batch["kind"].dictionary_encode().indices.to_numpy()):
            yield from aggregate_analyses(batch[run])


def _partition_into_tiles(
    analyses_df: DataFrame, facts_df: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the analyses and payment blocks, each assigned to a ``tile``, and the number of tiles.

    Each filter's payments are split into ``parts`` and its analyses into ``shares``. A tile is one (part, share) pair.
    """
    spark = facts_df.sparkSession
    rows_per_tile = int(spark.conf.get(PAYMENTS_SETTING, TILE_PAYMENTS))
    # An empty string means no filter.
    analyses_df = (
        analyses_df.filter(col("last_day").isNotNull())
        .fillna("", FILTER_COLUMNS)
        .checkpoint()
    )
    facts_df = (
        facts_df.filter(col("day").isNotNull())
        .fillna("", FILTER_COLUMNS)
        .select(
            "customer",
            unix_date("day").alias("day"),
            (weekday("day") >= 5).alias("on_weekend"),
            *FILTER_COLUMNS,
            *[col("groups")[i].alias(f"by {name}") for i, name in enumerate(GROUPINGS)],
            *METRICS,
        )
    )
    facts_df = write_version(facts_df, new_scratch_path(spark, "payment-facts"))

    filter_counts_df = (
        facts_df.groupBy(FILTER_COLUMNS)
        .count()
        .withColumn("own", struct(*FILTER_COLUMNS))
    )
    for name in FILTER_COLUMNS:
        filter_counts_df = filter_counts_df.withColumn(
            name, explode(array_distinct(array(lit(""), name)))
        )
    filters_df = (
        filter_counts_df.groupBy(FILTER_COLUMNS)
        .agg(ceil(F.sum("count") / rows_per_tile).alias("parts"))
        .join(
            analyses_df.groupBy(FILTER_COLUMNS).agg(
                ceil(count("*") / rows_per_tile).alias("shares")
            ),
            FILTER_COLUMNS,
        )
        .withColumns(
            {
                "tiles": col("parts") * col("shares"),
                "filter_no": monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    num_tiles, max_tiles_per_filter = (
        value or 1 for value in filters_df.agg(F.sum("tiles"), F.max("tiles")).first()
    )
    filters_df = broadcast_if_small(
        filters_df.withColumn("first_tile", col("filter_no") * max_tiles_per_filter),
        num_tiles,
    )
    routes_df = (
        filter_counts_df.join(filters_df, FILTER_COLUMNS)
        .groupBy(*[col("own")[name].alias(name) for name in FILTER_COLUMNS])
        .agg(collect_list(struct("first_tile", "parts", "tiles")).alias("routes"))
        .checkpoint()
    )

    # Safe to collect: there are at most four large portfolios per rows_per_tile payments.
    portfolio_hash = xxhash64("by portfolio")
    large_portfolios = (
        facts_df.groupBy(portfolio_hash)
        .count()
        .filter(col("count") > rows_per_tile / 4)
        .collect()
    )
    is_split = portfolio_hash.isin([row[0] for row in large_portfolios])
    customer_hash = when(col("customer").isNull(), xxhash64("day", *METRICS)).otherwise(
        xxhash64("customer")
    )

    def get_target_tiles(route: Column) -> Column:
        first_tile = route["first_tile"]
        num_parts = route["parts"]
        return sequence(
            first_tile + pmod("home", num_parts),
            first_tile + route["tiles"] - 1,
            num_parts,
        )

    blocks_df = (
        facts_df.join(broadcast_if_small(routes_df, routes_df.count()), FILTER_COLUMNS)
        .withColumns(
            {
                "is_spread": is_split,
                "home": when(is_split, customer_hash).otherwise(portfolio_hash),
            }
        )
        .withColumn("tiles", flatten(transform("routes", get_target_tiles)))
        .drop("routes", "home", *FILTER_COLUMNS)
        .mapInArrow(
            lambda batches: _pack_tile_blocks(batches, rows_per_tile // 2),
            "tile bigint, block binary",
        )
        .checkpoint()
    )
    start_tile = col("first_tile") + pmod(xxhash64("analysis_id"), "shares") * col(
        "parts"
    )
    exploded_tiles = explode(sequence(start_tile, start_tile + col("parts") - 1))
    return (
        analyses_df.join(filters_df, FILTER_COLUMNS).withColumn("tile", exploded_tiles),
        blocks_df,
        num_tiles,
    )


def run_analyses(analyses_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compute the metric ``value`` and contributing payment or customer count (``behind``) per analysis and group."""
    ensure_checkpoint_dir(analyses_df.sparkSession)
    analyses_df, blocks_df, num_tiles = _partition_into_tiles(analyses_df, facts_df)

    def compute_tile_totals(
        selected_analyses_df: DataFrame, is_split: Column
    ) -> DataFrame:
        """Aggregate each tile. ``is_split`` selects multi-tile portfolios (true), the rest (false) or all (null)."""
        specs_df = selected_analyses_df.select(
            "tile",
            "analysis_id",
            "dataset",
            concat(lit("by "), "grouping").alias("grouping"),
            "on_weekends",
            "metric",
            "left_out",
            concat_ws("/", "dataset", "grouping", "on_weekends").alias("kind"),
            col("metric")
            .isin([name for name, metric in METRICS.items() if metric.is_mean])
            .alias("is_mean"),
            *[unix_date(name).alias(name) for name in ("first_day", "last_day")],
            is_split.alias("is_spread"),
        )
        return (
            specs_df.unionByName(blocks_df, allowMissingColumns=True)
            .repartition(num_tiles, "tile")
            .groupBy("tile")
            .applyInArrow(_aggregate_tile, _TOTALS_SCHEMA)
        )

    is_by_portfolio = col("grouping") == "portfolio"
    single_tile_totals_df = compute_tile_totals(
        analyses_df.filter(is_by_portfolio), lit(False)
    )
    merged_totals_df = (
        compute_tile_totals(analyses_df, when(is_by_portfolio, True))
        .groupBy("analysis_id", "is_mean", "group")
        .agg(F.sum("total").alias("total"), F.sum("behind").alias("behind"))
    )
    value = when(col("is_mean"), try_divide("total", "behind")).when(
        col("behind") > 0, col("total")
    )
    return single_tile_totals_df.unionByName(merged_totals_df).select(
        "analysis_id", "group", value.alias("value"), "behind"
    )


def _summarize_results(results_df: DataFrame) -> DataFrame:
    """Return the group count (``groups``) and highest-valued group (``top``) for each analysis.

    Spark would sort all results to find the max (value, group) struct, so each task first keeps only its top groups.
    """

    def select_top_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in combine_batches(batches, TOTALS_PER_STEP):
            ids = chunk["analysis_id"].combine_chunks().dictionary_encode()
            # Match Spark's ordering: null is the lowest value and NaN the highest.
            analysis_idx = ids.indices.to_numpy()
            value = np.fmin(chunk["value"].fill_null(-np.inf).to_numpy(), np.inf)
            max_values = np.full(len(ids.dictionary), -np.inf)
            np.maximum.at(max_values, analysis_idx, value)
            ties = chunk.filter(value == max_values[analysis_idx]).group_by(
                ["analysis_id", "value"], use_threads=False
            )
            top_groups = ties.aggregate([("group", "max")]).rename_columns(
                {"group_max": "group"}
            )
            group_counts = pa.table(
                {"analysis_id": ids.dictionary, "groups": np.bincount(analysis_idx)}
            )
            yield from pa.concat_tables(
                [top_groups, group_counts], promote_options="default"
            ).to_batches()

    return (
        results_df.select("analysis_id", "value", "group")
        .mapInArrow(
            select_top_groups,
            "analysis_id string, value double, group string, groups bigint",
        )
        .groupBy("analysis_id")
        .agg(
            F.sum("groups").alias("groups"),
            F.max(struct("value", "group")).alias("top"),
        )
    )


def question_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each question sent to the assistant, or report why it cannot be answered.

    Writes new versions of ``results`` (one row per analysis and group) and ``questions``. Returns the latter, with
    each request's ``status``, parsed fields, group count (``groups``) and highest-valued group.
    """
    output = output or new_scratch_path(spark, "question-analysis")
    ensure_checkpoint_dir(spark)
    requests_df, auths_df, customers_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("chat_requests", *DATASETS)
    )
    questions_df = parse_questions(requests_df).checkpoint()
    analyses_df = (
        questions_df.filter(col("problem").isNull())
        .select("analysis_id", *ANALYSIS_COLUMNS)
        .distinct()
    )
    results_df = write_version(
        run_analyses(analyses_df, payment_facts(auths_df, customers_df)),
        f"{output}/results",
    )

    outcomes_df = salted_join(
        questions_df, _summarize_results(results_df), ["analysis_id"], "left"
    ).select(
        "request_id",
        coalesce(
            "problem", when(col("groups") > 0, "answered").otherwise("no_data")
        ).alias("status"),
        "analysis_id",
        *ANALYSIS_COLUMNS,
        "groups",
        col("top.group").alias("top_group"),
        col("top.value").alias("top_value"),
    )
    return write_version(outcomes_df, f"{output}/questions")
