"""Change point detection: splitting a time series into segments with a constant rate.

Spark aggregates the rows to daily counts per series. Each series, which stays small at one row per day, is then
segmented optimally by dynamic programming with PELT pruning (Killick, Fearnhead and Eckley, 2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from tallyglass.operators.insights import without_copies

# Segmentations whose costs differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-7


def _deviance(rows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Return -2 times the Bernoulli log-likelihood of each segment at its observed rate."""
    return -2 * sum(
        count * np.log(np.maximum(count, 1) / rows) for count in (hits, rows - hits)
    )


def find_change_points(rows: np.ndarray, hits: np.ndarray, penalty: float) -> list[int]:
    """Return the segment start indices of the minimum-cost segmentation. Ties go to the longest later segments."""
    cum_rows = np.append(0, np.cumsum(rows))
    cum_hits = np.append(0, np.cumsum(hits))
    min_cost = np.zeros(len(rows) + 1)
    last_start = np.zeros(len(rows) + 1, int)
    starts = np.array([0])
    for end in range(1, len(rows) + 1):
        costs = min_cost[starts] + _deviance(
            cum_rows[end] - cum_rows[starts], cum_hits[end] - cum_hits[starts]
        )
        last_start[end] = starts[np.argmax(costs <= costs.min() + TIE_TOLERANCE)]
        min_cost[end] = costs.min() + penalty
        # Prune starts more than one penalty above the minimum: splitting never raises the deviance,
        # so they cannot become optimal later.
        starts = np.append(
            starts[costs <= min_cost[end] * (1 + 1e-12) + 2 * TIE_TOLERANCE], end
        )
    boundaries = [len(rows)]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[:0:-1]


def segment_by_rate(days: DataFrame, *, penalty: float = 2.0) -> DataFrame:
    """Split each ``series`` into constant-rate segments, given its ``rows`` and ``hits`` per ``day``.

    Each change point costs ``penalty`` times the log of the number of days in the series. Each segment has its
    ``first_day``, ``last_day``, ``rows`` and ``rate``, and the ``shift`` in rate from the previous segment.
    """

    def assign_segments(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        starts = find_change_points(
            series["rows"].to_numpy(),
            series["hits"].to_numpy(),
            penalty * math.log(len(series)),
        )
        return series.append_column(
            "stretch", [np.searchsorted(starts, np.arange(len(series)), side="right")]
        )

    days = days.select("series", "day", "rows", "hits")
    return (
        days.groupBy("series")
        .applyInArrow(
            assign_segments, days.withColumn("stretch", lit(None).cast("bigint")).schema
        )
        .groupBy("series", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("rows").alias("rows"),
            (F.sum("hits") / F.sum("rows")).alias("rate"),
        )
        .withColumn(
            "shift",
            col("rate")
            - lag("rate").over(Window.partitionBy("series").orderBy("stretch")),
        )
        .drop("stretch")
    )


def processor_level_shifts(
    spark: SparkSession, data_dir: str, *, by: str = "processor"
) -> DataFrame:
    """Detect the start and end dates of each processor's outages and of level shifts in its failure rate."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet").select(
        "auth_id",
        col(by).alias("series"),
        col("auth_ts").cast("date").alias("day"),
        (col("approval_status") != "approved").alias("failed"),
    )
    daily_counts = (
        without_copies(auths.dropna())
        .groupBy("series", "day")
        .agg(F.count("*").alias("rows"), count_if("failed").alias("hits"))
    )
    return segment_by_rate(daily_counts).withColumnsRenamed(
        {"series": by, "rows": "auths"}
    )
