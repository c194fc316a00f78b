"""Pipeline that transforms raw documents into a training sequence layout.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///layout

Quality filtering runs first because it is the cheapest check, and deduplication could otherwise keep a
low-quality document over its clean near duplicates. PII is pseudonymised after deduplication and
decontamination so that both compare the original text. Each stage's output is written to shared storage
as Parquet so that it survives executor loss.

Every stage processes long texts without truncation, drops input columns outside the ``documents`` schema,
and returns no rows for empty input. The CLI requires a secret key for pseudonymisation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct

from tallyglass.__main__ import SPARK_CONFIG
from tallyglass.llm.contamination import measure_contamination
from tallyglass.llm.near_duplicates import materialise_ids, near_duplicate_components
from tallyglass.llm.pseudonyms import pseudonymise, get_session_key
from tallyglass.llm.quality import evaluate_quality
from tallyglass.llm.tokens import sequence_layout
from tallyglass.sources.storage import ensure_checkpoint_dir, new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Filtering is by ``doc_id``: if any row is rejected, all rows with that ID are dropped. Rows with a null ID
    are also dropped. Null and empty texts are dropped because they fail the minimum word count.
    """
    docs_with_id = docs.select(*COLUMNS).filter(col("doc_id").isNotNull())
    rejected_ids = evaluate_quality(docs_with_id).filter(~col("kept")).select("doc_id")
    return docs_with_id.join(materialise_ids(rejected_ids), "doc_id", "left_anti")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    If several rows share that ID, keep the one that sorts first by the remaining columns. Rows with a null ID
    are dropped. Null and empty texts are never treated as near duplicates, so they are retained.
    """
    ensure_checkpoint_dir(spark)
    docs_with_id = docs.select(*COLUMNS).filter(col("doc_id").isNotNull())
    duplicate_flags = (
        near_duplicate_components(docs_with_id)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("stays"),
            (count("*") > 1).alias("is_repeated"),
        )
        .filter(~col("stays") | col("is_repeated"))
        .checkpoint()
    )
    unique_docs = docs_with_id.join(
        materialise_ids(duplicate_flags.select("doc_id")), "doc_id", "left_anti"
    )
    deduplicated_by_id = (
        docs_with_id.join(
            materialise_ids(duplicate_flags.filter(col("stays")).select("doc_id")),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.min(struct(*COLUMNS[1:])).alias("first"))
        .select("doc_id", "first.*")
    )
    return unique_docs.unionByName(deduplicated_by_id)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in ``sf_dir``.

    Filtering is by ``doc_id``, as in ``drop_low_quality``. Null and empty texts have no overlap and are retained.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    docs_with_id = docs.select(*COLUMNS).filter(col("doc_id").isNotNull())
    contaminated_ids = (
        measure_contamination(docs_with_id, benchmark)
        .filter(col("contaminated"))
        .select("doc_id")
    )
    return docs_with_id.join(materialise_ids(contaminated_ids), "doc_id", "left_anti")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII using the session key and recompute ``n_chars``. Null text remains null."""
    pseudonymised_docs = pseudonymise(
        docs.select(*COLUMNS), get_session_key(spark, required=False)
    )
    return pseudonymised_docs.withColumn(
        "n_chars", length("text").cast("bigint")
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 4,096 tokens. Null text is treated as empty."""
    return sequence_layout(docs)


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, pseudonymise and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new Parquet table for the layout of the sequences"
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.config(map=SPARK_CONFIG)
        .appName("corpus pipeline")
        .getOrCreate()
    )
    get_session_key(session, required=True)
    run_pipeline(session, arguments.data_dir).write.parquet(arguments.output)
