"""Convert speech recognition transcripts into captions and SRT subtitles.

Segments have ``rec_id``, ``seq``, ``start_s``, ``end_s`` and ``text``. Rows with the same
``rec_id`` and ``seq`` are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyglass.plans.skew import assign_block_number, with_running_totals
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    glob_paths,
    new_scratch_path,
    get_next_version_path,
    write_named_files,
)

WINDOW_SECONDS = 5
# Segments that exceed both the word and duration limits are split into five-word captions.
MAX_WORDS, MAX_SECONDS, CAPTION_WORDS = 7, 3, 5
CUES_PER_PAGE = 256


def transcript_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    width: int = WINDOW_SECONDS,
    keep_tail: bool = False,
) -> DataFrame:
    """Group each recording's timestamped words into tumbling windows and write them as JSON segments.

    Windows must start before the recording's duration rounded down to whole seconds, so words in the final
    fractional second may be dropped. Set ``keep_tail`` to include them.
    """
    output = output or new_scratch_path(spark, "transcripts")
    segments = spark.read.parquet(f"{data_dir}/transcript_segments.parquet")

    end = col("duration_s") if keep_tail else floor("duration_s")
    windows = (
        segments.select(
            "rec_id",
            "seq",
            "duration_s",
            posexplode("words").alias("position", "spoken"),
        )
        .select("rec_id", "duration_s", "spoken.t", "seq", "position", "spoken.word")
        .withColumn("start_s", floor("t") - pmod(floor("t"), lit(width)))
        .filter((col("word") != "") & (col("start_s") >= 0) & (col("start_s") < end))
        .groupBy("rec_id", "start_s")
        # collect_set deduplicates words from segments that were delivered more than once.
        .agg(
            sort_array(collect_set(struct("t", "seq", "position", "word"))).alias(
                "heard"
            )
        )
        .select(
            "rec_id",
            "start_s",
            (col("start_s") + width).alias("end_s"),
            array_join("heard.word", " ").alias("text"),
            size("heard").alias("word_count"),
        )
    )
    windows.write.mode("overwrite").json(f"{output}/windows")
    return spark.read.schema(windows.schema).json(f"{output}/windows")


def split_captions(segments: DataFrame) -> DataFrame:
    """Convert non-empty segments into captions.

    A segment that exceeds both ``MAX_WORDS`` and ``MAX_SECONDS`` is split into captions of equal duration.
    """
    duration = col("end_s") - col("start_s")
    is_split = col("is_split")
    chunk_no = col("chunk_no")
    num_chunks = when(
        is_split, ceil(size("words") / CAPTION_WORDS).cast("int")
    ).otherwise(1)
    start = col("start_s") + chunk_no * (duration / num_chunks)
    end = col("start_s") + (chunk_no + 1) * (duration / num_chunks)
    text = array_join(
        F.slice("words", chunk_no * CAPTION_WORDS + 1, CAPTION_WORDS), " "
    )
    return (
        segments.filter(col("text") != "")
        .select("rec_id", "seq", "start_s", "end_s", "text")
        .distinct()
        .withColumn("words", regexp_extract_all("text", lit(r"\P{IsWhite_Space}+"), 0))
        .withColumn("is_split", (size("words") > MAX_WORDS) & (duration > MAX_SECONDS))
        .withColumn("chunk_no", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            "rec_id",
            "seq",
            "chunk_no",
            start.alias("start_s"),
            when(is_split, end).otherwise(col("end_s")).alias("end_s"),
            when(is_split, text).otherwise(col("text")).alias("text"),
        )
    )


def caption_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split long transcript segments into short captions that cover the segment's duration without gaps."""
    segments = spark.read.parquet(f"{data_dir}/transcript_segments.parquet")
    return split_captions(segments)


def caption_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caption with the previous and next captions in its recording, as context for correction.

    Very long recordings are partitioned into blocks for the window functions. Cue offsets and neighbouring
    captions are carried across block boundaries.
    """
    segments = spark.read.parquet(f"{data_dir}/transcript_segments.parquet")
    captions = split_captions(segments).withColumn(
        "block", assign_block_number(segments, ["rec_id"], ["seq"])
    )

    sort_key = struct("seq", "chunk_no")
    recording_window = Window.partitionBy("rec_id").orderBy("block")
    # One row per block of a hot recording: a few per shuffle partition at most, so it can be broadcast.
    block_boundaries = (
        captions.filter(col("block") > 0)
        .groupBy("rec_id", "block")
        .agg(
            count("*").alias("cues"),
            min_by("text", sort_key).alias("first"),
            max_by("text", sort_key).alias("last"),
        )
        .select(
            "rec_id",
            "block",
            (F.sum("cues").over(recording_window) - col("cues")).alias("cues_before"),
            lag("last").over(recording_window).alias("before_block"),
            lead("first").over(recording_window).alias("after_block"),
        )
    )

    block_window = Window.partitionBy("rec_id", "block").orderBy("seq", "chunk_no")
    # concat returns null when the text is null, so concat_ws skips the whole line.
    context = concat_ws(
        "",
        concat(lit("Previous: "), coalesce("before", "before_block"), lit("\n")),
        concat(lit("Current: "), "text", lit("\n")),
        concat(lit("Next: "), coalesce("after", "after_block"), lit("\n")),
    )
    return (
        captions.withColumn("place", row_number().over(block_window))
        .withColumn("before", lag("text").over(block_window))
        .withColumn("after", lead("text").over(block_window))
        .join(broadcast(block_boundaries), ["rec_id", "block"], "left")
        .select(
            "rec_id",
            (zeroifnull("cues_before") + col("place")).alias("cue_no"),
            context.alias("context"),
        )
    )


def format_srt_time(seconds: Column) -> Column:
    """Format seconds as ``HH:MM:SS,mmm``, truncating to milliseconds."""
    whole_seconds = floor(seconds)
    hours = floor(whole_seconds / 3600)
    minutes = floor(whole_seconds % 3600 / 60)
    return format_string(
        "%02d:%02d:%02d,%03d",
        hours,
        minutes,
        whole_seconds % 60,
        floor((seconds - whole_seconds) * 1000),
    )


def write_subtitles(spark: SparkSession, segments: DataFrame, output: str) -> DataFrame:
    """Write one subtitle file per recording from raw segments and return each file's contents.

    Each run replaces all files by writing the next version of ``output``; use ``get_latest_subtitle_folder`` to
    locate the current ones. The ``raw`` segments and synchronized ``captions`` are stored alongside them as JSON.
    """
    output = get_next_version_path(spark, output)
    ensure_checkpoint_dir(spark)
    raw = segments.select("rec_id", "seq", "start_s", "end_s", "text")
    raw.write.json(f"{output}/raw")

    captions = split_captions(
        spark.read.schema(raw.schema).json(f"{output}/raw")
    ).checkpoint()
    captions.write.json(f"{output}/captions")

    start = format_srt_time(col("start_s"))
    end = format_srt_time(col("end_s"))
    cues = with_running_totals(
        captions, ["rec_id"], ["seq", "chunk_no"], cue_no=lit(1)
    ).select(
        "rec_id",
        "cue_no",
        format_string("%d\n%s --> %s\n%s\n\n", "cue_no", start, end, "text").alias(
            "cue"
        ),
    )
    # Sort and concatenate cues per page in parallel, so the per-recording task only has to concatenate pages.
    pages = (
        cues.groupBy("rec_id", floor(col("cue_no") / CUES_PER_PAGE).alias("place"))
        .agg(
            count("*").alias("cues"),
            array_join(
                sort_array(collect_list(struct("cue_no", "cue")))["cue"], ""
            ).alias("content"),
        )
        .checkpoint()
    )
    file_name = format_string("%s.srt", "rec_id").alias("name")
    write_named_files(pages.select(file_name, "place", "content"), f"{output}/srt")
    return pages.groupBy("rec_id").agg(
        F.sum("cues").alias("cues"),
        array_join(
            sort_array(collect_list(struct("place", "content")))["content"], ""
        ).alias("srt"),
    )


def get_latest_subtitle_folder(spark: SparkSession, output: str) -> str | None:
    """Return the subtitle folder of the latest completed run, or None if there is none."""
    success_markers = glob_paths(spark, f"{output}/*/srt_files/_SUCCESS")
    return (
        success_markers[-1].removesuffix("_files/_SUCCESS") if success_markers else None
    )


def subtitle_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write SRT subtitles for every recording in the transcript table."""
    segments = spark.read.parquet(f"{data_dir}/transcript_segments.parquet")
    return write_subtitles(
        spark, segments, output or new_scratch_path(spark, "subtitles")
    )
