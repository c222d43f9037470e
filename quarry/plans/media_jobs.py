"""Audio and subtitle jobs over decoded clips (``audio_clips``) and
transcribed cues (``subtitle_cues``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import audio, subtitles
from quarry.session import new_run_dir, path_write_mode
from quarry.sources.files import read_wav_lengths
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table

CLIPS = "audio_clips"
CUES = "subtitle_cues"


def clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLIPS)


def split_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtitles.split_cues(read_table(spark, tables_dir, CUES))


def audio_clip_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample count, rate, duration and peak per clip, flagging undecodable ones."""
    return audio.clip_info(clips(spark, tables_dir))


def audio_preemphasis_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-emphasis then peak normalisation of every clip."""
    return audio.preemphasis_normalise(clips(spark, tables_dir))


def audio_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second windows sent for recognition."""
    return audio.windows(clips(spark, tables_dir)).drop("rate")


def audio_enhance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-emphasis, harmonic part and peak normalisation of every clip."""
    return audio.enhance(clips(spark, tables_dir))


def audio_export_wav(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Enhanced clips written back as 16-bit WAV files, one per clip."""
    run = new_run_dir(spark, "audio_export_wav")
    enhanced = replace_table(audio_enhance(spark, tables_dir), f"{run}/enhanced")
    encoded = replace_table(audio.encode_wav(enhanced), f"{run}/wav_table")
    return replace_table(audio.write_wav_files(encoded, folder or f"{run}/wav"), f"{run}/written")


def subtitle_split_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long cues split into five-word chunks sharing the cue's time span."""
    return split_cues(spark, tables_dir)


def subtitle_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of each split cue as HH:MM:SS,mmm."""
    return subtitles.timestamps(split_cues(spark, tables_dir))


def subtitle_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous / Current / Next text per split cue."""
    return subtitles.context(split_cues(spark, tables_dir))


def write_subtitles(split: DataFrame, folder: str) -> DataFrame:
    """Write one SRT file per clip and each clip's cue list as JSON lines.

    Returns the SRT documents read back. The text writer ends every row with
    a newline, so the document is written without its own last newline.
    """
    spark = split.sparkSession
    docs = replace_table(subtitles.srt_documents(split), f"{folder}/srt_table")
    (docs.select("clip_id", F.expr("substring(srt, 1, length(srt) - 1)").alias("value"))
     .repartition("clip_id").write.mode(path_write_mode(folder)).partitionBy("clip_id").text(f"{folder}/srt"))
    (split.repartition("clip_id").write.mode(path_write_mode(folder)).partitionBy("clip_id")
     .json(f"{folder}/cues_json"))
    return spark.read.parquet(f"{folder}/srt_table")


def subtitle_srt(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One SRT document per clip, written as files together with the cue lists."""
    return write_subtitles(split_cues(spark, tables_dir), folder or new_run_dir(spark, "subtitle_srt"))


def subtitle_job(spark: SparkSession, tables_dir: str, recogniser: audio.Recogniser,
                 folder: str | None = None) -> DataFrame:
    """The whole subtitle job: enhance clips, cut windows, recognise text,
    split cues and write SRT files. ``recogniser(samples, rate)`` gives a
    window's text."""
    run = folder or new_run_dir(spark, "subtitle_job")
    enhanced = replace_table(audio.enhance(clips(spark, tables_dir)), f"{run}/enhanced")
    wins = audio.windows(enhanced.where(F.col("error").isNull()))
    recognised = replace_table(audio.transcribe(wins, recogniser), f"{run}/recognised")
    split = subtitles.split_cues(audio.cues(recognised))
    return write_subtitles(split, run)


def subtitle_quality_check(spark: SparkSession, tables_dir: str, wav_folder: str) -> DataFrame:
    """Coverage, longest gap and overrun of each clip's subtitles against its
    audio, a file ``clip_<id>.wav`` in ``wav_folder``."""
    number = F.regexp_extract("file_name", r"clip_(-?\d+)\.wav$", 1).try_cast("bigint")
    lengths = read_wav_lengths(spark, wav_folder).select(number.alias("clip_id"), "duration_s")
    known = clips(spark, tables_dir).select("clip_id").join(lengths, "clip_id", "left")
    return subtitles.coverage(known, read_table(spark, tables_dir, CUES))
