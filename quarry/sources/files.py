"""File sources: whole JSON documents and PCM WAV clips.

Each file becomes one row. JSON files are read with the text source in
whole-text mode (one row per file, parsed later by the JSON profilers);
WAV files with the binary-file source and decoded on the executors.
"""

from __future__ import annotations

import io
import wave

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package


def read_documents(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """``doc_id, file_name, body``: each matching file read whole.

    ``doc_id`` is a 64-bit hash of the file path, stable across runs.
    """
    raw = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    name = F.input_file_name()
    return raw.select(F.xxhash64(name).alias("doc_id"), name.alias("file_name"), F.col("value").alias("body"))


def decode_wav(data: bytes | None) -> tuple[int | None, np.ndarray | None]:
    """Rate and mono float samples in [-1, 1] of a PCM WAV file; (None, None) when undecodable."""
    if data is None:
        return None, None
    try:
        with wave.open(io.BytesIO(data)) as w:
            rate, channels, width, frames = w.getframerate(), w.getnchannels(), w.getsampwidth(), w.getnframes()
            raw = w.readframes(frames)
    except (wave.Error, EOFError):
        return None, None
    if width == 2:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float32) / 32768.0
    elif width == 1:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float32) - 128.0) / 128.0
    elif width == 4:
        x = np.frombuffer(raw, dtype="<i4").astype(np.float32) / 2147483648.0
    else:
        return None, None
    if channels > 1:
        x = x.reshape(-1, channels).mean(axis=1)
    return rate, x.astype(np.float32)


def read_wav_files(spark: SparkSession, path: str, glob: str = "*.wav") -> DataFrame:
    """``clip_id, file_name, rate, samples`` for every WAV file; samples and rate
    are NULL for a file that cannot be decoded. Multi-channel audio is mixed
    down to mono."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)

    @F.pandas_udf("rate int, samples array<float>")
    def decode(content: pd.Series) -> pd.DataFrame:
        out = [decode_wav(c) for c in content]
        return pd.DataFrame({"rate": [r for r, _ in out], "samples": [s for _, s in out]})

    decoded = files.select(F.xxhash64("path").alias("clip_id"), F.col("path").alias("file_name"),
                           decode("content").alias("d"))
    return decoded.select("clip_id", "file_name", "d.rate", "d.samples")


def read_wav_lengths(spark: SparkSession, path: str, glob: str = "*.wav") -> DataFrame:
    """``file_name`` and ``duration_s`` of every WAV file, from its header; NULL
    where there is none."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)

    def length(data: bytes) -> float | None:
        try:
            with wave.open(io.BytesIO(data)) as w:
                return w.getnframes() / w.getframerate()
        except (wave.Error, EOFError):
            return None

    @F.pandas_udf("double")
    def lengths(content: pd.Series) -> pd.Series:
        return content.map(length).astype("float64")

    return files.select(F.col("path").alias("file_name"), F.nanvl(lengths("content"), F.lit(None)).alias("duration_s"))
