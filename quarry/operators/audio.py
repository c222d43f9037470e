"""Decoded audio clips: checks, enhancement, recognition windows, speech
recognition hooks and WAV encoding.

Clips are ``clip_id, rate, samples array<float>`` (mono, in [-1, 1]).
Per-sample arithmetic that Spark expresses directly (pre-emphasis, peak
normalisation, window slicing) stays in the JVM. Harmonic separation needs
short-time Fourier transforms and median filters, so it runs per clip with
NumPy inside ``mapInArrow``; speech recognition calls a recogniser the
caller supplies, on batches of windows.
"""

from __future__ import annotations

import io
import re
import wave
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_unicode
from quarry.session import ship_package

PRE_EMPHASIS = 0.97
WINDOW_SECONDS = 5
N_FFT = 2048
HOP = 512
KERNEL = 31
MEDIAN_FRAMES = 64


def clip_info(clips: DataFrame) -> DataFrame:
    """Sample count, duration and peak per clip; undecodable clips are flagged."""
    s = F.col("samples")
    n = F.size(s)
    ok = s.isNotNull()
    return clips.select(
        "clip_id", "rate",
        F.when(ok, n).cast("int").alias("n_samples"),
        F.when(ok, n / F.col("rate")).alias("duration_s"),
        F.when(ok, F.array_max(F.transform(s, lambda x: F.abs(x))).cast("double")).alias("peak"),
        F.when(~ok, F.lit("undecodable")).alias("error"))


def pre_emphasis(samples: Column, coef: float = PRE_EMPHASIS) -> Column:
    """``y[0] = x[0]``, ``y[n] = x[n] - coef * x[n-1]``, in single precision.

    The previous samples are the array shifted by one (a zero in front), so
    ``zip_with`` walks both arrays once.
    """
    c = F.lit(coef).cast("float")
    n = F.size(samples)
    prev = F.when(n > 0, F.concat(F.array(F.lit(0.0).cast("float")), F.slice(samples, 1, n - 1))) \
        .otherwise(F.array().cast("array<float>"))
    return F.zip_with(samples, prev, lambda x, p: x - c * p)


def peak_normalise(df: DataFrame, col: str) -> DataFrame:
    """Divide ``col`` by its largest absolute sample, unless that is 0.

    The peak is computed in its own projection and repeated into an array, so
    it is evaluated once per clip rather than once per sample.
    """
    with_peak = df.select("*", F.array_max(F.transform(col, lambda x: F.abs(x))).alias("_peak"))
    peaks = F.array_repeat(F.col("_peak"), F.size(col))
    scaled = F.zip_with(col, peaks, lambda x, p: (x / p).cast("float"))
    return with_peak.select(*[c for c in df.columns if c != col],
                            F.when((F.col("_peak") == 0) | F.col("_peak").isNull(), F.col(col))
                            .otherwise(scaled).alias(col))


def preemphasis_normalise(clips: DataFrame) -> DataFrame:
    emphasised = clips.select("clip_id", "rate", pre_emphasis(F.col("samples")).alias("samples"))
    return peak_normalise(emphasised, "samples")


def windows(clips: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Cut clips into ``seconds``-long windows starting at 0, 5, 10, ... while
    the start is below the whole seconds of the clip; the last window keeps
    the clip's remaining samples, while ``end_s`` is not clamped."""
    whole = F.floor(F.size("samples") / F.col("rate"))
    starts = F.when(F.col("samples").isNotNull() & (whole > 0),
                    F.sequence(F.lit(0), (whole - 1).cast("int"), F.lit(seconds)))

    def window(start: Column) -> Column:
        low = (start * F.col("rate")).cast("int")
        size = F.least((start + seconds) * F.col("rate"), F.size("samples")).cast("int") - low
        return F.struct(start.cast("double").alias("start_s"), (start + seconds).cast("double").alias("end_s"),
                        size.alias("n_samples"), F.slice("samples", low + 1, size).alias("samples"))

    # Windows are cut before rows are made of them: no row carries the whole clip.
    return clips.select("clip_id", "rate", F.inline(F.transform(starts, window)))


# ---------------------------------------------------------------- harmonic separation

def _frames(y: np.ndarray) -> np.ndarray:
    pad = N_FFT // 2
    padded = np.pad(y, (pad, pad))
    count = 1 + (len(padded) - N_FFT) // HOP
    idx = np.arange(N_FFT)[None, :] + HOP * np.arange(count)[:, None]
    return padded[idx]


def _median_filter(m: np.ndarray, axis: int) -> np.ndarray:
    """Median over a window of ``KERNEL`` along ``axis``, edges reflected."""
    half = KERNEL // 2
    pad = [(0, 0), (0, 0)]
    pad[axis] = (half, half)
    padded = np.pad(m, pad, mode="reflect") if m.shape[axis] > half else np.pad(m, pad, mode="edge")
    view = np.lib.stride_tricks.sliding_window_view(padded, KERNEL, axis=axis)
    # The median copies its windows, so only those of some frames exist at a time.
    out = np.empty(m.shape)
    for i in range(0, len(m), MEDIAN_FRAMES):
        out[i:i + MEDIAN_FRAMES] = np.median(view[i:i + MEDIAN_FRAMES], axis=-1)
    return out


def harmonic(y: np.ndarray) -> np.ndarray:
    """The harmonic part of a signal by median-filter separation (FitzGerald,
    DAFx 2010): a soft mask from time-smoothed against frequency-smoothed
    magnitudes, applied to the short-time spectrum and inverted."""
    if len(y) == 0:
        return y
    window = np.hanning(N_FFT + 1)[:-1]
    spec = np.fft.rfft(_frames(y.astype(np.float64)) * window, axis=1)   # frames x bins
    mag = np.abs(spec)
    h = _median_filter(mag, axis=0)
    p = _median_filter(mag, axis=1)
    denom = h ** 2 + p ** 2
    mask = np.divide(h ** 2, denom, out=np.full_like(denom, 0.5), where=denom > 0)
    frames = np.fft.irfft(spec * mask, n=N_FFT, axis=1) * window
    out = np.zeros(len(y) + N_FFT)
    norm = np.zeros(len(y) + N_FFT)
    for i, f in enumerate(frames):
        out[i * HOP:i * HOP + N_FFT] += f
        norm[i * HOP:i * HOP + N_FFT] += window ** 2
    out = np.divide(out, norm, out=np.zeros_like(out), where=norm > 1e-10)
    return out[N_FFT // 2:N_FFT // 2 + len(y)]


def enhance_samples(x: np.ndarray) -> np.ndarray:
    """Pre-emphasis, harmonic part, peak normalisation."""
    x = np.asarray(x, dtype=np.float32)
    if len(x) == 0:
        return x
    y = np.append(x[:1], x[1:] - np.float32(PRE_EMPHASIS) * x[:-1])
    y = harmonic(y).astype(np.float32)
    peak = np.abs(y).max() if len(y) else 0
    return y / peak if peak > 0 else y


def _enhance_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each clip leaves as soon as it is enhanced; no two are held enhanced at once."""
    for batch in batches:
        for i, samples in enumerate(batch.column(2)):
            out, error = None, None
            if not samples.is_valid:
                error = "undecodable"
            else:
                try:
                    out = enhance_samples(samples.values.to_numpy(zero_copy_only=False))
                except Exception as exc:  # the failure is reported in the row, not raised
                    error = f"enhance failed: {exc}"
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([out], pa.list_(pa.float32())),
                pa.array([error], pa.string())], names=["clip_id", "rate", "samples", "error"])


def enhance(clips: DataFrame) -> DataFrame:
    """Enhanced clips: ``clip_id, rate, samples, error`` (one clip per row)."""
    ship_package(clips.sparkSession)
    return clips.select(F.col("clip_id").cast("long"), F.col("rate").cast("int"), "samples").mapInArrow(
        _enhance_batches, "clip_id long, rate int, samples array<float>, error string")


# ---------------------------------------------------------------- recognition

Recogniser = Callable[[np.ndarray, int], str]


def transcribe(windows_df: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Recognise each window; returns every window with ``text`` and ``error``.

    ``recogniser(samples, rate)`` returns the text of a window or raises.
    Failures are kept visible in ``error``; ``cues`` drops them.
    """
    ship_package(windows_df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors = [], []
            for s, rate in zip(pdf["samples"], pdf["rate"]):
                try:
                    texts.append(recogniser(np.asarray(s, dtype=np.float32), int(rate)))
                    errors.append(None)
                except Exception as exc:  # the failure is reported in the row, not raised
                    texts.append(None)
                    errors.append(f"recognition failed: {exc}")
            yield pd.DataFrame({"clip_id": pdf["clip_id"], "start_s": pdf["start_s"], "end_s": pdf["end_s"],
                                "text": texts, "error": errors})

    return windows_df.select("clip_id", "rate", "start_s", "end_s", "samples").mapInPandas(
        run, "clip_id long, start_s double, end_s double, text string, error string")


def cues(transcribed: DataFrame) -> DataFrame:
    """Windows with recognised, non-empty text, numbered per clip from 0."""
    kept = transcribed.where(F.col("error").isNull() & (F.length(strip_unicode(F.col("text"))) > 0))
    order = Window.partitionBy("clip_id").orderBy("start_s")
    return kept.select("clip_id", (F.row_number().over(order) - 1).cast("int").alias("seq"),
                       "start_s", "end_s", "text")


# ---------------------------------------------------------------- WAV

def wav_bytes(samples: np.ndarray, rate: int) -> bytes:
    """16-bit PCM mono WAV."""
    pcm = (np.clip(np.asarray(samples, dtype=np.float64), -1.0, 1.0) * 32767).round().astype("<i2")
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(int(rate))
        w.writeframes(pcm.tobytes())
    return buf.getvalue()


def encode_wav(clips: DataFrame) -> DataFrame:
    """``clip_id, wav binary`` for every decodable clip."""
    ship_package(clips.sparkSession)

    @F.pandas_udf("binary")
    def encode(samples: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else wav_bytes(s, r) for s, r in zip(samples, rate)])

    return clips.where(F.col("samples").isNotNull()).select("clip_id", encode("samples", "rate").alias("wav"))


def arrow_address(folder: str) -> str:
    """A storage address as Arrow spells it: Hadoop's ``s3a`` and ``s3n`` are ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def write_wav_files(encoded: DataFrame, folder: str) -> DataFrame:
    """Write each clip's WAV bytes to ``folder/clip_<id>.wav`` from the executors.

    ``folder`` must be a path or storage address every executor can write.
    Rewriting a file with the same bytes on a task retry is harmless.
    Returns ``clip_id, path, n_bytes``.
    """
    ship_package(encoded.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = FileSystem.from_uri(arrow_address(folder)) if ":/" in folder else (LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        for pdf in batches:
            paths, sizes = [], []
            for cid, data in zip(pdf["clip_id"], pdf["wav"]):
                path = f"{folder}/clip_{cid}.wav"
                with store.open_output_stream(f"{base}/clip_{cid}.wav") as fh:
                    fh.write(data)
                paths.append(path)
                sizes.append(len(data))
            yield pd.DataFrame({"clip_id": pdf["clip_id"], "path": paths, "n_bytes": sizes})

    return encoded.mapInPandas(write, "clip_id long, path string, n_bytes long")
