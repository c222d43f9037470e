import io
import random
import tracemalloc
import wave

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import audio, subtitles

CUE_SCHEMA = "clip_id bigint, seq int, start_s double, end_s double, text string"


def test_split_and_format(spark):
    eleven = " ".join(f"w{i}" for i in range(11))
    cues = spark.createDataFrame([
        (1, 0, 0.0, 5.0, eleven), (1, 1, 5.0, 10.0, "a b c d e f g"), (1, 2, 10.0, 13.0, "a b c d e f g h"),
        (1, 3, 13.0, 20.0, None), (1, 3, 13.0, 20.0, None), (1, 4, 20.0, 21.0, "  keep\tspaces ")], CUE_SCHEMA)
    split = subtitles.split_cues(cues).orderBy("seq").collect()
    assert [(r.seq, r.src_seq, r.text) for r in split[:3]] == [
        (0, 0, "w0 w1 w2 w3 w4"), (1, 0, "w5 w6 w7 w8 w9"), (2, 0, "w10")]
    assert [r.src_seq for r in split] == [0, 0, 0, 1, 2, 3, 4]
    assert split[-1].text == "  keep\tspaces "
    times = subtitles.timestamps(subtitles.split_cues(cues)).orderBy("seq").collect()
    assert [r.end_srt for r in times[:3]] == ["00:00:01,666", "00:00:03,333", "00:00:05,000"]


def test_clock_time(spark):
    df = spark.createDataFrame([(3661.5,), (0.0,), (360000.25,)], "x double")
    got = [r[0] for r in df.select(subtitles.srt_time(F.col("x"))).collect()]
    assert got == ["01:01:01,500", "00:00:00,000", "100:00:00,250"]


def test_single_cue_srt_and_context(spark):
    cues = spark.createDataFrame([(9, 0, 0.0, 5.0, "hi")], CUE_SCHEMA)
    doc = subtitles.srt_documents(subtitles.split_cues(cues)).collect()[0]
    assert (doc.cue_count, doc.srt) == (1, "1\n00:00:00,000 --> 00:00:05,000\nhi\n\n")
    three = spark.createDataFrame([(9, 0, 0.0, 1.0, "a"), (9, 1, 1.0, 2.0, None), (9, 2, 2.0, 3.0, "c")], CUE_SCHEMA)
    ctx = {r.seq: r.context for r in subtitles.context(subtitles.split_cues(three)).collect()}
    assert ctx[0] == "Current: a\nNext: None\n"
    assert ctx[1] == "Previous: a\nCurrent: None\nNext: c\n"
    assert ctx[2] == "Previous: None\nCurrent: c\n"


def clip(spark, seconds, rate=8000, cid=1):
    n = int(round(seconds * rate))
    return (cid, rate, np.linspace(-0.5, 0.5, n).astype(np.float32).tolist())


def test_windows(spark):
    df = spark.createDataFrame([clip(spark, 0.5, cid=1), clip(spark, 10.9, cid=2), clip(spark, 11.0, cid=3),
                                (4, 8000, None)], "clip_id bigint, rate int, samples array<float>")
    got = {}
    for r in audio.windows(df).collect():
        got.setdefault(r.clip_id, []).append((r.start_s, r.end_s, r.n_samples))
    assert 1 not in got and 4 not in got
    assert sorted(got[2]) == [(0.0, 5.0, 40000), (5.0, 10.0, 40000)]
    assert sorted(got[3]) == [(0.0, 5.0, 40000), (5.0, 10.0, 40000), (10.0, 15.0, 8000)]


def test_preemphasis_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, 1000).astype(np.float32)
    df = spark.createDataFrame([(1, 8000, x.tolist()), (2, 8000, [0.0, 0.0]), (3, 8000, None)],
                               "clip_id bigint, rate int, samples array<float>")
    rows = {r.clip_id: r.samples for r in audio.preemphasis_normalise(df).collect()}
    y = np.append(x[:1], x[1:] - np.float32(0.97) * x[:-1])
    y = y / np.abs(y).max()
    assert np.allclose(np.array(rows[1], dtype=np.float32), y, atol=1e-6)
    assert rows[2] == [0.0, 0.0] and rows[3] is None


def test_enhancing_a_clip_takes_little_memory():
    clip = np.random.default_rng(1).normal(size=20 * 22050).astype(np.float32)
    tracemalloc.start()
    try:
        audio.enhance_samples(clip)
        assert tracemalloc.get_traced_memory()[1] < 60 * clip.nbytes
    finally:
        tracemalloc.stop()


def test_harmonic_keeps_tone_and_drops_clicks():
    rate = 8000
    t = np.arange(rate * 2) / rate
    tone = 0.5 * np.sin(2 * np.pi * 440 * t)
    clicks = np.zeros_like(t)
    clicks[::1000] = 1.0
    out = audio.harmonic(tone + clicks)
    assert len(out) == len(t)
    mid = slice(2048, len(t) - 2048)
    assert np.corrcoef(out[mid], tone[mid])[0, 1] > 0.95
    assert np.abs(out[mid][::1000]).max() < 0.9


def test_wav_round_trip():
    x = np.array([0.0, 0.5, -0.5, 1.0, -1.0], dtype=np.float32)
    data = audio.wav_bytes(x, 16000)
    with wave.open(io.BytesIO(data)) as w:
        assert (w.getframerate(), w.getnchannels(), w.getsampwidth(), w.getnframes()) == (16000, 1, 2, 5)
        pcm = np.frombuffer(w.readframes(5), dtype="<i2")
    assert np.allclose(pcm / 32767, x, atol=1e-4)


def test_transcribe_keeps_failures_visible(spark):
    df = spark.createDataFrame([(1, 8000, 0.0, 5.0, [0.1]), (1, 8000, 5.0, 10.0, [0.0]), (1, 8000, 10.0, 15.0, [0.9])],
                               "clip_id bigint, rate int, start_s double, end_s double, samples array<float>")

    def recogniser(samples, rate):
        if samples[0] > 0.5:
            raise RuntimeError("service unavailable")
        return "hello" if samples[0] > 0 else "  "

    rows = audio.transcribe(df, recogniser).orderBy("start_s").collect()
    assert [r.error is None for r in rows] == [True, True, False]
    assert [(r.seq, r.text) for r in audio.cues(audio.transcribe(df, recogniser)).collect()] == [(0, "hello")]


def test_srt_files_hold_each_document(spark):
    import glob

    from quarry.plans import media_jobs
    from quarry.session import new_run_dir
    cues = spark.createDataFrame([(1, 0, 0.0, 5.0, "hi"), (1, 1, 5.0, 9.0, None), (2, 0, 3661.5, 3662.0, "x")],
                                 CUE_SCHEMA)
    folder = new_run_dir(spark, "test_srt_files")
    docs = {r.clip_id: r.srt for r in media_jobs.write_subtitles(subtitles.split_cues(cues), folder).collect()}
    for clip_id, srt in docs.items():
        files = glob.glob(f"{folder}/srt/clip_id={clip_id}/part-*")
        assert len(files) == 1 and open(files[0], encoding="utf-8").read() == srt
        assert glob.glob(f"{folder}/cues_json/clip_id={clip_id}/part-*")
    assert docs[1] == "1\n00:00:00,000 --> 00:00:05,000\nhi\n\n2\n00:00:05,000 --> 00:00:09,000\nNone\n\n"


def test_exported_wav_files_read_back(spark, sf_tiny):
    import os

    from quarry.plans import media_jobs
    from quarry.session import new_run_dir
    from quarry.sources.files import read_wav_files
    folder = new_run_dir(spark, "test_wav_export")
    written = media_jobs.audio_export_wav(spark, sf_tiny, folder=f"{folder}/wav").collect()
    enhanced = {r.clip_id: (r.rate, r.samples) for r in media_jobs.audio_enhance(spark, sf_tiny).collect()
                if r.samples is not None}
    assert {r.clip_id for r in written} == set(enhanced)
    back = {os.path.basename(r.file_name): r for r in read_wav_files(spark, f"{folder}/wav").collect()}
    for cid, (rate, samples) in enhanced.items():
        r = back[f"clip_{cid}.wav"]
        assert r.rate == rate and np.allclose(np.array(r.samples), np.array(samples), atol=1 / 16384)


def test_coverage_equals_a_plain_sweep(spark):
    rng = random.Random(8)
    clips = {i: rng.choice([None, 0.0, 30.0, 1500.0]) for i in range(30)}
    cues = [(i % 33, s, a := rng.uniform(-5, 1700) if i % 2 else rng.uniform(-2, 33), a + rng.uniform(-1, 40),
             rng.choice(["hi", " \u2003", None, ""]) if rng.random() < 0.5 else "text") for i in range(33) for s in range(rng.randint(0, 40))]
    got = {r.clip_id: tuple(r)[1:] for r in subtitles.coverage(
        spark.createDataFrame(list(clips.items()), "clip_id long, duration_s double"),
        spark.createDataFrame(cues + cues[:50], "clip_id long, seq int, start_s double, end_s double, text string")).collect()}
    assert set(got) == set(clips) | {c[0] for c in cues}
    for i, found in got.items():
        long, mine = clips.get(i), [c for c in cues if c[0] == i]
        spoken = [c for c in mine if (c[4] or "").strip()]
        spans = sorted((max(a, 0.0), b if long is None else min(b, long)) for _, _, a, b, _ in spoken)
        covered, at, gap = 0.0, 0.0, 0.0
        for a, b in spans:
            if b > a:
                gap, covered, at = max(gap, a - at), covered + max(0.0, b - max(a, at)), max(at, b)
        expected = [long, len(mine), len(spoken), covered, covered / long if long else None, None, None]
        if long is not None:
            expected[5:] = [max(gap, long - at), max([0.0] + [c[3] - long for c in mine])]
        assert [x is None for x in found] == [x is None for x in expected]
        assert [x for x in found if x is not None] == pytest.approx([x for x in expected if x is not None])


def test_storage_addresses():
    for given, expected in (("s3a://clips/a", "s3://clips/a"), ("hdfs://n/s3a://x", "hdfs://n/s3a://x")):
        assert audio.arrow_address(given) == expected
