import json

import numpy as np

from quarry.operators import audio, jsonprofile
from quarry.operators import memory as mem
from quarry.session import new_run_dir
from quarry.sources import files


def test_whole_json_files_round_trip(spark):
    folder = new_run_dir(spark, "test_json_files")
    import os
    os.makedirs(folder)
    docs = {"a.json": {"x": [1, 2, 3, 4], "y": {"z": None}}, "b.json": [{"k": "v"}], "c.json": None}
    for name, doc in docs.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("{broken" if doc is None else json.dumps(doc, indent=2))
    read = files.read_documents(spark, folder)
    report = {r.file_name.rsplit("/", 1)[-1]: r for r in jsonprofile.profile_report(
        jsonprofile.walk_documents(read)).join(read.select("doc_id", "file_name"), "doc_id").collect()}
    assert report["a.json"].paths == ["x[]", "y.z"] and report["a.json"].records == 2
    assert report["b.json"].paths == ["[].k"]
    assert report["c.json"].error == "invalid json"


def test_wav_files_round_trip(spark):
    folder = new_run_dir(spark, "test_wav_files")
    import os
    os.makedirs(folder)
    tone = (0.5 * np.sin(np.arange(800) / 5)).astype(np.float32)
    with open(f"{folder}/tone.wav", "wb") as fh:
        fh.write(audio.wav_bytes(tone, 8000))
    with open(f"{folder}/broken.wav", "wb") as fh:
        fh.write(b"RIFF not really")
    rows = {r.file_name.rsplit("/", 1)[-1]: r for r in files.read_wav_files(spark, folder).collect()}
    assert rows["tone.wav"].rate == 8000
    assert np.allclose(np.array(rows["tone.wav"].samples), tone, atol=1 / 32767)
    assert rows["broken.wav"].samples is None


def test_embed_hook(spark):
    df = spark.createDataFrame([("ab",), ("hello",)], "message string")

    def embedder(texts):
        # A made-up embedder for the test: length and vowel count.
        return [[float(len(t)), float(sum(c in "aeiou" for c in t))] for t in texts]

    got = {r.message: r.embedding for r in mem.embed(df, embedder).collect()}
    assert got == {"ab": [2.0, 1.0], "hello": [5.0, 2.0]}
