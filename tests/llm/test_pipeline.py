"""The chain of corpus stages on a small folder of tables made up for the test."""

import os
import random

import corpus_pipeline
from marketframe.llm import pieces, queries
from marketframe.session import scratch_path

GOOD = "river stone light meadow quiet evening walks under old bridges where water sings and birds return".split()
BAD = "click buy now free win cash offer deal hot best cheap sale".split()


def _tables(spark):
    rng, rows, labels = random.Random(3), [], []
    for i in range(120):
        good = i % 4 != 0
        text = " ".join(rng.choice(GOOD if good else BAD) + (str(rng.randrange(30)) if good else "") for _ in range(60))
        rows.append((i, text, "en", ("a", "b", None)[i % 3], len(text)))
        labels.append((i, int(good), 0))
    copied = rows[1][1]
    rows += [(200, copied, "en", "a", len(copied)), (201, copied + " once", "en", "b", len(copied) + 5),
             (202, rows[2][1] + " write to ann.lee@mail.example.com today", "en", "a", 0), (203, None, None, None, None), (204, "", "en", "b", 0)]
    folder = scratch_path(spark, "t_pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    folder = _tables(spark)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, "t_stage")
        stage(spark, docs, folder).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        kept[name] = docs.collect()
        if name != "piece encoding":
            assert docs.columns == before.columns
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    good, bad = {i for i in range(120) if i % 4}, {i for i in range(120) if i % 4 == 0}
    assert good <= ids["quality classifier"] and not bad & ids["quality classifier"]
    assert ids["n-gram Jaccard join"] & {1, 200, 201} == {1} and good <= ids["n-gram Jaccard join"]
    assert ids["personal data"] == ids["n-gram Jaccard join"]
    assert not any("@" in (r["text"] or "") for r in kept["personal data"])
    mixed = sorted((r["doc_id"], r["text"] or "") for r in kept["source mix"])
    assert {i for i, _ in mixed} <= ids["personal data"]
    decoded = pieces.decode_pieces(docs, queries.load_vocabulary(os.environ["TOKENIZER_DIR"]))
    assert sorted((r["doc_id"], r[-1] or "") for r in decoded.collect()) == mixed


def test_the_whole_chain_runs_on_empty_tables(spark):
    folder, full = scratch_path(spark, "t_empty"), _tables(spark)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{full}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
