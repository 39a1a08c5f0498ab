"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from clickflow.llm import quality, samples

ENGLISH = "the cat and the dog went to the house with the old man and they were all very happy that day because of the sun"
PASSAGE = " ".join(f"word{i}" for i in range(25))
CODE = "def f(x):\n    return x\n\nprint(f(1))\n"


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """A folder with labels for some documents of its own."""
    made = str(tmp_path_factory.mktemp("stages"))
    spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").write.parquet(f"{made}/labels.parquet")
    return made


def documents(spark, texts, **more):
    """Documents with nulls, and with columns that bear the names of the operators' own."""
    rows = [(*row, "kept", 1, True) if len(row) == 5 else row for row in ((i, t, "en", "s", None) if not isinstance(t, tuple) else (*t, "en", "s", None) for i, t in enumerate(texts))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_text string, component_id int, accepted boolean")


TEXTS = [None, "", " \n", ENGLISH, ENGLISH, f"{CODE}{PASSAGE}\n\n\tafter  it", f"before\n{PASSAGE}\n{CODE}", PASSAGE, "x" * 30_000, f"{ENGLISH} " * 2000, (20, ENGLISH + " twice"), (20, ENGLISH + " twice"), (None, "no id")]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stage_takes_odd_rows_and_empty_tables(spark, folder, name, stage):
    docs = documents(spark, TEXTS)
    for rows in (docs, docs.where("false"), docs.withColumns({c: F.lit(None).cast(t) for c, t in docs.dtypes if c not in ("doc_id", "text")})):
        out = stage(spark, rows, folder)
        if name != pipeline.STAGES[-1][0]:
            assert out.dtypes == docs.dtypes and out.count() <= rows.count()
        else:
            assert out.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
    without_count = stage(spark, docs.drop("n_chars"), folder)
    assert without_count.count() > 0 or name == "quality"


def test_only_repeated_passages_go_and_layout_stays(spark, folder):
    out = {r.doc_id: r for r in pipeline.no_repeated_passages(spark, documents(spark, TEXTS), folder).collect()}
    assert out[5].text == f"{CODE}{PASSAGE}\n\n\tafter  it" and out[5].n_chars is None
    assert out[6].text == f"before\n{CODE}" and out[6].n_chars == len(out[6].text) and out[6].kept_text == "kept"
    assert 7 not in out and 4 not in out and out[3].text == ENGLISH
    assert {0, 1, 2, 8, 20, None} <= set(out)


def test_one_document_of_each_group_stays(spark, folder):
    kept = [r.doc_id for r in pipeline.one_of_each_group(spark, documents(spark, TEXTS), folder).collect()]
    assert 3 in kept and 4 not in kept and {0, 1, 2, 5, None} <= set(kept)


def test_language_stage_drops_what_has_no_known_language(spark, data_root, folder):
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, " "), (-3, "人人生而自由，在尊严和权利上一律平等。")], "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("long")})
    left = [r.doc_id for r in pipeline.known_language(spark, known.unionByName(odd), folder).select("doc_id").collect()]
    assert min(left) >= 0 and len(left) > 0.95 * known.count()


def test_quality_stage_follows_the_labels(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    left = pipeline.good_quality(spark, docs, folder).select("doc_id", F.lit(True).alias("left"))
    rows = labels.join(docs.select("doc_id"), "doc_id").join(left, "doc_id", "left").collect()
    assert np.mean([bool(r.left) == bool(r.quality) for r in rows]) > 0.9


@pytest.mark.parametrize("good, bad", [(0, 0), (1, 0), (3, 0), (1, 1), (3, 3), (30, 5), (5, 30)])
def test_quality_learns_from_however_few_labels(spark, good, bad):
    rows = [(i, f"a well made sentence about number {i} and the world around it") for i in range(good)] + [(100 + i, f"BUY!!! $$$ {i} $$$ CLICK!!! $$$") for i in range(bad)]
    docs = spark.createDataFrame([*rows, (200, None), (201, ""), (202, "x" * 5000), (202, "again")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows] + [(999, 1), (None, 0), (200, 1)], "doc_id long, quality int")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels if good else labels.where("false"))).collect()
    assert len(scores) == len(rows) + 4 and all(0 <= r.score <= 1 for r in scores)
    if not good:
        assert {r.score for r in scores} == {0.5}


def test_samples_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(samples, "MOST_LABELS", 3)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), F.lit(20_000)).alias("text"), F.when(F.col("id") < 300, F.col("id") % 3).otherwise(F.col("id")).cast("string").alias("lang"))
    rows = samples.labelled_sample(docs, docs.select("doc_id", "lang"), "lang", 10)
    assert {r.lang for r in rows} == {"0", "1", "2"} and len(rows) == 30 and {len(r.text) for r in rows} == {samples.MOST_CHARS}
