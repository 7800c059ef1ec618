"""Each stage of the corpus pipeline on made-up documents, and the whole of it."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the and with this from have thing which would their about other".split(),
         "de": "der und mit dies von haben sache welche wurde ihre ueber andere".split()}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(WORDS["de" if i % 3 == 0 else "en"]) + rng.choice("abcdef") for _ in range(80)), "de" if i % 3 == 0 else "en",
             "small" if i % 10 == 0 else "large", 400) for i in range(120)]
    rows += [(200 + i, rows[7][1], "en", "large", 400) for i in range(6)] + [(300, rows[8][1] + " end", "en", "small", 404)]
    rows += [(400, None, None, "large", 0), (401, "", "en", None, 0), (402, "12 -- 34", "en", "large", 8), (403, "That it.", "en", None, 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_stages_keep_clean_documents_and_columns(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    assert known.columns == docs.columns
    assert ids(known) == [i for i in ids(docs) if i not in (400, 401, 402)]
    single = stages["near-duplicates"](spark, known, "")
    assert single.columns == docs.columns
    assert ids(single) == [*range(120), 403]
    mixed = stages["mix"](spark, single, "")
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["n"] for r in mixed.selectExpr("source", "size(split(text, ' ')) as n").groupBy("source").sum("n")
              .withColumnRenamed("sum(n)", "n").collect()}
    assert counts["large"] > 0 and counts["small"] > 12 * 80  # The small source is repeated towards its weight.
    coded = stages["pieces"](spark, mixed, "")
    assert coded.columns == [*docs.columns, "ids"] and coded.where("size(ids) = 0").count() == 0


def test_the_whole_pipeline_and_empty_tables(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert set(ids(corpus_pipeline.run(spark, str(tmp_path)))) <= {*range(120), 403}
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
