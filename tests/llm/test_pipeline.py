"""Each pipeline stage on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "seven wizards carried a brass lantern through the frozen orchard while the bells of the old town rang for the harvest"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "light", "harbour", "green", "signal"]) + str(rng.randrange(99)) for _ in range(80))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(1), prose(1), None, "", f"{prose(2)} {ITEM} {prose(3)}", f"{prose(4)} password=abcdef123 end"]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)], COLUMNS)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_all_stages(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    # Without labels no document is rejected; 1 repeats 0, and 4 holds the benchmark item.
    assert sorted(r.doc_id for r in tokens.collect()) == [0, 2, 3, 5]


def test_stages_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.lit("mine") for name in ("_quality", "score", "_kept_row", "row_key", "_text_key")})
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        assert found.filter("_quality = 'mine' AND score = 'mine' AND _kept_row = 'mine' AND _text_key = 'mine'").count() == found.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept[name] = {r.doc_id: r.text for r in found.collect()}
    assert [sorted(k) for k in kept.values()] == [[0, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 1, 2, 3, 5], [0, 1, 2, 3, 4, 5]]
    assert kept["secret redaction"][5].endswith(" [ASSIGN] end") and kept["secret redaction"][2] is None


def test_rejected_documents_go(spark, tmp_path):
    good = [(k, prose(k), "en", "web", 0) for k in range(0, 200, 2)]
    bad = [(k, "BUY!!! $$$ 1234 #### " * 20, "en", "web", 0) for k in range(1, 200, 2)]
    docs = spark.createDataFrame(good + bad, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 200, 2))
