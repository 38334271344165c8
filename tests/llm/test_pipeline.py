"""The corpus pipeline's stages. All texts here are made up for the tests."""

import random

import corpus_pipeline
from eodspark.session import fresh_dir


def test_tokens_keep_the_training_order(spark):
    """Later files are larger, and Spark reads large files first."""
    folder = fresh_dir(spark, "ordered")
    rows = [(i, "s", f"{i} " + " ".join(str(i * k) for k in range(i * 20))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(folder)
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(folder), "")
    assert [row.doc_id for row in tokens.collect()] != list(range(60))
    assert [row.doc_id for row in tokens.orderBy("part", "position").collect()] == list(range(60))


def _text(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone light paper garden window morning silver quiet market".split()) + str(draw.randrange(90))
                    for _ in range(words))


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, _text(1)), (None, _text(2)), (7, _text(3)), (7, _text(4)), (8, _text(4)), (9, _text(5)), (9, _text(5)),
            (None, _text(5)), (10, None), (11, "")]
    docs = spark.createDataFrame([(i, text, "extra") for i, text in rows], "doc_id long, text string, root string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, _text(1)), (None, _text(2)), (7, _text(3)), (7, _text(4)), (9, _text(5)), (10, None)], key=str)


def test_all_stages_run_in_turn(spark, data_root):
    """Every stage passes on what it keeps; the tokens cover what is left."""
    folder = f"{data_root}/sf0.001"
    tokens = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in tokens.select("doc_id").collect()}
    given = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert len(given) / 4 < len(ids) < len(given) and ids <= given
    assert tokens.filter("size(ids) != n_tokens or size(ends) != n_tokens").count() == 0
