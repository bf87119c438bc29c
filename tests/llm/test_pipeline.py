"""The pipeline's stages, one after the other, on the small tables."""

import os

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_keep_the_columns_and_narrow_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).cache()
        assert out.schema.simpleString() == docs.schema.simpleString() and 0 < out.count() <= before, name
        docs, before = out, out.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == before


def test_texts_left_with_white_space_only_are_dropped(spark):
    shared = prose(9100, 90)
    docs = spark.createDataFrame([(1, shared), (2, shared + "\n"), (3, f"\t{shared} \u3000\r\n"), (4, " \n")], "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.drop_repeats(spark, docs, "").collect()} == {1, 4}


def test_missing_and_repeated_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good = [prose(9000 + n, 120) for n in range(6)]
    rows = [*enumerate(good[:3], 1), (1, good[0]), (2, good[1]), (None, good[3]), (None, good[4]), (None, good[4]),
            (None, good[0]), (None, "too short"), (None, None)]
    given = docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        found = [tuple(row) for row in docs.collect()]
        assert {text for _, text in found} == set(good[:5]) and len({i for i, _ in found}) == len(found), name
    assert len(found) == 5 and {(1, good[0]), (2, good[1]), (3, good[2])} < set(found)
    alone = corpus_pipeline.keep_one_of_each(spark, given, folder).collect()
    assert sorted(row.text or "" for row in alone) == sorted([*good[:5], "too short", ""])


def test_short_ids_can_be_missing_too(spark):
    docs = spark.createDataFrame([(1, prose(9300, 120)), (None, prose(9301, 120))], "doc_id int, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(row.doc_id < 2**62 for row in kept) == [False, True]
