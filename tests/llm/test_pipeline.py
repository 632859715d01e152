"""The corpus pipeline on a whole small table."""

import corpus_pipeline
from sparkprep.session import read_table


def test_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    seen = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == read_table(spark, sf0001, "documents").columns
        assert 0 < docs.count() <= seen
        seen = docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert "copy_no" in mixed.columns and mixed.count() > 0


def test_run(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    assert result.select("text").distinct().count() == result.select("doc_id").distinct().count()


def test_copies_at_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"e{i}" if i in (20, 70, 120, 170) else w for i, w in enumerate(words)]  # shares 176 of 216 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "plain words", None), (2, "12 34 !", None), (3, None, None), (4, "\u6587\u5b57", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 4]


def test_missing_labels_are_filled_with_the_language_found(spark):
    rows = [(1, "der hund und die katze schlafen", "de"), (2, "the dog and the cat are sleeping", "en"),
            (3, "die katze und der hund", None), (4, "the cat and the dog", None), (5, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {1: "de", 2: "en", 3: "de", 4: "en"}
