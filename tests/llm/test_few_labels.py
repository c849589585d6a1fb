"""The quality classifier where labels are rare. All texts are made up."""

import pytest

from stayledger.llm import cotraining


@pytest.fixture(scope="module")
def docs(spark):
    good = [(k, f"the boat number {k} left the harbour early and came back late", "web", "en") for k in range(40)]
    bad = [(k, f"$$$ !!! {k} {k} $$$ WIN WIN WIN $$$ !!!", "web", "en") for k in range(40, 80)]
    return spark.createDataFrame(good + bad, "doc_id long, text string, source string, lang string")


def accepted(docs, labels):
    model = cotraining.fit(docs, labels)
    return {row.doc_id for row in cotraining.score_quality(docs, model).where("accepted").collect()}


def test_one_label_of_each_kind_is_enough(spark, docs):
    labels = spark.createDataFrame([(0, 1), (40, 0)], "doc_id long, quality int")
    assert accepted(docs, labels) == set(range(40))


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(40, 0), (41, 0)]])
def test_all_documents_stay_if_a_kind_has_no_labels(spark, docs, rows):
    assert accepted(docs, spark.createDataFrame(rows, "doc_id long, quality int")) == set(range(80))
