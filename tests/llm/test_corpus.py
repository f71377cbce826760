import pytest

from rentyield.llm import corpus
from rentyield.llm.corpus import (
    ROW_KEY,
    fetch_texts,
    select_keyed_texts,
    with_counts,
    exclude_rows,
)
from rentyield.session import unless_set
from tests.support import shuffle_row_counts


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(2**20, 1200), (50, 6000), (1, 20_000)]
)
def test_filter_size_affects_shuffle_volume_but_not_results(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(corpus, "MAX_FILTER_WORDS", words)
    docs = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS doc_id", "'text ' || id AS text", "id AS suspect"
    )
    selected_keys = select_keyed_texts(docs.where("suspect % 20 = 0")).drop("text")
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining = exclude_rows(docs, selected_keys)
        fetched = fetch_texts(docs, selected_keys)
        assert sorted(row.suspect for row in remaining.collect()) == [
            i for i in range(20_000) if i % 20
        ]
        assert sorted(row.doc_id or 0 for row in fetched.collect()) == list(
            range(0, 20_000, 20)
        )
    assert (
        max(shuffle_row_counts(remaining) + shuffle_row_counts(fetched))
        <= most_shuffled
    )


@pytest.mark.parametrize(
    ("words", "most_joined"), [(2**20, 800), (1000, 20_000), (1, 20_000)]
)
def test_with_counts_is_correct_for_any_filter_size(
    spark, monkeypatch, words, most_joined
):
    monkeypatch.setattr(corpus, "MAX_FILTER_WORDS", words)
    # The first two rows have a null id and the same text, and differ only in source and count.
    columns = [
        "if(id < 2, NULL, id) AS doc_id",
        "'text ' || id DIV 2 AS text",
        "nullif(id, 0) AS source",
    ]
    docs = select_keyed_texts(spark.range(20_000).selectExpr(*columns), "source")
    counts = docs.selectExpr("*", "int(nvl(source, 0) % 4) AS copies")
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = with_counts(docs, counts, [*ROW_KEY, "source"], "copies")
        actual = sorted((row.source or 0, row.copies) for row in result.collect())
    assert actual == [(i, i % 4) for i in range(20_000)]
    assert min(shuffle_row_counts(result)) <= most_joined
