"""Check that exact deduplication and chat formatting run entirely in Spark SQL, even with skewed keys."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

from rentyield.llm import chat
from rentyield.llm.exact_dedup import drop_exact_duplicates
from rentyield.operators import lookup
from tests.support import collect_as_map

PYTHON_TRANSFER_APIS = {
    DataFrame: ("toArrow", "toPandas", "toLocalIterator", "rdd"),
    SparkSession: ("createDataFrame",),
    UserDefinedFunction: ("__init__",),
}


@pytest.fixture(autouse=True)
def no_rows_in_python(monkeypatch):
    for cls, names in PYTHON_TRANSFER_APIS.items():
        for name in names:
            monkeypatch.setattr(
                cls,
                name,
                property(lambda _, name=name: pytest.fail(f"{name} was used")),
            )


def test_formats_oversized_conversation_in_sql(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_ROWS_PER_KEY", 10)
    # Synthetic conversation turns.
    turns_df = spark.range(62).selectExpr(
        "id DIV 60 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'turn ' || id AS text",
    )
    audit_df = chat.audit_windows(chat.format_windows(turns_df, budget=40, history=10))
    assert collect_as_map(audit_df, "conv_id", "n_turns") == {0: 60, 1: 2}


def test_drops_exact_duplicates_in_sql(spark):
    docs_df = spark.range(30).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'Text ', 'text ') || (id % 3) AS text"
    )
    assert collect_as_map(drop_exact_duplicates(docs_df), "doc_id", "text") == {
        27: "text 0",
        28: "Text 1",
        29: "text 2",
    }
