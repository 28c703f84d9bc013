import pytest

from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def make_documents(*texts):
        rows = [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return edge cases: nulls, empty and long texts, duplicate rows and IDs, and extra columns."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )
