import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, blanks, duplicate rows and IDs, long texts and column name clashes."""
    return with_clashing_columns(corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return corpus(spark, [])
