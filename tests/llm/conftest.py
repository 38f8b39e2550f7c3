"""Corpus fixtures that supplement the sample dataset in the operator tests."""

import pytest

from tests.llm import corpora
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    documents = corpora.make_edge_case_documents()
    labels = [
        (row[0], [0, 1, None][i % 3], [0, 1, 7, None][i % 4])
        for i, row in enumerate(documents[:12])
    ]
    return corpora.write(tmp_path_factory.mktemp("odd_corpus"), documents, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def unruly(spark):
    """Return edge-case documents with duplicates, null ids and extra columns that collide with operator columns."""
    return corpora.with_colliding_columns(
        make_df(spark, corpora.make_dirty_documents(), corpora.DOCUMENT_SCHEMA)
    )
