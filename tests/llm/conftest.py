"""Document fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    docs_df = corpora.create_documents_df(spark, corpora.generate_edge_case_corpus())
    return corpora.write_data_dir(tmp_path_factory.mktemp("odd"), documents=docs_df)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def corpus(request):
    """Return a data directory and its documents, for both the edge-case and sample corpora."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, corpora.read_table_rows(data_dir, "documents", "doc_id", "text")


@pytest.fixture
def no_docs(spark):
    return corpora.create_documents_df(spark, [], ", source string")
