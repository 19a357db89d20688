"""Data directory fixtures for the edge-case corpus and the empty corpus."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_documents


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty_corpus"), [])
