"""Sample, edge-case and empty datasets used to test every corpus report."""

import pytest

from tests.llm.corpus import edge_case_documents, write_corpus
from tests.support import sample_data_dir


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir("sf0.01")
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        edge_case_documents() if request.param == "odd" else [],
    )
