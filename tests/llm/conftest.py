import pytest

from tests.llm.corpus import make_edge_case_documents, documents, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    labels = [
        (5, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 1),
        (9, 1),
        (9, 0),
        (10, 1),
        (11, 0),
        (12, 0),
    ]
    labels += [(14, 0), (0, 0), (1, None), (None, 1), (3, 7), (999, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_documents"), documents([]))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
