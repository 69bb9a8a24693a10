import pytest

from fairrent.llm import queries
from fairrent.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def piece_vocabulary():
    return Vocabulary.load(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(queries.WORD_VOCABULARY)
