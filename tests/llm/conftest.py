import pytest

from carimbo.llm.queries import PIECE_MODEL
from carimbo.llm.vocabulary import Vocabulary, tokenizer_path
from tests.llm.corpus import TOY_PIECES, serialize_unigram_model


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def toy_vocabulary() -> Vocabulary:
    return Vocabulary(serialize_unigram_model(TOY_PIECES))
