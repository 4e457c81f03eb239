import pytest

from streamgauge.llm.corpus import get_piece_model_path
from streamgauge.llm.language import Vocabulary
from streamgauge.llm.tokenization import PieceModel


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.of_model(get_piece_model_path())


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel(get_piece_model_path())
