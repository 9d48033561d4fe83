import os

import pytest

from tests.conftest import spark

__all__ = ["spark", "model_path"]


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
