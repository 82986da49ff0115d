import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
