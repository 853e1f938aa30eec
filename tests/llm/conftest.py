import os

import pytest

from coverbook.llm.tokenizing import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def tokenizers():
    if not os.environ.get(TOKENIZER_DIR_ENV_VAR):
        pytest.skip(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds the tokenizer files."
        )
    return os.environ[TOKENIZER_DIR_ENV_VAR]
