import os

import pytest
import tokenizers

from barledger.llm.queries import VOCABULARY, load_default_tokenizer
from barledger.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY}", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_folder) -> Tokenizer:
    return load_default_tokenizer(spark, tokenizer_folder)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder):
    """A reference encoder that gets token ids directly from the `tokenizers` library."""
    model = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_folder, VOCABULARY))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids
