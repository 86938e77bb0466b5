import os

import pytest
from tokenizers import Tokenizer

from eventlearn.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
