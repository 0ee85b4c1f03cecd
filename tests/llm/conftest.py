import pytest
from tokenizers import Tokenizer

from sitecat.llm.tables import DOCUMENTS
from sitecat.llm.tokenizing import vocabulary_path
from tests.support import load


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return load(sample, DOCUMENTS)


@pytest.fixture(scope="session")
def whole_text_ids():
    """Return a function that encodes a text in a single call, using the tokenizer from the named file."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(str(vocabulary_path(name)))
            tokenizer_cache[name].encode_special_tokens = True
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
