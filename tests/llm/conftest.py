"""Shared fixtures: the BPE codec and a reference tokenizer from the ``tokenizers`` library."""

import pytest
from tokenizers import Tokenizer

from textmood.llm.byte_codec import ByteCodec
from textmood.llm.inputs import BPE_FILE, tokenizer_file


@pytest.fixture
def codec():
    return ByteCodec.from_file(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
