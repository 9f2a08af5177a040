import pytest

from planwright.llm.bpe import ByteBpeTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteBpeTokenizer(spark)
