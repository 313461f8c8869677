import os

import pytest
from tokenizers import Tokenizer

from quayside.llm.tokens import ByteLevelEncoder


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def encoder(spark) -> ByteLevelEncoder:
    return ByteLevelEncoder(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes a full text with `tokenizers` and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
