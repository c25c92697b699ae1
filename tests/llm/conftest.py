import pytest
import tiktoken

from threadlake.llm.pretokens import PATTERN
from threadlake.llm.vocabulary import load_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture(scope="session")
def encode(ranks):
    """Return an independent reference encoder for full texts, backed by tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
