import pyarrow.parquet as pq
import pytest
import tiktoken

from paymart.llm import bpe, queries
from paymart.llm.encoders import resolve_tokenizer_file

# Pre-tokenization regex used with the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, dict]:
    """Return the rows of the sf0.001 `documents` table, keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def encoder() -> bpe.BytePairEncoder:
    return bpe.BytePairEncoder.from_file(resolve_tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="session")
def expected_ids(encoder):
    """Return a reference encode function that uses tiktoken with the same merge ranks."""
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")
