import duckdb
import pytest
import tokenizers

from postlens.llm.tables import TABLES
from postlens.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference encoder that calls the ``tokenizers`` library directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def corpus_db(sample_dir):
    """Yield an in-process DuckDB connection with a view for each sample corpus table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield connection
