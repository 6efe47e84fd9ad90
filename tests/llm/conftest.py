import pyarrow.parquet as pq
import pytest

from carespine.operators import joins
from tests.llm.tables import write_tables
from tests.support.sessions import FORCE_SPLIT_CONF, configured


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes tables to a temporary data directory and returns its path."""
    return lambda **tables: write_tables(tmp_path, **tables)


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample's (doc_id, text) rows sorted by ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Disable broadcast joins and treat keys with as few as a dozen rows as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with configured(spark, FORCE_SPLIT_CONF):
        yield
