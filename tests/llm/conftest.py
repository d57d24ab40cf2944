from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_feeds):
    """About a thousand documents in four languages, as dictionaries."""
    return pq.read_table(Path(sample_feeds) / "documents.parquet").to_pylist()
