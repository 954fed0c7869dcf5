import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_column(sample_folder):
    """Return a function that reads one column of a sample table into a dict keyed by the table's first column."""

    def read_column(table_name: str, column: str) -> dict:
        table = pq.read_table(f"{sample_folder}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))

    return read_column


@pytest.fixture(scope="session")
def sample_rows(sample_column) -> list[tuple]:
    return list(sample_column("documents", "text").items())
