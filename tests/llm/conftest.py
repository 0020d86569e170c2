"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(realistic) -> list[dict]:
    """Document records from the sample corpus."""
    return pq.read_table(f"{realistic}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_pages(realistic) -> list[dict]:
    """Page records from the sample web crawl."""
    return pq.read_table(f"{realistic}/pages.parquet").to_pylist()
