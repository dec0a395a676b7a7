from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{table}.parquet")
    return str(folder)
