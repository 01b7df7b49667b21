import duckdb
import pytest


@pytest.fixture(scope="session")
def small_tables(small_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def small_texts(small_tables) -> dict[int, str | None]:
    return dict(small_tables.sql("SELECT doc_id, text FROM documents").fetchall())
