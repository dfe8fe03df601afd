from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.support import setting


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> list[str]:
    """Return the texts of the smallest sample corpus, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use few shuffle partitions, as task startup dominates the many short stages on small data."""
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
