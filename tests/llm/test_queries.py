"""Tests for query parity with reference SQL, Python-free execution of native queries and the CLI."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from wayfold.llm import queries, statements
from wayfold.llm.__main__ import main

QUERIES_WITH_SQL = [
    queries.minhash_near_dedup,
    queries.benchmark_decontamination,
    queries.substring_dedup,
]
NATIVE_QUERIES = [
    queries.source_mixing,
    queries.benchmark_decontamination,
    queries.quality_rules,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create(name)
        sql = getattr(statements, f"{query.__name__.upper()}_SQL")
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_sends_no_python_to_executors(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.delattr("pyspark.core.rdd._prepare_for_python_RDD")
    assert query(spark, small_dir).agg(F.count(F.hash("*"))).first()[0] == 200


def test_cli_writes_all_result_rows(spark, small_dir, tmp_path):
    main(["license_scan", small_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 200
