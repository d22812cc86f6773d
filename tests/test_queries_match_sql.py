"""Tests that compare every exact-result query with its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.catalog import named_queries, sql_statements
from skyledger.plans import joins, ordering
from skyledger.sources import replay
from skyledger.sources.dataset import TABLES
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, run_sql

STATEMENTS = sql_statements()


def run_selected_queries(
    request: pytest.FixtureRequest, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the queries for the selected tests concurrently, since a single small query leaves most cores idle."""
    spark = request.getfixturevalue("spark")
    queries = named_queries()
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def recorded_results(request, recordings):
    yield from run_selected_queries(request, str(recordings / "sf0.01"))


@pytest.fixture(scope="class")
def odd_results(request, odd_dataset):
    """Run on edge-case data with low thresholds to force hot-key splitting, salted joins and more micro-batches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_BLOCK_ROWS", 4)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        patch.setattr(replay, "ROWS_PER_TASK", 120)
        yield from run_selected_queries(request, odd_dataset)


@pytest.fixture(scope="class")
def empty_dataset(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_dataset")
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="class")
def empty_results(request, empty_dataset):
    yield from run_selected_queries(request, empty_dataset)


@pytest.mark.parametrize("name", STATEMENTS)
class TestOnRecordedData:
    def test_result_equals_sql(self, name, recorded_results, recordings):
        assert_same_rows(
            recorded_results[name].result(),
            run_sql(STATEMENTS[name], str(recordings / "sf0.01")),
        )


@pytest.mark.parametrize("name", STATEMENTS)
class TestOnOddDataWithLargeScalePlans:
    def test_result_equals_sql(self, name, odd_results, odd_dataset):
        expected = run_sql(STATEMENTS[name], odd_dataset)
        assert expected.num_rows
        assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", named_queries())
class TestOnEmptyTables:
    def test_result_equals_sql_or_is_empty(self, name, empty_results, empty_dataset):
        result = empty_results[name].result()
        assert_same_rows(
            result,
            (
                run_sql(STATEMENTS[name], empty_dataset)
                if name in STATEMENTS
                else result[:0]
            ),
        )
