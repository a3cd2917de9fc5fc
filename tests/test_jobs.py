"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from countersign import catalog
from countersign.session import create_sibling_session
from countersign.sources.scratch import materialize
from tests.support import assert_matches_sql, physical_plan

JOBS = catalog.jobs()
CASES = [
    (tables, name)
    for tables in ("sample", "awkward", "empty")
    for name in sorted(JOBS)
    if catalog.has_sql(name) or tables == "empty"
]
# Cartesian and nested loop joins, Python UDFs, and single-partition windows. Only the window
# over the backlog's daily totals may use a single partition.
SLOW_OPERATORS = re.compile(
    r"Cartesian|NestedLoop|EvalPython|InPandas|InArrow"
    r"|Window (?!.*\[report_day#\w+ ASC).*\n.*\n.*Exchange SinglePartition"
)


def check_job(spark, name: str, tables: str, data_dir: str) -> None:
    session = create_sibling_session(spark)
    if tables == "awkward":
        # Disable coalescing so the small dataset spans several partitions, as a large one would.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = JOBS[name](session, data_dir)
    assert not SLOW_OPERATORS.search(physical_plan(result))
    if not catalog.has_sql(name):
        assert result.collect() == []
        return
    sql = catalog.load_sql(name)
    if name in catalog.UNRESOLVED_TIE_COLUMNS:
        (number_col, order_col), result = catalog.UNRESOLVED_TIE_COLUMNS[
            name
        ], materialize(result)
        numbering_sql = f"SELECT {number_col}, {order_col} FROM ({sql})"
        assert_matches_sql(result.select(result.columns[:2]), numbering_sql, data_dir)
        result = result.drop(number_col)
        sql = f"SELECT * EXCLUDE ({number_col}) FROM ({sql})"
    assert assert_matches_sql(result, sql, data_dir) > 0 or tables == "empty"


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every Parquet write, including intermediate ones, for slow operators."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args) -> None:
        assert not SLOW_OPERATORS.search(physical_plan(writer._df))
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, checked_writes):
    """Run the selected cases concurrently, as one job on small tables leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for case in selected:
        data_dir = request.getfixturevalue(f"{case['tables']}_dir")
        futures[case["tables"], case["name"]] = pool.submit(
            check_job, spark, case["name"], case["tables"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
