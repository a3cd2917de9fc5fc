"""Tests for stored table definitions: constraints, key sequences and file layouts."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, udf

from countersign.operators.constraints import WriteRejectedError
from countersign.operators.keys import KeySequence
from countersign.plans.loading.install import SignoffRelease
from countersign.plans.loading.maintenance import update_where
from countersign.plans.loading.scripts import run_script
from countersign.schemas import REVIEWS
from countersign.session import create_sibling_session
from countersign.sources import stored as stored_module
from countersign.sources.checked import Append, Update
from countersign.sources.definitions import TableDefinition
from countersign.sources.folders import list_paths
from countersign.sources.inputs import Inputs
from countersign.sources.layouts import Clustered, Layout, Partitioned
from countersign.sources.stored import StoredTable
from countersign.sources.writes import glob_from_number
from tests.rows import association
from tests.support import at, file_mtimes, physical_plan, rows_of

TITLES = REVIEWS.pick("dsr_id", "dsr_title")
LAYOUTS = [Layout(), Partitioned("length(dsr_title)", 4), Clustered("dsr_id", 4)]


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens a table from its path alone, as a new run would."""
    return lambda name="titles": StoredTable(spark, str(tmp_path / "out 100%"), name)


@pytest.fixture
def titles(spark):
    return lambda *rows: spark.createDataFrame(list(rows), TITLES.struct)


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: type(layout).__name__)
def test_reads_and_views_are_consistent_for_all_write_operations(
    spark, table, titles, layout
):
    expected = {dsr_id: "x" * (dsr_id % 3) for dsr_id in range(60)}
    table().create_if_absent(titles(*expected.items()), TableDefinition(TITLES, layout))
    view = table().expose()
    snapshot_df = table().read()

    table().update({"dsr_title": lit("few")}, col("dsr_id") == 1)
    table().append(titles((60, "x")))
    table().update({"dsr_title": lit("yy")}, col("dsr_title") == "x")
    table().upsert(titles((2, "a"), (61, "b")), ["dsr_id"], removed=titles((4, None)))
    table().upsert(titles((2, "c")), ["dsr_id"])
    table().add_column("note", "string")
    expected |= dict.fromkeys([*range(1, 60, 3), 60], "yy") | {
        1: "few",
        2: "c",
        61: "b",
    }
    rows = [(dsr_id, title, None) for dsr_id, title in expected.items() if dsr_id != 4]
    assert rows_of(table().read()) == rows_of(spark.table(view)) == rows
    assert table().compact() and not table().compact()
    assert (
        rows_of(create_sibling_session(spark).table(view)) == rows
        and snapshot_df.count() == 60
    )
    assert (
        spark.sql(f"SHOW TABLES IN {view.partition('.')[0]} LIKE 'titles*'").count()
        == 2
    )


def test_all_write_operations_reject_constraint_violations(table, titles):
    table().create_if_absent(titles((1, "a"), (2, "b")), TableDefinition(TITLES))
    invalid_writes = [
        (lambda: table().append(titles((1, "c"), (3, "d"), (3, "e"))), (0, 0, 2)),
        (lambda: table().append(titles((4, None), (None, "x" * 501))), (2, 1, 0)),
        (lambda: table().upsert(titles((1, "c"), (1, None)), ["dsr_id"]), (1, 0, 1)),
        (lambda: table().update({"dsr_id": lit(2)}, col("dsr_id") == 1), (0, 0, 1)),
        (lambda: table().replace(titles((5, "𝒵" * 501), (6, "𝒵" * 500))), (0, 1, 0)),
    ]
    for write, expected in invalid_writes:
        with pytest.raises(WriteRejectedError) as exc_info:
            write()
        violations = exc_info.value.violations
        assert (
            violations.null_rows,
            violations.long_rows,
            violations.repeated_keys,
        ) == expected
    assert rows_of(table().read()) == [(1, "a"), (2, "b")]


def test_validated_append_evaluates_input_once(spark, table, titles):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda title: call_count.add(1) or title).asNondeterministic()
    table().create_if_absent(titles((1, "a")), TableDefinition(TITLES))
    table().append(
        titles((2, "b"), (3, "c")).withColumn("dsr_title", counting_udf("dsr_title"))
    )
    assert call_count.value == 2


@pytest.mark.parametrize(
    ("start", "step", "keys"), [(1, 1, [1, 3]), (-5, -10, [-25, -5])]
)
def test_sequence_does_not_scan_table_or_reuse_deleted_keys(
    table, titles, monkeypatch, start, step, keys
):
    def append_titles(*new_titles):
        df = titles(*((None, title) for title in new_titles)).drop("dsr_id")
        with monkeypatch.context() as patch:
            patch.delattr(StoredTable, "read")
            table().append_numbered(df, "dsr_id", ["dsr_title"])

    table().create_if_absent(
        titles(), TableDefinition(sequence=KeySequence("dsr_id", start, step))
    )
    append_titles("a", "b")
    table().replace(table().read().filter("dsr_title = 'a'"))
    append_titles("c")
    assert rows_of(table().read(), "dsr_id") == [(key,) for key in keys]


def test_update_write_size_is_proportional_to_changed_rows(
    spark, deliver, output_dir, stored
):
    years = [at(f"{year}-01-01") for year in range(2000, 2020)]
    associations = [
        association(i, i, association_date=years[i % 20]) for i in range(40_000)
    ]
    data_dir = deliver(rel_dsr_association=associations)

    def measure_write(condition: str) -> int:
        before = file_mtimes(output_dir)
        update_where(spark, data_dir, output_dir, condition)
        new_files = file_mtimes(output_dir).keys() - before.keys()
        return sum(
            path.stat().st_size for path in new_files if path.suffix == ".parquet"
        )

    table_bytes = measure_write("false")
    two_year_bytes = measure_write("year(association_date) < 2002")
    one_row_bytes = measure_write("id = 7")
    assert (
        0 < 4 * one_row_bytes < two_year_bytes < table_bytes / 8
        and measure_write("id = 7") == 0
    )
    assert len(list(Path(output_dir).glob("*/*.parts.*/stored_part=*"))) == 2
    flags = stored("rel_dsr_association", "id", "is_active")
    assert flags == [(i, "0" if i % 20 < 2 or i == 7 else "1") for i in range(40_000)]


def test_installed_reviews_and_associations_join_without_shuffle(
    spark, configure, sample_dir, output_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, sample_dir)
    release = SignoffRelease(inputs, output_dir)
    release.install()
    reviews = release.tables["reviews"]
    associations = release.tables["associations"]
    associations.append_numbered(inputs.associations.drop("id"), "id", ["dsr_id"])
    sql_df = spark.sql(
        f"SELECT id FROM {reviews.expose()} JOIN {associations.expose()} USING (dsr_id)"
    )
    for joined_df in (reviews.read().join(associations.read(), "dsr_id"), sql_df):
        assert "Exchange" not in physical_plan(joined_df)
        assert (
            joined_df.count()
            == 2 * inputs.reviews.join(inputs.associations, "dsr_id").count()
        )


def test_scripts_are_applied_and_conflicting_script_id_is_rejected(table, titles):
    def run_update(title, script_id=None, log_table="log"):
        script = [Update({"dsr_title": lit(title)})]
        outcomes_df = run_script(table(), TITLES, script, table(log_table), script_id)
        return rows_of(outcomes_df, "accepted") + rows_of(table().read(), "dsr_title")

    table().replace(titles((1, "old")))
    assert run_update("A") == [(True,), ("A",)] and run_update("B") == [(True,), ("B",)]
    assert run_update(None) == [(False,), ("B",)]
    assert run_update("C", "monday") == [(True,), ("C",)]
    with pytest.raises(ValueError, match="other statements"):
        run_update("D", "monday", log_table="fresh_log")


def test_script_violation_counts_cover_entire_resulting_table(table, titles):
    table().replace(titles((1, "x" * 501), (2, "x" * 501)))
    script = [
        Update({"dsr_id": col("dsr_id") + 1}),
        Append(titles((1, None))),
        Update({"dsr_title": lit("short")}),
        Append(titles((3, "new"))),
    ]
    outcomes_df = run_script(table(), TITLES, script, table("log"))
    assert rows_of(outcomes_df.drop("broken")) == [
        (1, 0, 2, 0, False, 2),
        (2, 1, 2, 1, False, 2),
        (3, 0, 0, 0, True, 2),
        (4, 0, 0, 0, True, 3),
    ]


@pytest.mark.parametrize(
    "schema", [TITLES, TITLES.widened()], ids=["bigint", "24 digits"]
)
def test_validated_append_skips_stored_data_outside_its_key_range(
    table, titles, schema
):
    def make_batch(*ids):
        return titles(*((dsr_id, "a") for dsr_id in ids)).to(schema.struct).coalesce(1)

    table().create_if_absent(make_batch(1, 2), TableDefinition(schema))
    table().append(make_batch(5, 7))
    # Corrupt the first file's key column while leaving its Parquet footer intact.
    (first_file,) = Path(table().path).glob("*.full.*/*.parquet")
    first_file.write_bytes(b"PAR1" + b"\xff" * 20 + first_file.read_bytes()[24:])
    first_file.with_name(f".{first_file.name}.crc").unlink()

    assert table().append(make_batch(6, 8))
    with pytest.raises(WriteRejectedError) as exc_info:
        table().append(make_batch(5, 8, 9, 9))
    assert exc_info.value.violations.repeated_keys == 3
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table().append(make_batch(0, 3))


@pytest.mark.parametrize("least", [0, 1, 9, 10, 199, 200, 10**9 - 1])
def test_glob_matches_folders_numbered_at_or_above_minimum(spark, tmp_path, least):
    numbers = [1, 2, 9, 10, 11, 99, 198, 199, 200, 1000, 10**9 - 1]
    for number in numbers:
        (tmp_path / f"{number:09d}.append.rows").mkdir()
    paths = list_paths(spark, f"{tmp_path}/{glob_from_number(least)}")
    assert [int(Path(path).name[:9]) for path in paths] == [
        n for n in numbers if n >= least
    ]


def test_write_does_not_list_full_commit_history(table, titles, monkeypatch):
    open_table, listings = table(), []
    for dsr_id in range(6):
        (open_table if dsr_id % 2 else table()).append(
            titles((dsr_id, "a")), f"batch-{dsr_id}"
        )

    def spy_list_paths(spark, pattern):
        listings.append(list_paths(spark, pattern))
        return listings[-1]

    monkeypatch.setattr(stored_module, "list_paths", spy_list_paths)
    assert open_table.append(titles((6, "a"))) and not open_table.append(
        titles((0, "a")), "batch-0"
    )
    assert rows_of(open_table.read(), "dsr_id") == [(dsr_id,) for dsr_id in range(7)]
    assert max(map(len, listings)) == 1


def test_open_table_ignores_write_after_success_marker_is_deleted(table, titles):
    open_table = table()
    open_table.append(titles((1, "a")))
    open_table.append(titles((2, "b")), "second")
    max(Path(open_table.path).glob("*/_SUCCESS")).unlink()
    assert open_table.append(titles((2, "c")), "second")
    assert rows_of(open_table.read()) == rows_of(table().read()) == [(1, "a"), (2, "c")]


def test_bucketed_table_updates_reads_and_compacts_without_shuffle(
    spark, configure, table, titles, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = dict.fromkeys(range(200), "a")
    definition = TableDefinition(TITLES, LAYOUTS[-1])
    for name in ("titles", "others"):
        table(name).create_if_absent(titles(*expected.items()), definition)
    view = table().expose()
    other_df = table("others").read().select("dsr_id")
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def spy_save_as_table(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    table().upsert(
        titles((1, "b"), (2, "b"), (200, "b")), ["dsr_id"], removed=titles((3, None))
    )
    table().update({"dsr_title": lit("c")}, col("dsr_id") == 2)
    expected |= {1: "b", 2: "c", 200: "b"}
    del expected[3]
    for df in (table().read(), spark.table(view)):
        joined_df = df.join(other_df, "dsr_id")
        assert "Exchange" not in physical_plan(joined_df)
        assert rows_of(joined_df) == sorted(expected.items())[:-1]

    table().append(titles((201, "a")))
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    table().compact()
    table().update({"dsr_title": lit("d")}, col("dsr_id") >= 100)
    expected |= dict.fromkeys(range(100, 202), "d")
    assert len(plans) == 2 and "Exchange" not in "".join(plans)
    assert len(list(max(Path(table().path).iterdir()).glob("*.parquet"))) == 4
    assert (
        rows_of(table().read())
        == rows_of(spark.table(view))
        == sorted(expected.items())
    )


def test_updating_bucket_key_moves_rows_to_new_bucket(spark, table, titles):
    initial_df = titles(*((dsr_id, "a") for dsr_id in range(40)))
    table().create_if_absent(initial_df, TableDefinition(TITLES, LAYOUTS[-1]))
    spark.range(20).createOrReplaceTempView("moving")
    table().update(
        {"dsr_id": col("dsr_id") + 40}, expr("dsr_id IN (SELECT id FROM moving)")
    )
    positions = rows_of(table().read_with_places(), "part_no", "row_no")
    assert (
        len(set(positions)) == 40
        and table().read().filter("dsr_id IN (19, 20, 47)").count() == 2
    )


@pytest.mark.parametrize("label", ["", "rows", "2024/1.2.3", "10:30"])
def test_rejects_labels_that_would_lose_or_duplicate_writes(table, titles, label):
    table().append(titles((1, "a")))
    for operation in (
        lambda: table().has(label),
        lambda: table().append(titles((2, "b")), label),
    ):
        with pytest.raises(ValueError, match="label cannot"):
            operation()
    assert rows_of(table().read()) == [(1, "a")]
