"""Tests for stored tables, scratch directories, versioned folders and databases."""

import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from countersign.plans.extracts.tasks import distinct_users
from countersign.schemas import BATCH_ROW, REVIEW_RECORD
from countersign.sources.inputs import Inputs
from countersign.sources.scratch import CHECKPOINT_SETTING, scratch_folder
from countersign.sources.stored import StoredTable
from countersign.sources.versioned import HiddenFilesError, read_version_folders
from tests.support import at, file_mtimes, physical_plan, rows_of, write_inputs


@pytest.fixture
def table(spark, output_dir):
    """Return a factory that reopens the same table on each call to simulate separate runs."""
    return lambda **options: StoredTable(spark, output_dir, "things", **options)


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, name string")


def test_create_if_absent_skips_existing_table(table, things):
    assert table().create_if_absent(things((1, "first")))
    assert not table().create_if_absent(things((2, "second")))
    assert rows_of(table().read()) == [(1, "first")]


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in [1] {a,b}", ref_user_base=[{"user_id": 7}])
    target_dir = str(tmp_path / "out [1] 100%*")
    StoredTable(spark, target_dir, "users").replace(Inputs(spark, data_dir).users)
    assert rows_of(StoredTable(spark, target_dir, "users").read(), "user_id") == [(7,)]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table().read()


def test_labelled_append_is_idempotent(table, things):
    assert table().append(things((1, "a")), "monday")
    assert not table().append(things((1, "a")), "monday")
    assert table().append(things((2, "b")).select("id"), "tuesday")
    assert rows_of(table().read()) == [(1, "a"), (2, None)]
    assert rows_of(table().read_labelled("tuesday")) == [(2, None)]


def test_failed_update_leaves_table_unchanged_and_can_be_retried(table, things):
    original_rows = [(i, "old") for i in range(20)]
    table().replace(things(*original_rows))
    failing_expr = when(col("id") == 19, raise_error("broken row")).otherwise("new")
    with pytest.raises(Exception, match="broken row"):
        table().update({"name": failing_expr}, label="rename")
    assert rows_of(table().read()) == original_rows
    assert table().update({"name": lit("new")}, label="rename")
    assert rows_of(table().read()) == [(i, "new") for i in range(20)]


def test_add_column_evolves_schema_without_rewriting_files(table, things, output_dir):
    table().replace(things((1, "a"), (2, "b")))
    table().upsert(things((2, "c")), ["id"])
    mtimes_before = file_mtimes(output_dir)
    assert table().add_column("flag", "string")
    assert not table().add_column("flag", "string")
    table().append(things((3, "d")).withColumn("flag", lit("Y")))
    assert rows_of(table().read()) == [(1, "a", None), (2, "c", None), (3, "d", "Y")]
    assert mtimes_before.items() <= file_mtimes(output_dir).items()


@pytest.mark.parametrize("max_upserts", [2, 16])
def test_upserts_appends_and_deletes_apply_in_order(table, things, max_upserts):
    def upsert(*rows, removed=()):
        deletes_df = things(*((key, None) for key in removed))
        table(max_upserts=max_upserts).upsert(things(*rows), ["id"], removed=deletes_df)

    upsert((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))
    upsert((1, "f"), (4, "g"), (4, "g"), removed=[2])
    upsert((None, "h"), (2, "i"), removed=[1])
    table().append(things((1, "j"), (5, "k")))
    upsert((5, "l"))
    expected = [(None, "h"), (1, "j"), (2, "i"), (3, "d"), (4, "g"), (4, "g"), (5, "l")]
    assert rows_of(table().read()) == expected


def test_upsert_rejects_changed_key_columns(table, things):
    table().replace(things())
    table().upsert(things((1, "a")), ["id"])
    with pytest.raises(ValueError, match="other keys"):
        table().upsert(things((1, "a")), ["name"])


def fake_session(master: str, settings: dict) -> SimpleNamespace:
    """Return a SparkSession stub with the given master URL and configuration."""
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_folder(session, "table").startswith(
        "hdfs:///shared/countersign-app/table-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(fake_session("yarn", {}), "table")


def test_only_known_inputs_can_be_replaced(spark, empty_dir, things):
    tables = Inputs(spark, empty_dir)
    override_df = things()
    assert tables.replace(users=override_df).users is override_df
    assert tables.users is not override_df
    with pytest.raises(ValueError, match="usres"):
        tables.replace(usres=override_df)


def test_job_runs_on_dataframes_without_input_dir(spark):
    users_df = spark.createDataFrame(
        [(1, "a"), (1, "a")], "user_id bigint, full_name string"
    )
    assert rows_of(distinct_users(spark, Inputs(spark, users=users_df))) == [(1, "a")]
    with pytest.raises(LookupError, match="ref_user_base"):
        distinct_users(spark, Inputs(spark))


def test_read_version_folders_adds_unescaped_folder_and_file_names(spark, tmp_path):
    person = {"first_name": "", "last_name": 'Zoë "Z", Jr', "email_id": None}
    locations = [
        ("version-1.2.3", "01- 100% a+b é.json"),
        ("version-1.2.4 rc", "2-x.json"),
    ]
    for folder, filename in [*locations, ("drafts", "3-x.json")]:
        Path(tmp_path, folder).mkdir()
        Path(tmp_path, folder, filename).write_text(json.dumps(person))

    def read(version):
        return rows_of(
            read_version_folders(spark, tmp_path, "json", BATCH_ROW.struct, version)
        )

    assert read("*") == [(*person.values(), *location) for location in locations]
    assert read("1.2.3") == read("*")[:1]
    assert read("9.9.9") == []


def test_read_version_folders_ignores_case_and_rejects_hidden_data_files(
    spark, tmp_path
):
    def write_and_read(*paths):
        for path in paths:
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).write_text("a,b,c\n")
        return rows_of(
            read_version_folders(spark, tmp_path, "csv", BATCH_ROW.struct), "folder"
        )

    folders = write_and_read(
        "version-1.0.0/1-a.csv", "Version-1.0.1/1-a.csv", "version-1.0.0/_SUCCESS"
    )
    assert folders == [("Version-1.0.1",), ("version-1.0.0",)]
    with pytest.raises(HiddenFilesError, match="_2-a.csv"):
        write_and_read("version-1.0.0/_2-a.csv")


def test_reading_inputs_does_not_modify_session_config(spark, empty_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    assert (
        Inputs(session, empty_dir).reviews.isEmpty()
        and session.conf.getAll == conf_before
    )


def test_exposed_view_reflects_writes_and_schema_changes(spark, table, things):
    table().replace(things((1, "a"), (2, "b"), (None, "c")))
    view = table().expose()
    table().upsert(things((1, "d"), (None, "e")), ["id"], removed=things((2, None)))
    table().append(things((3, "f")))
    table().add_column("note", "string")
    assert rows_of(spark.table(view)) == [
        (None, "e", None),
        (1, "d", None),
        (3, "f", None),
    ]


def test_lookup_with_outlier_key_avoids_full_table_scan(table, things):
    table().replace(things((1, "a"), (500, "b"), (1000, "c")))
    missing_df = table().missing(things((1, "a"), (1000, "c"), (1001, "d")), ["id"])
    assert "LessThanOrEqual(id,1))" in physical_plan(missing_df)
    assert rows_of(missing_df) == [(1001, "d")]


EXPORT = REVIEW_RECORD.pick("dsr_id", "dsr_title", "updated_date_time")
EXPORTED_ROWS = [
    (None, None, None),
    (Decimal(-5), "", at("2023-03-12 02:30")),
    (Decimal(7), "  ", at("2023-11-05 01:30:00.123456")),
    (Decimal("9" * 24), "𝒵" * 40_000, at("2099-12-31")),
]
