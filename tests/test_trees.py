"""Tests for on-disk release trees: every file and line is read or reported exactly once."""

import gzip
import json
from pathlib import Path

import pytest

from countersign.plans.deployment.intake import ingest_release_tree
from countersign.plans.deployment.rollout import deploy_folders
from countersign.schemas import BATCH_ROW
from countersign.sources import listing, trees
from countersign.sources.inputs import Inputs
from countersign.sources.records import FileFormat
from countersign.sources.trees import FileTree
from countersign.sources.versioned import read_version_folders
from countersign.streaming.releases import ingest_version_folder
from tests.rows import person, target
from tests.support import rows_of

# Simulated corruption: a truncated JSON line, and invalid gzip bytes that fail on read.
TRUNCATED_JSON = '{"target_id": 1, "first_'
UNREADABLE = b"not compressed"


def line(name: str, target_id: int | None = 1) -> str:
    return json.dumps({"target_id": target_id, **person(name)})


@pytest.fixture
def plant(tmp_path):
    """Provide a helper that writes files (lines or bytes) to the test tree and returns its root."""

    def write_files(files: dict[str, list[str] | bytes]) -> str:
        root = tmp_path / "re leases [1] 100%"
        for path, content in files.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            if isinstance(content, list):
                content = "".join(f"{text}\n" for text in content).encode()
            (root / path).write_bytes(content)
        return str(root)

    return write_files


@pytest.mark.parametrize("few_files", [100, 1], ids=["by the session", "by executors"])
def test_file_tree_lists_and_reads_nested_empty_and_hidden_files(
    spark, plant, monkeypatch, few_files
):
    monkeypatch.setattr(listing, "_FEW_FILES", few_files)
    monkeypatch.setattr(listing, "_NAMES_AT_ONCE", 3)
    monkeypatch.setattr(trees, "_MOUNTS_AT_ONCE", 2)
    hidden = [".top", "_v/a", "v/.held", "v/_tmp/deep/b+ é", "v/c._COPYING_"]
    visible = ["loose", "v/1-a", "v/_k=1/part-0", "v/x/y/z"]
    files = {path: [f"{path},b,c"] for path in hidden + visible}
    files |= {"v/empty": [], "v/.zipped.gz": gzip.compress(b"v/.zipped.gz,b,c\n")}
    tree = FileTree(spark, plant(files))
    assert dict(rows_of(tree.files, "path", "hidden")) == {
        path: path not in [*visible, "v/empty"] for path in files
    }
    selected_files_df = tree.files.filter("path IN ('loose', 'v/x/y/z')")
    file_metadata = rows_of(selected_files_df, "folder", "file_name", "nested")
    assert file_metadata == [(None, "loose", False), ("v", "z", True)]
    df = tree.read(tree.files, FileFormat("csv", BATCH_ROW.struct))
    assert rows_of(df, "first_name", "path") == sorted(
        (p, p) for p in files if p != "v/empty"
    )


def test_distributed_listing_matches_hadoop_and_splits_large_directory(
    spark, plant, monkeypatch
):
    files = {f"v1/{i}-a": b"x" * (i % 3) for i in range(400)}
    files |= dict.fromkeys(
        ["v2/a/b/c", "v2/.1-a.crc", "v2/.crc", "v2/a.crc", "v3", "w/a"], b"xy"
    )
    root = plant(files)
    Path(root, "v2/nothing").mkdir()
    Path(root, "v2/linked").symlink_to(Path(root, "w"))
    Path(root, "v2/broken").symlink_to(Path(root, "absent"))
    hadoop_listing = rows_of(listing.list_files(spark, root, "v*"))
    assert len(hadoop_listing) == 404 and ("v2/linked/a", 2) in hadoop_listing

    monkeypatch.setattr(listing, "_FEW_FILES", 10)
    distributed_df = listing.list_files(spark, root, "v*")
    assert rows_of(distributed_df) == hadoop_listing
    counts_by_task_df = (
        distributed_df.selectExpr("input_file_name() AS part").groupBy("part").count()
    )
    assert (
        max(count for _, count in counts_by_task_df.collect()) < len(hadoop_listing) / 4
    )


def test_only_selected_files_are_opened(spark, plant):
    tree = FileTree(
        spark, plant({"v/1-a": ["a,b,c"], "v/2.gz": UNREADABLE, "v/.3.gz": UNREADABLE})
    )
    df = tree.read(
        tree.files.filter("file_name = '1-a'"), FileFormat("csv", BATCH_ROW.struct)
    )
    assert rows_of(df) == [("a", "b", "c", "v/1-a")]


def test_rows_from_nested_and_hidden_files_are_tagged_with_version_folder(spark, plant):
    paths = ["version-1.0.0/4-parts/part-0.csv", "version-1.0.0/.held", "drafts/.held"]
    root = plant(dict.fromkeys(paths, ["a,b,c"]) | {"version-1.0.0/5-none.csv": []})
    df = read_version_folders(spark, root, "csv", BATCH_ROW.struct, with_hidden=True)
    tags = rows_of(df, "folder", "source_file")
    assert tags == [("version-1.0.0", ".held"), ("version-1.0.0", "part-0.csv")]


def test_ingest_classifies_each_line_once_across_interruptions_and_reruns(
    spark, deliver, plant, output_dir, stored, stopping_at
):
    deployed = target(3, current_version="1.0.0", last_executed="2")
    targets_df = Inputs(
        spark, deliver(deploy_targets=[target(1), target(2), deployed])
    ).targets
    malformed_lines = [TRUNCATED_JSON, TRUNCATED_JSON, line("c") * 2]
    unknown_target_lines = [line("x", 99), line("x", None)]
    root = plant(
        {
            "version-0/2-setup": [line("s"), line("s", 3)],
            "VERSION-0/1-setup": [TRUNCATED_JSON],
            "Version-0/2-setup": [line("s")],
            "version-1.0.0/1-a": [
                line("a"),
                line("b", 3),
                *malformed_lines,
                *unknown_target_lines,
            ],
            "version-1.0.0/3-parts/part-0": [line("d")],
            "version-1.0.0/.held": [line("e"), ""],
            "version-1.0.0/x-empty": [],
            "loose": [line("f")],
        }
    )
    ingest_release_tree(spark, plant({}) + "/absent", targets_df, output_dir)
    for table in ["target_setups", "deploy_state", "release_file_account"]:
        with stopping_at(table):
            ingest_release_tree(spark, root, targets_df, output_dir)
    assert rows_of(ingest_release_tree(spark, root, targets_df, output_dir)) == [
        ("VERSION-0/1-setup", "bootstrap", 1, 0, 0, 0, 0),
        ("Version-0/2-setup", "bootstrap", 0, 0, 0, 1, 1),
        ("loose", "bad_folder", 0, 0, 0, 1, 0),
        ("version-0/2-setup", "bootstrap", 0, 0, 0, 2, 0),
        ("version-1.0.0/.held", "hidden", 1, 0, 0, 1, 0),
        ("version-1.0.0/1-a", "ok", 3, 2, 1, 1, 0),
        ("version-1.0.0/3-parts/part-0", "nested", 0, 0, 0, 1, 0),
        ("version-1.0.0/x-empty", "bad_file", 0, 0, 0, 0, 0),
    ]
    unparsable_rows = [
        (text, "unparsable") for text in [*malformed_lines, TRUNCATED_JSON, ""]
    ]
    unknown_target_rows = [(text, "unknown_target") for text in unknown_target_lines]
    assert stored("quarantined_lines", "raw_line", "reason") == sorted(
        unparsable_rows + unknown_target_rows
    )
    versions = stored("deploy_state", "target_id", "current_version")
    assert versions == [(1, "0"), (2, None), (3, "1.0.0")]
    assert stored("targets_without_setup") == [(2,)]


def test_deployment_loads_or_reports_all_files_and_skips_applied_files(
    spark, deliver, plant, output_dir, stored
):
    targets_df = Inputs(spark, deliver(deploy_targets=[target()])).targets
    root = plant(
        {
            "version-0/0-setup.json": [line("never")],
            "version-1.0.0/1-a.json.gz": gzip.compress(
                f"{TRUNCATED_JSON}\n{line('a')}\n".encode()
            ),
            "version-1.0.0/2-nobody.json": [
                json.dumps(person("never")),
                line("never", 99),
            ],
            "version-1.0.0/3-empty.json": [],
            "version-1.0.0/4-parts/part-0.json": [line("never")],
            "version-1.0.0/empty.json": [],
            "version-2.0.0/1-later.json.gz": UNREADABLE,
        }
    )
    assert rows_of(
        deploy_folders(spark, root, targets_df, output_dir), "first_name"
    ) == [("a",)]
    columns = [
        "path",
        "label",
        "bad_lines",
        "unknown_lines",
        "pending_lines",
        "targets_set_up",
    ]
    assert stored("release_file_account", *columns) == [
        ("version-0/0-setup.json", "bootstrap", 0, 0, 0, 1),
        ("version-1.0.0/1-a.json.gz", "ok", 1, 0, 1, 0),
        ("version-1.0.0/2-nobody.json", "ok", 0, 2, 0, 0),
        ("version-1.0.0/3-empty.json", "ok", 0, 0, 0, 0),
        ("version-1.0.0/4-parts/part-0.json", "nested", None, None, None, 0),
        ("version-1.0.0/empty.json", "bad_file", 0, 0, 0, 0),
        ("version-2.0.0/1-later.json.gz", "ok", None, None, None, 0),
    ]
    misnamed = stored("misnamed_files", "file_name", "label")
    assert misnamed == [("empty.json", "bad_file"), ("part-0.json", "nested")]

    Path(root, "version-1.0.0/1-a.json.gz").write_bytes(UNREADABLE)
    assert rows_of(
        deploy_folders(spark, root, targets_df, output_dir), "first_name"
    ) == [("a",)]
    assert len(stored("quarantined_lines")) == 3 and stored("missing_versions") == []


@pytest.mark.parametrize(
    ("file_format", "good", "bad"),
    [("json", line("a"), TRUNCATED_JSON), ("csv", "a,b,c", "a,b,c,d")],
)
def test_stream_quarantines_malformed_line_and_loads_valid_lines_once(
    spark, plant, output_dir, stored, stopping_at, file_format, good, bad
):
    def ingest():
        schema = BATCH_ROW.struct
        loaded_df = ingest_version_folder(
            spark, root, "1.0.0", file_format, schema, output_dir
        )
        return rows_of(loaded_df, "first_name", "source_file")

    files = {
        "1-a": [good, bad, good],
        "2-parts/part-0": [good],
        "3-empty": [],
        "_4-held": [good],
    }
    root = plant({f"version-1.0.0/{name}": lines for name, lines in files.items()})
    with stopping_at("rows"):
        ingest()
    assert ingest() == ingest() == [("a", "1-a")] * 2
    assert stored("ingest-1.0.0/quarantined_lines") == [
        ("version-1.0.0/1-a", bad, "unparsable")
    ]
    assert stored("ingest-1.0.0/misnamed_files", "source_file") == [("part-0",)]
    assert stored("ingest-1.0.0/overlooked_files", "label") == [("empty",), ("hidden",)]
