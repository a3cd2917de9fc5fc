"""Tests for the command-line interface."""

import pytest

from countersign import catalog
from countersign.cli import main
from tests.rows import association
from tests.support import rows_of


def test_passes_options_to_job_and_saves_result(spark, deliver, output_dir, tmp_path):
    data_dir = deliver(rel_dsr_association=[association(1, 1), association(2, 2)])
    result_path = str(tmp_path / "result")
    job_args = [
        "--condition",
        "dsr_id = 2",
        "--assignments",
        '{"model_id": "model_id + 1"}',
    ]
    main(
        [
            "update_where",
            data_dir,
            "--output-dir",
            output_dir,
            "--save",
            result_path,
            *job_args,
        ]
    )
    assert rows_of(spark.read.parquet(result_path), "id", "model_id") == [
        (1, 10),
        (2, 11),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in catalog.jobs())
