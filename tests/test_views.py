"""Tests that published views return the same up-to-date rows in every Spark session."""

import os
from pathlib import Path

from pyspark.sql.functions import lit

from countersign.plans.loading.install import install_signoff_release
from countersign.plans.reports.overview import model_overview
from countersign.plans.reports.signoff import signoff_report
from countersign.session import create_sibling_session
from countersign.sources.inputs import Inputs
from countersign.sources.scratch import application_folder
from countersign.sources.stored import StoredTable
from countersign.sources.views import FolderCatalog
from tests.rows import association, review
from tests.support import rows_of


def collect_report_titles(*sessions) -> set:
    return {
        tuple(rows_of(session.table("signoff_report"), "title")) for session in sessions
    }


def count_catalog_entries(spark, folder: str) -> int:
    database = FolderCatalog(spark, folder).qualified("").rstrip(".")
    return spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").count()


def test_installed_views_reflect_writes_via_equivalent_paths_after_report_runs(
    spark, deliver, output_dir, tmp_path
):
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    early_session = create_sibling_session(spark)
    late_session = create_sibling_session(spark)
    signoff_report(early_session, data_dir)
    install_signoff_release(spark, data_dir, output_dir)
    model_overview(late_session, f"file:{data_dir}/")
    initial_entry_count = count_catalog_entries(spark, output_dir)

    Path(tmp_path, "link").symlink_to(output_dir)
    path_variants = [
        f"file:{output_dir}",
        f"file://{tmp_path}//in/../out/",
        f"{tmp_path}/link",
    ]
    for index, folder in enumerate([*path_variants, os.path.relpath(output_dir)]):
        StoredTable(spark, folder, "fact_dsr").update(
            {"dsr_title": lit(f"Title {index}")}
        )
        assert collect_report_titles(spark, early_session, late_session) == {
            ((f"Title {index}",),)
        }
    assert count_catalog_entries(spark, output_dir) == initial_entry_count


def test_report_with_different_inputs_replaces_view_in_all_sessions(
    spark, deliver, output_dir
):
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    install_signoff_release(spark, data_dir, output_dir)
    inputs = Inputs(spark, data_dir)
    entry_counts = set()
    for title in ("Draft", "Final"):
        reviews_df = inputs.reviews.withColumn("dsr_title", lit(title))
        signoff_report(spark, inputs.replace(reviews=reviews_df))
        assert collect_report_titles(spark, create_sibling_session(spark)) == {
            ((title,),)
        }
        entry_counts.add(
            count_catalog_entries(spark, f"{application_folder(spark)}/views")
        )
    assert len(entry_counts) == 1
