"""Publish views by name. Each name refers to one catalog view, never a session-scoped view."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame

from countersign.session import run_concurrently
from countersign.sources.folders import escape_glob
from countersign.sources.inputs import TABLE_SUBSETS, SCHEMAS, Inputs
from countersign.sources.scratch import application_folder, scratch_folder
from countersign.sources.stored import StoredTable
from countersign.sources.views import (
    CATALOG_LOCK,
    FolderCatalog,
    View,
    register_shared_view,
    register_external_table,
    get_view_comment,
)

_log = logging.getLogger(__name__)


def publish_persistent_views(
    tables: Inputs, folder: str, *views: View, succeeds: Inputs | None = None
) -> list[str]:
    """Register views by name in the Spark catalog and return their qualified names.

    Each view reads the tables stored in ``folder`` and reflects later writes to them without being
    republished. All other tables are read from the input files. Views are evaluated lazily.
    ``succeeds`` identifies inputs that the folder supersedes as the up-to-date copy of their
    tables; ``publish_input_view`` will not point the views back at those inputs.
    """
    spark = tables.spark
    catalog = FolderCatalog(tables.spark, folder)
    comment = _origin_comment(succeeds) if succeeds else ""
    qualified_names = []
    for view in views:
        with _register_view_sql(tables, folder, view, store_given=True) as sql:
            qualified_names.append(catalog.define(view.name, sql))
            register_shared_view(
                spark, view.name, f"SELECT * FROM {qualified_names[-1]}", comment
            )
    return qualified_names


def publish_input_view(tables: Inputs, view: View) -> DataFrame:
    """Publish a view over the input tables to all sessions and return its DataFrame.

    An existing view with the same name is replaced, unless it reads tables installed from these
    same inputs. Those tables are more recent, so that view is left unchanged.
    """
    spark = tables.spark
    origin_comment = _origin_comment(tables)

    def publish() -> None:
        with CATALOG_LOCK:
            if origin_comment and get_view_comment(spark, view.name) == origin_comment:
                _log.warning(
                    "%s stays on the tables installed from these inputs", view.name
                )
                return
            with _register_view_sql(
                tables, f"{application_folder(spark)}/views", view
            ) as sql:
                register_shared_view(spark, view.name, sql)

    df, _ = run_concurrently(spark, lambda: tables.read(view), publish)
    return df


@contextmanager
def _register_view_sql(
    tables: Inputs, folder: str, view: View, store_given: bool = False
) -> Iterator[str]:
    """Register a view's source tables, replacing those last published, and yield its SQL."""
    spark = tables.spark
    with FolderCatalog(spark, folder).replacing_files(view.name) as (
        prefix,
        registered_tables,
    ):

        @cache
        def resolve_relation(name: str) -> str:
            schema = SCHEMAS.get(name)
            stored_table = StoredTable(spark, folder, schema.name if schema else name)
            if store_given and tables.is_given(name):
                stored_table.create_if_absent(tables[name])
            if stored_table.exists():
                return stored_table.expose()
            if tables.is_given(name):
                tables[name].write.parquet(
                    scratch_path := scratch_folder(spark, "table")
                )
                pattern = escape_glob(scratch_path)
                struct = tables[name].schema
            elif name in TABLE_SUBSETS:
                return TABLE_SUBSETS[name].subquery(
                    resolve_relation(TABLE_SUBSETS[name].table)
                )
            else:
                pattern = tables.location(schema)
                struct = schema.struct
            # Sessions cache file listings by table name, so use a new name on every publish.
            unique_name = f"{prefix}{name}_{uuid.uuid4().hex}"
            registered_tables.append(
                register_external_table(spark, unique_name, pattern, struct)
            )
            return unique_name

        yield view.text(spark, resolve_relation)


def _origin_comment(tables: Inputs) -> str:
    return (
        f"Follows the tables installed from {origin}"
        if (origin := tables.origin())
        else ""
    )
