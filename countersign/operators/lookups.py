"""Lookups that preserve row count: no match yields null and multiple matches raise an error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    format_string,
    get,
    lit,
    raise_error,
    struct,
)

from countersign.operators.changes import union_all
from countersign.operators.joins import join_summary

_ROUTE_COLUMN = "_route"
_KEY_COLUMN = "_key"
_AMBIGUITY_COLUMN = "_ambiguity"


@dataclass(frozen=True)
class LookupRoute:
    """A lookup that joins the input's ``key`` column to ``table_key`` in ``table``.

    ``values`` maps output names to columns of ``table``. The route applies to rows for which
    ``when`` is true, or to all rows if there is no condition.
    """

    key: str
    table: DataFrame
    table_key: str
    values: Mapping[str, str]
    when: Column | None = None


def lookup_by_routes(
    df: DataFrame, routes: Sequence[LookupRoute], output_col: str, row_id_col: str
) -> DataFrame:
    """Look up each row using the first applicable route, with no fallback if there is no match.

    All routes share one join on route and key. The match is added as ``output_col`` and should be
    read with ``resolved``. Rows with nothing to look up use ``row_id_col`` as their join key, which
    distributes them evenly and avoids null-key skew.
    """
    output_names = list(
        dict.fromkeys(name for route in routes for name in route.values)
    )
    candidates_df = union_all(
        _build_lookup_candidates(route, index) for index, route in enumerate(routes)
    )
    table_key = lit([route.table_key for route in routes])[col(_ROUTE_COLUMN)]
    error_message = format_string(
        "A lookup found several rows with %s %s.", table_key, _KEY_COLUMN
    )
    matches_df = candidates_df.groupBy(_ROUTE_COLUMN, _KEY_COLUMN).agg(
        struct(
            F.when(count("*") > 1, error_message).alias(_AMBIGUITY_COLUMN),
            *(first(name).alias(name) for name in output_names),
        ).alias(output_col)
    )

    route_cases = [
        lit(index) if route.when is None else F.when(route.when, index)
        for index, route in enumerate(routes)
    ]
    route_index = coalesce(*route_cases)
    join_key = get(array(*(route.key for route in routes)), route_index)
    routed_df = df.withColumns(
        {
            _ROUTE_COLUMN: F.when(join_key.isNotNull(), route_index),
            _KEY_COLUMN: coalesce(join_key, col(row_id_col)),
        }
    )
    return join_summary(routed_df, matches_df, [_ROUTE_COLUMN, _KEY_COLUMN]).drop(
        _ROUTE_COLUMN, _KEY_COLUMN
    )


def resolved(match_col: str, field_name: str) -> Column:
    """Extract one field from a match produced by ``lookup_by_routes``.

    An ambiguous key fails the job only here, when its value is read. Duplicate lookup keys are
    harmless if they are unused, or used only by rows filtered out before this point.
    """
    error_message = col(match_col)[_AMBIGUITY_COLUMN]
    return F.when(error_message.isNull(), col(match_col)[field_name]).otherwise(
        raise_error(error_message)
    )


def lookup(df: DataFrame, route: LookupRoute, row_id_col: str) -> DataFrame:
    """Add the lookup values of a single route as columns."""
    match_col = "_match"
    values = {name: resolved(match_col, name) for name in route.values}
    return (
        lookup_by_routes(df, [route], match_col, row_id_col)
        .withColumns(values)
        .drop(match_col)
    )


def _build_lookup_candidates(route: LookupRoute, route_index: int) -> DataFrame:
    return route.table.dropna(subset=[route.table_key]).select(
        lit(route_index).alias(_ROUTE_COLUMN),
        col(route.table_key).alias(_KEY_COLUMN),
        *(col(column).alias(name) for name, column in route.values.items()),
    )
