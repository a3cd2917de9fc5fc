"""Synthetic test corpora and brute-force reference helpers."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from countersign import catalog

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "xa": ["ka", "to", "ri", "mu", "ne", "sho", "ya", "ki"],
    "xb": ["ber", "und", "sch", "ölt", "wei", "ß", "gen", "ach"],
    "xc": ["при", "во", "ст", "ли", "на", "ко", "де", "ям"],
}

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = """
    kept keep_id group_size digest length prefix normalized fingerprint component_id spans row
    redacted line first removed id piece start ids offset sequence_id score label count key sample
    text_hash _word _bits
""".split()


def generate_text(seed: int, num_words: int = 60, lang: str = "xa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


LONG_TEXT = "\n".join(generate_text(seed, 2000) for seed in range(100, 160))

EDGE_CASE_ROWS = [
    (doc_id, text, lang, None, text and len(text) or None)
    for doc_id, text, lang in [
        (1, None, "xa"),
        (2, "", None),
        (3, " \t\r\n", "xa"),
        (4, "12 + 34 = 46", "xb"),
        (5, generate_text(5), "xa"),
        (5, generate_text(5), "xa"),
        (6, generate_text(5).replace(" ", " \n ", 3), None),
        (7, generate_text(7, lang="xb"), "xb"),
        (8, "Ünï 😀 \x00 İstanbul ▁ ﻿ <|endoftext|> don't", "xb"),
        (None, generate_text(9), "xa"),
        (None, generate_text(10), None),
        (-(2**63), LONG_TEXT, "xa"),
        (2**63 - 1, LONG_TEXT + " Kato", "xa"),
    ]
]
EDGE_CASE_TEXTS = [row[:2] for row in EDGE_CASE_ROWS]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def run_reference_sql(job_name: str, data_dir: str, table_name: str) -> Counter:
    """Run a job's reference SQL in DuckDB and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return Counter(connection.sql(catalog.load_sql(job_name)).fetchall())


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
