"""Small synthetic corpora and reference implementations of the corpus operators."""

import os
import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptrail.sources.parquet import table_path
from tests.support import make_df

# Edge cases: null or empty text, no words, unusual whitespace, non-Latin scripts and very long
# documents.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 -- !!",
    "a",
    "İstanbul ΣΟΦΌΣ straße é naïve  　 点击 🛒\x00\x1c it's, I'LL.  \n\n end ",
    "x" * 70_000,
    "again and " * 30_000,
]


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random words that share no n-gram with those from other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(num_words)]


def make_documents_df(spark, texts) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame from pairs, or from texts assigned ids starting at 0."""
    texts = list(texts)
    rows = texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
    return make_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def sample_data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(sample_data_dir(scale), table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int = 5
) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, kept`` rows using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            components[a] != components[b]
            and shingle_sets[a]
            and 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in components.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]
