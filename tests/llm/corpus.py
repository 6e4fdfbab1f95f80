"""Synthetic test corpora and DataFrame builders that add conflicting column names."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "label",
        "language",
        "score",
        "node",
        "row",
        "key",
        "count",
        "vector",
        "block",
        "item",
    ),
    *(
        "fingerprint",
        "component_id",
        "rank",
        "offset",
        "length",
        "held_out",
        "_lane",
        "odd.name",
    ),
)

# Syllables for each synthetic language. generate_text also adds one word shared by all languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren"],
    "bb": ["sch", "wö", "berg", "ü", "pf"],
    "cc": ["да", "не", "мир", "ло", "ст"],
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "123 !!", "x", "é İ ẞ 🎲 漢字 ▁\x00", "́"]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng, parts = random.Random(str(seed)), []
    for _ in range(num_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4, 5]))
        )
        parts.append(
            rng.choice([word] * 9 + ["zo"])
            + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        )
    return "".join(parts).strip().capitalize()


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls.

    Adds a placeholder column for each name in :data:`CONFLICTING_COLUMN_NAMES` not in the schema.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [
        f"'clash' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    ]
    return (
        spark.createDataFrame(arrow_table, ddl)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    return table(spark, ddl, rows, partitions)
