"""Small test corpora and related helpers. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
import pytest

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two words  ",
    "ÉCOLE École école İstanbul ΟΔΟΣ. straße",
    "no break wide\u0085next\x1cfield ́accent é",
    "nul\x00byte 😀😀 中文没有空格 <|endoftext|> it's #tag ##double",
    "line\r\nline\r\n\n \n \nline\nline\n* bullet...\n",
    "12 345 6.78 %%% |||",
    "a a a a a a a a",
    "x" * 20_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random lowercase text in which every fourth word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
            if position % 4
            else rng.choice(["the", "of", "and"])
        )
        for position in range(num_words)
    )


def make_documents(spark, texts, num_partitions: int = 3):
    """Build a DataFrame with one document per text, using its index as ``doc_id``."""
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}") for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA, num_partitions)


def make_dataframe(spark, rows, schema: str, num_partitions: int = 3):
    """Build a DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )


def with_conflicting_columns(df, *column_names: str):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'unrelated' AS `{name}`" for name in column_names))


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("the realistic tables need TEST_DATA_DIR")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    for operator in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop"):
        assert operator not in plan
