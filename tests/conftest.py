import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("access_log", "log_files", "log_messages", "offset_commits", "hash_snapshot")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("clicktally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clicktally-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.sql("SET TimeZone = 'UTC'")
    return con


def _cell(value, kind):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if kind == "date":
        if hasattr(value, "date") and callable(value.date):
            value = value.date()
        return value.isoformat()
    if kind == "timestamp":
        value = pd.Timestamp(value)
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat(sep=" ")
    if kind == "double":
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "item"):
        value = value.item()
    return value


def _normalise(df: pd.DataFrame, kinds: dict) -> pd.DataFrame:
    return pd.DataFrame(
        {c: [_cell(v, kinds.get(c)) for v in df[c].tolist()] for c in df.columns},
        columns=df.columns, dtype=object,
    )


def _kinds(schema) -> dict:
    kinds = {}
    for field in schema.fields:
        name = field.dataType.typeName()
        if name == "date":
            kinds[field.name] = "date"
        elif name.startswith("timestamp"):
            kinds[field.name] = "timestamp"
        elif name in ("double", "float"):
            kinds[field.name] = "double"
    return kinds


def rows_of(spark_df) -> pd.DataFrame:
    return _normalise(spark_df.toPandas(), _kinds(spark_df.schema))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    """The Spark result holds exactly the expected rows (as a multiset), column order as given."""
    kinds = _kinds(spark_df.schema)
    actual = spark_df.toPandas()
    columns = list(columns or expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a = _normalise(actual[columns], kinds)
    e = _normalise(expected[columns], kinds)
    order = lambda df: df.sort_values(columns, key=lambda s: s.astype(str)).reset_index(drop=True)
    pd.testing.assert_frame_equal(order(a), order(e), check_dtype=False)
