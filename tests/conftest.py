import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["person_index", "entity_pages", "article_pages", "gender_labels", "occupation_labels",
          "occupation_fields", "word_tags", "subjectivity_lexicon", "neutral_nouns", "topic_words"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def scales() -> list[str]:
    """sf0.01, plus the small copy with nulls and repeats when it is present."""
    found = ["sf0.01"]
    if os.path.isdir(data_dir("odd")):
        found.append("odd")
    return found


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="leadlens-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``scale`` registered as views."""
    if scale not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
        _DUCK[scale] = con
    return _DUCK[scale]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def sql_rows(scale, sql, columns):
    res = duck(scale).execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
             "boolean": "BOOLEAN", "array<string>": "VARCHAR[]", "array<int>": "INTEGER[]",
             "timestamp": "TIMESTAMP WITH TIME ZONE"}


def assert_same_types(df, scale, sql):
    rel = duck(scale).sql(sql)
    got = dict(zip(rel.columns, [str(t) for t in rel.types]))
    want = {f.name: SQL_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString())
            for f in df.schema.fields}
    assert got == want


def assert_same(df, scale, sql, columns=None):
    columns = columns or df.columns
    if columns == df.columns:
        assert_same_types(df, scale, sql)
    got, want = spark_rows(df, columns), sql_rows(scale, sql, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
