"""Declared schemas of the raw inputs and dictionaries, and a reader for them.

Inputs are read with these schemas rather than inferred, so a scan never
samples the data first and a missing column fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVISION = _struct(("id", L), ("timestamp", T.TimestampType()),
                   ("text", _struct(("_VALUE", S), ("_bytes", L))))

SCHEMAS: dict[str, T.StructType] = {
    "person_index": _struct(("qid", S), ("gender", S), ("occupation", S), ("site_links", S)),
    "entity_pages": _struct(("page_id", L), ("title", S), ("ns", L), ("revision", REVISION)),
    "article_pages": _struct(("page_id", L), ("title", S), ("ns", L),
                             ("redirect", _struct(("_title", S))), ("revision", REVISION)),
    "gender_labels": _struct(("code", S), ("label", S)),
    "occupation_labels": _struct(("code", S), ("label", S), ("line_no", L)),
    "occupation_fields": _struct(("label", S), ("field", S)),
    "word_tags": _struct(("form", S), ("lemma", S), ("pos", S), ("is_stop", B)),
    "subjectivity_lexicon": _struct(("entry_no", L), ("word", S), ("strength", S), ("subj", S)),
    "neutral_nouns": _struct(("noun", S), ("neutral", S)),
    "topic_words": _struct(("category", S), ("word", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
