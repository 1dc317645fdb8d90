"""Readers and writers: exact round trips on rows built here, odd characters included."""

import json
import os
import tempfile
from leadlens.sources.stages import CORPUS_SCHEMA, read_stage, write_stage


def _dir():
    return tempfile.mkdtemp(prefix="leadlens-src-")


def _write(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


# made-up corpus rows with quotes, backslashes, control characters and accents
ODD_CORPUS = [
    ("Q1", "Q6581072", ["Q33999", "Q177220"], "Zoë \"Z\" O'Neil", "Zoë (singer)",
     'She sang "x" \\ y\r\n\ttab \u0001 end'),
    ("Q1", "Q6581072", ["Q33999", "Q177220"], "Zoë \"Z\" O'Neil", "Zoë (singer)",
     'She sang "x" \\ y\r\n\ttab \u0001 end'),
    ("Q2", "Q6581097", [], None, "Ó", " "),
    ("Q3", "Q6581097", None, "n", None, None),
]


def test_json_stage_round_trip(spark):
    df = spark.createDataFrame(ODD_CORPUS, CORPUS_SCHEMA)
    path = os.path.join(_dir(), "stage")
    write_stage(df, path, fmt="json")
    write_stage(df, path, fmt="json")
    back = read_stage(spark, path, CORPUS_SCHEMA, fmt="json")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
