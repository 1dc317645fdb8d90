"""Run SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame available under its name, e.g. ``{corpus}``.

    The frames are bound by Spark's parameterised SQL, so nothing is
    registered in the session catalog and the result stays one lazy plan.
    """
    return spark.sql(query, **tables)


def sql_over_names(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run any SELECT in which the keyword DataFrames are plain table names.

    The names hold for this statement alone; no view is left in the session.
    """
    bound = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    text = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {bound} SELECT * FROM (\n{text}\n)", **tables)
