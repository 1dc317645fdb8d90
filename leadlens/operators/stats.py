"""Aggregations of the descriptive study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARGIN = 0.001
SKETCH_ACCURACY = 10_000  # rank error of the sketch: at most one in so many, a tenth of the margin


def share(df: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """Add ``out`` = 100 x value / (sum of value over all rows).

    The total is a scalar subquery: Spark computes it once and inlines it.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(out, F.try_divide(F.col(value) * 100.0, total))


def share_within(df: DataFrame, value: str, by: list[str], out: str = "pct") -> DataFrame:
    """Add ``out`` = 100 x value / (sum of value within group ``by``)."""
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    return (df.join(F.broadcast(totals), by, "left")
            .withColumn(out, F.try_divide(F.col(value) * 100.0, F.col("_total")))
            .drop("_total"))


def summary(df: DataFrame, value: str, by: list[str], rows: str = "rows",
            names: tuple[str, str, str, str] = ("min", "max", "mean", "median")) -> DataFrame:
    """Per group: row count, min, max, mean and exact median of ``value``.

    A sketch first gives two values that surely enclose the median, with about ``2 * MARGIN``
    of the group's rows between them.  The rows below are counted and only those between
    are ordered, so no task holds a group's values.
    """
    v = F.col(value)
    groups = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(rows), F.min(v).alias(names[0]), F.max(v).alias(names[1]),
        F.avg(v).cast("double").alias(names[2]), F.count(v).alias("_n"),
        F.percentile_approx(v, [0.5 - MARGIN, 0.5 + MARGIN], SKETCH_ACCURACY).alias("_near"))
    if not by:
        near = df.select(v.alias("_v"), groups.select("_n").scalar().alias("_n"), groups.select("_near").scalar().alias("_near"))
    else:
        keys = groups.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(by)], "_n", "_near")
        same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(by)]
        near = df.select(*by, v.alias("_v")).join(keys, same)
    # All rows below the two values become one row with a null value, which comes first.
    counts = (near.where(F.col("_v") <= F.col("_near")[1])
              .groupBy(*by, "_n", F.when(F.col("_v") >= F.col("_near")[0], F.col("_v")).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_v")))
    counts = counts.withColumn("_upto", upto)
    low, high = (F.min(F.when(F.col("_upto") > F.floor(place), F.col("_v"))) for place in ((F.col("_n") - 1) / 2, F.col("_n") / 2))
    medians = counts.groupBy(*by).agg((low * 0.5 + high * 0.5).alias(names[3]))
    columns = [*by, rows, *names]
    if not by:
        return groups.withColumn(names[3], medians.select(names[3]).scalar()).select(columns)
    medians = medians.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(by)], names[3])
    return groups.join(medians, same, "left").select(columns)


def equal_width_histogram(df: DataFrame, value: str, bins: int,
                          by: list[str] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins included.

    Bin b holds lo + b*w <= v < lo + (b+1)*w, the last bin also v = hi.  When
    min equals max the range is widened by 0.5 on each side.  The bin index
    is computed by division and then corrected against the two bounds, so it
    agrees with the inequalities exactly.
    """
    by = by or []
    v = F.col(value).cast("double")
    bounds = df.groupBy(*by).agg(F.min(v).alias("_mn"), F.max(v).alias("_mx"))
    bounds = (bounds.withColumn("lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5)
                                .otherwise(F.col("_mn")))
              .withColumn("hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5)
                          .otherwise(F.col("_mx")))
              .withColumn("width", (F.col("hi") - F.col("lo")) / bins)
              .drop("_mn", "_mx"))
    if by:
        joined = df.select(*by, v.alias("_v")).join(F.broadcast(bounds), by)
    else:
        joined = df.select(v.alias("_v"), bounds.select("lo").scalar().alias("lo"),
                           bounds.select("width").scalar().alias("width"))
    guess = F.floor((F.col("_v") - F.col("lo")) / F.col("width")).cast("int")
    lower_of: Column = F.col("lo") + guess * F.col("width")
    fixed = (F.when(F.col("_v") < lower_of, guess - 1)
             .when(F.col("_v") >= F.col("lo") + (guess + 1) * F.col("width"), guess + 1)
             .otherwise(guess))
    binned = joined.withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*by, "lo", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
