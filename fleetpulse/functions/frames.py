"""DataFrame helpers shared by the operators.

They are written so that hot keys stay cheap: picks and modes are hash
aggregates with map-side partial aggregation, and numbering is a distributed
sort, so no single task ever receives a whole tenant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import new_run_dir

MICROS_PER_MINUTE = 60_000_000


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end`` (NULL if either is NULL)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(float(MICROS_PER_MINUTE))


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending).

    ``order`` entries are ascending sort keys (negate or flag as needed); the
    pick is ``min(struct(order..., cols...))``, a mergeable aggregate, so the
    plan is a partial + final hash aggregate instead of a window sort.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def modal(df: DataFrame, keys: Sequence[str], value: str, out: str, *, keep_null: bool = False,
          tie: Column | None = None) -> DataFrame:
    """Most frequent ``value`` per ``keys``.

    Ties go to the smallest value with NULL last, or to the smallest ``tie``
    expression when given.  Counting per (keys, value) first keeps one huge
    group from ever being materialised in one place.
    """
    base = df if keep_null else df.filter(F.col(value).isNotNull())
    tie_col = tie if tie is not None else F.col(value)
    counts = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_tie", tie_col)
    packed = F.struct(
        (-F.col("_n")).alias("a"), F.col("_tie").isNull().alias("b"), F.col("_tie").alias("c"),
        F.col(value).alias("v"),
    )
    return counts.groupBy(*keys).agg(F.min(packed).alias("_m")).select(*keys, F.col("_m.v").alias(out))


def number_rows(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1..n in ``order`` (which must be a total order).

    A distributed version of ``row_number() over (order by ...)``: a range-
    partitioned sort, a per-partition position, and a prefix sum over the
    handful of per-partition counts.  No step holds more than one partition.
    The sorted rows are written once to the shared work folder: planned twice,
    the counts and the rows could come from different partitionings.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    path = new_run_dir(spark, "numbered")
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_off"))


def severity_rank(col) -> Column:
    """Signal severities low < medium < high < critical as 1..4; NULL ranks as low."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c == "critical", 4).when(c == "high", 3).when(c == "medium", 2).otherwise(1))


def pct(num: Column, den: Column, digits: int = 1) -> Column:
    """100 * num / den rounded half up; NULL when den is 0 or NULL."""
    return F.round(F.try_divide(num * F.lit(100.0), den.cast("double")), digits)


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the result keeps the left keys once."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_mean(col, scale: int) -> Column:
    """Mean of a decimal column with up to ``scale`` (<= 10) digits, summed exactly (independent of row order)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast(f"decimal({20 + max(scale, 10)},{max(scale, 10)})")).cast("double")


def exact_std_pop(col, scale: int) -> Column:
    """Population standard deviation of a decimal column with ``scale`` digits, order-independent.

    Values are scaled to integers and the moments summed exactly as
    decimals: std = sqrt(n * sum(x^2) - sum(x)^2) / n, converted to double
    only at the end, so partitioning never changes the result.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = (c * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = F.count(c).cast("decimal(38,0)")
    s1 = F.sum(units)
    s2 = F.sum(units * units)
    num = (n * s2 - s1 * s1).cast("double")
    return F.sqrt(F.greatest(num, F.lit(0.0))) / (n.cast("double") * F.lit(float(10 ** scale)))


def exact_mean_minutes(start, end) -> Column:
    """Mean of (end - start) in minutes, summed exactly in microseconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = (F.unix_micros(e) - F.unix_micros(s)).cast("decimal(38,0)")
    return (F.sum(micros) / F.count(micros)).cast("double") / F.lit(float(MICROS_PER_MINUTE))
