"""Keep a stored sales fact right at the cost of what changed, not of a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.asof import price_asof
from bevmart.plans.facts import line_amount
from bevmart.plans.warehouse import Warehouse, correct_years, rebuild_years
from bevmart.sources.raw import SourceTables
from bevmart.versions import newest, read_version, write_version

FINGERPRINT = ("lines", "first_sum", "second_sum")


def line_fingerprints(sources: SourceTables) -> DataFrame:
    """What each year's sale lines look like, in one row: year (NULL for undated lines), lines and two sums of hashes.

    Every column of a source counts, and how often a line occurs; the order of
    lines doesn't. Sums merge before the shuffle, so a year is one row a task.
    """
    def hashed(lines: DataFrame, date: str) -> DataFrame:
        # a hash passes over NULLs, so their places are hashed too
        values = [x for c in lines.columns for x in (F.col(c), F.isnull(c))]
        return lines.select(F.year(date).alias("year"), *[
            F.xxhash64(F.lit(f"{date} {n}"), *values).cast("decimal(20,0)").alias(name) for n, name in enumerate(FINGERPRINT[1:])])

    both = hashed(sources.history_sales, "sale_date").unionByName(hashed(sources.current_bills, "billed_at"))
    return both.groupBy("year").agg(F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in FINGERPRINT[1:]])


def load_changed_years(wh: Warehouse, fact_path: str, prints_path: str) -> DataFrame:
    """Bring a stored sales fact up to date by building only the years whose source lines changed.

    The fingerprints of the lines that the fact was built from lie below
    ``prints_path``; without any, all years are built. They are replaced last, so a
    run that stops in between builds its years again. Changes in dimensions and
    prices are not looked for. Returns ``year, lines_before, lines_after,
    rewritten``.
    """
    spark = wh.sources.history_sales.sparkSession
    version = newest(spark, prints_path)
    now = line_fingerprints(wh.sources).collect()  # one row for each year
    before = read_version(spark, prints_path).collect() if version else []

    def lines() -> dict[int | None, int]:
        rows = spark.read.parquet(fact_path).groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("lines"))
        return {r.year: r.lines for r in rows.collect()}

    held = lines() if version else {}
    changed = sorted({r.year for r in set(now) ^ set(before)}, key=lambda y: (y is None, y))
    if changed:
        rebuild_years(wh, fact_path, changed)
        schema = "year INT, lines BIGINT, first_sum DECIMAL(30,0), second_sum DECIMAL(30,0)"
        write_version(spark.createDataFrame(now, schema), prints_path, after=version.number if version else -1)
    holds = lines()
    return spark.createDataFrame([(y, held.get(y, 0), holds.get(y, 0), y in changed) for y in {**held, **holds}],
                                 "year INT, lines_before BIGINT, lines_after BIGINT, rewritten BOOLEAN")


def restate_prices(spark: SparkSession, fact_path: str, intervals: DataFrame) -> DataFrame:
    """Correct the prices and amounts of a stored sales fact after the price list changed.

    ``intervals`` is the whole price history now (see ``operators.asof``). Only
    years with a line whose price differs are written again. A repeated call
    finds nothing to correct. Returns, for each product and year with such lines,
    ``product_key, year, repriced_lines, amount_before, amount_after``.
    """
    fact = spark.read.parquet(fact_path)
    marked = price_asof(fact, intervals, "product_key", "sale_date", "new_price")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    found = marked.where(~F.col("new_price").eqNullSafe(F.col("unit_price"))).groupBy("product_key", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("repriced_lines"), total("amount").alias("amount_before"),
        total(line_amount("quantity", "new_price")).alias("amount_after"))
    summary = found.collect()  # one row for each product and year
    if summary:
        correct_years(marked, fact_path, sorted({r.year for r in summary}),
                      {"unit_price": F.col("new_price"), "amount": line_amount("quantity", "new_price")})
    return spark.createDataFrame(summary, found.schema)
