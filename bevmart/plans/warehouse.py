"""The warehouse model and its loads.

``Warehouse`` derives every dimension and fact from the raw sources as lazy
DataFrames; nothing runs until a report or a write asks for it, so Catalyst
prunes what a given report does not need. ``load_warehouse`` writes the model
(dimensions first, then facts) and ``reload_sales_year`` replaces one year of
the sales fact in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.asof import price_intervals
from bevmart.plans import dimensions as dims
from bevmart.operators.keys import guard_unique
from bevmart.plans import facts
from bevmart.runtime import broadcast_if_small, broadcast_stored, cut_lineage, spread, unsorted_partitions
from bevmart.sources.customer_xml import broken_docs, classify_customer_docs, valid_docs
from bevmart.sources.raw import SourceTables
from bevmart.sources.stock_text import classify_stock_lines, parse_stock_text, quarantine_stock_lines
from bevmart.versions import finish, new_folder, newest, read_version, write_version

# The calendar covers at least these years; it is widened to hold every fact date.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2009, 12, 31)


@dataclass
class Warehouse:
    """Dimensions and facts of the sales star, built from the raw sources.

    ``price_bucket_days`` is for price lists with thousands of prices for each
    product: sales and prices then also meet by stretches of so many days.
    """

    sources: SourceTables
    check_unique: bool = True
    price_bucket_days: int | None = None

    # --- sources, cleaned -------------------------------------------------
    @cached_property
    def customer_docs(self) -> DataFrame:
        return classify_customer_docs(self.sources.customer_feed)

    @cached_property
    def valid_customer_docs(self) -> DataFrame:
        return valid_docs(self.customer_docs)

    @cached_property
    def quarantined_customer_docs(self) -> DataFrame:
        return broken_docs(self.customer_docs)

    @cached_property
    def stock_lines(self) -> DataFrame:
        return classify_stock_lines(self.sources.stock_text)

    @cached_property
    def stock_movements(self) -> DataFrame:
        return parse_stock_text(self.sources.stock_text)

    @cached_property
    def quarantined_stock_lines(self) -> DataFrame:
        return quarantine_stock_lines(self.sources.stock_text)

    # --- dimensions -------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.valid_customer_docs, self.sources.geo_areas)

    @cached_property
    def stored_customers(self) -> DataFrame:
        return dims.stored_customers(self.valid_customer_docs, self.sources.geo_areas)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dims.dim_employee(self.sources.staff_sheet, check=self.check_unique)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dims.dim_category(self.sources.product_catalog)

    @cached_property
    def dim_presentation(self) -> DataFrame:
        return dims.dim_presentation(self.sources.product_catalog)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.sources.product_catalog, check=self.check_unique)

    @cached_property
    def product_flat(self) -> DataFrame:
        return dims.product_flat(self.sources.product_catalog, check=self.check_unique)

    @cached_property
    def price_intervals(self) -> DataFrame:
        return price_intervals(self.sources.price_list)

    def dim_date(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Calendar from ``start`` to ``end``; by default the standard years,
        widened to whole years around every sale and stock date."""
        spark = self.sources.history_sales.sparkSession
        if start is None or end is None:
            lo, hi = self.fact_date_range()
            start = start or min(CALENDAR_START, dt.date(lo.year, 1, 1) if lo else CALENDAR_START)
            end = end or max(CALENDAR_END, dt.date(hi.year, 12, 31) if hi else CALENDAR_END)
        return dims.dim_date(spark, start, end)

    def fact_date_range(self) -> tuple[dt.date | None, dt.date | None]:
        """Earliest and latest date of any sale or stock movement (one small aggregate)."""
        dates = self.raw_sale_lines.select(F.col("sale_date").alias("d")).unionByName(
            self.stock_movements.select(F.col("movement_date").alias("d"))
        )
        row = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        return row["lo"], row["hi"]

    # --- facts ------------------------------------------------------------
    @cached_property
    def raw_sale_lines(self) -> DataFrame:
        """Both systems' lines as read, for counts and ranges (no reshuffle)."""
        return facts.union_sales(self.sources.history_sales, self.sources.current_bills)

    @cached_property
    def sale_lines(self) -> DataFrame:
        """Both systems' lines spread over all cores for the row-heavy work."""
        return spread(self.raw_sale_lines)

    @cached_property
    def customers_for_join(self) -> DataFrame:
        """The customer dimension, materialized once and broadcast if small."""
        return broadcast_if_small(self.dim_customer)

    @cached_property
    def employees_for_join(self) -> DataFrame:
        return broadcast_if_small(self.dim_employee)

    def resolve(self, lines: DataFrame, flag_fallback: bool = False) -> DataFrame:
        return facts.resolve_sale_lines(
            lines, self.customers_for_join, self.employees_for_join, self.product_flat, self.price_intervals,
            flag_fallback=flag_fallback, price_bucket_days=self.price_bucket_days,
        )

    @cached_property
    def resolved_sales(self) -> DataFrame:
        return self.resolve(self.sale_lines)

    @cached_property
    def product_sales(self) -> DataFrame:
        """Sale lines with product, price, amount and liters only, for reports
        that need no customer or salesperson attribute."""
        products = self.product_flat
        if self.check_unique:
            # The star these reports stand for needs the employee dimension,
            # which fails on conflicting staff rows; the narrow view fails too.
            staff = self.sources.staff_sheet.where(F.col("employee_id").isNotNull()).distinct()
            products = guard_unique(products, staff, "employee_id", "staff sheet")
        return facts.resolve_product_lines(self.sale_lines, products, self.price_intervals, self.price_bucket_days)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.resolved_sales)

    @cached_property
    def stored_sales(self) -> DataFrame:
        return facts.stored_sales(self.resolved_sales)

    @cached_property
    def sales_star(self) -> DataFrame:
        return facts.sales_star(self.resolved_sales)

    @cached_property
    def fact_stock(self) -> DataFrame:
        return facts.fact_stock(self.stock_movements, self.dim_product)


# --- writing ------------------------------------------------------------------

def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Write a table to a new folder; an existing one is an error (see ``versions`` for tables that are replaced).

    A partitioned table is written by every task for the partition values it
    holds (no shuffle to gather a year into one task); files are capped in
    rows so a large year is spread over many files.
    """
    with unsorted_partitions(df.sparkSession):
        df.write.option("maxRecordsPerFile", max_records_per_file).parquet(path, partitionBy=list(partition_by) if partition_by else None)


# Partition of a fact that says which load wrote a row: the batch load, or one batch of a stream.
BATCH_LOAD = "batch"


def write_load(df: DataFrame, path: str, load: str = BATCH_LOAD, partition_by: Sequence[str] = (),
               max_records_per_file: int = 5_000_000) -> None:
    """Put the rows of one load into a table that several loads share.

    The load's name is the innermost partition. Writing it again replaces the
    rows that it wrote to the same partitions and nothing else, so a repeated
    batch doesn't repeat its rows, and other loads' rows stay.
    """
    rows = df.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_partitions(df.sparkSession):
        rows.option("maxRecordsPerFile", max_records_per_file).partitionBy(*partition_by, "load").parquet(path)


DIMENSION_TABLES = ["dim_date", "dim_customer", "dim_employee", "dim_category", "dim_presentation", "dim_product"]
FACT_TABLES = ["fact_sales", "fact_stock"]


def load_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Write the six dimensions, then the two facts, and the quarantines.

    Every load writes all its tables into a new folder below ``root``, beside
    those in use, and puts them in place of the earlier ones together, when all
    are written and checked (see ``versions`` and ``current_tables``). Each
    dimension is a table with versions of its own in there, so that customers
    who arrive later can be merged into it.

    Dimensions are written first and read back, so the facts resolve their
    keys against exactly the stored dimension rows. Returns
    ``table_name, row_count`` counted from the written tables; the load fails
    if ``fact_sales`` does not hold every source line.
    """
    spark = wh.sources.history_sales.sparkSession
    folder = new_folder(root)
    wh.customer_docs = cut_lineage(wh.customer_docs)  # each document is parsed once, for dimension and quarantine

    def path(name: str) -> str:
        return f"{folder}/{name}"

    built = {
        "dim_date": wh.dim_date(),
        "dim_customer": wh.stored_customers,
        "dim_employee": wh.dim_employee,
        "dim_category": wh.dim_category,
        "dim_presentation": wh.dim_presentation,
        "dim_product": wh.dim_product,
    }
    for name in DIMENSION_TABLES:
        write_version(built[name], path(name))
    stored = {name: read_version(spark, path(name)) for name in DIMENSION_TABLES}

    write_load(wh.quarantined_customer_docs, path("quarantine_customer_docs"))
    write_load(wh.quarantined_stock_lines, path("quarantine_stock_lines"))

    product_flat = dims.flatten_product(stored["dim_product"], stored["dim_category"], stored["dim_presentation"])
    resolved = facts.resolve_sale_lines(
        wh.sale_lines, broadcast_stored(stored["dim_customer"]), broadcast_stored(stored["dim_employee"]), product_flat, wh.price_intervals,
        price_bucket_days=wh.price_bucket_days,
    )
    write_load(facts.stored_sales(resolved), path("fact_sales"), partition_by=["year"])
    write_load(facts.fact_stock(wh.stock_movements, stored["dim_product"]), path("fact_stock"))

    stored |= {name: spark.read.parquet(path(name)) for name in FACT_TABLES}
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    result = out.collect()
    loaded = next(r["row_count"] for r in result if r["table_name"] == "fact_sales")
    expected = wh.raw_sale_lines.count()
    if loaded != expected:
        raise RuntimeError(f"fact_sales holds {loaded} rows for {expected} source lines")
    finish(spark, root, folder)
    return spark.createDataFrame(result, "table_name STRING, row_count BIGINT")


def current_tables(spark: SparkSession, root: str) -> str:
    """The folder with the tables of the last finished load below ``root``."""
    last = newest(spark, root)
    if last is None:
        raise FileNotFoundError(f"no finished load below {root}")
    return last.folder


def _in_years(date: str, years: Sequence[int | None]) -> Column:
    """Whether ``date`` lies in one of ``years``, or is NULL where they hold None; as ranges, which sources can prune by."""
    within = [(F.col(date) >= F.lit(dt.date(y, 1, 1))) & (F.col(date) < F.lit(dt.date(y + 1, 1, 1))) for y in years if y is not None]
    return reduce(Column.__or__, within + [F.col(date).isNull()] * (None in years))


def _replace_partitions(rows: DataFrame, fact_path: str, max_records_per_file: int = 5_000_000) -> None:
    """Replace the years and loads of a stored fact that ``rows`` holds.

    Spark writes all rows beside the fact and puts them in place when the last is
    written. So ``rows`` may be made from the fact itself, and need not be kept
    anywhere else before.
    """
    written = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_records_per_file)
    with unsorted_partitions(rows.sparkSession):
        written.partitionBy("year", "load").parquet(fact_path)


def _loads_by_year(spark: SparkSession, fact_path: str) -> dict[int | None, set[str]]:
    """The loads that wrote each year of a stored fact; no years if there is no fact yet."""
    try:
        fact = spark.read.parquet(fact_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return {}
    found: dict[int | None, set[str]] = {}
    for year, load in fact.select(F.col("year").cast("int"), F.col("load").cast("string")).distinct().collect():
        found.setdefault(year, set()).add(load)
    return found


def rebuild_years(wh: Warehouse, fact_path: str, years: Sequence[int | None]) -> None:
    """Build years of a written ``fact_sales`` again from their source lines, in place; None stands for undated lines.

    They are built in full before the first is replaced, whichever loads wrote
    to it; a year that the sources no longer hold ends up empty. Files of other
    years are not touched.
    """
    def lines(some: Sequence[int | None]) -> DataFrame:
        return facts.union_sales(wh.sources.history_sales.where(_in_years("sale_date", some)),
                                 wh.sources.current_bills.where(_in_years("billed_at", some)))

    def built(some: Sequence[int | None]) -> DataFrame:
        return facts.stored_sales(wh.resolve(spread(lines(some)))).withColumn("load", F.lit(BATCH_LOAD))

    before = _loads_by_year(wh.sources.history_sales.sparkSession, fact_path)
    held = {r.year for r in lines(years).select(F.year("sale_date").alias("year")).distinct().collect()}
    # Where the batch load alone wrote, new rows take the place of the old ones. Other years are cleared as a whole.
    plain = [year for year in years if year in held and before.get(year, set()) <= {BATCH_LOAD}]
    cleared = [year for year in years if year not in plain]
    fresh = cut_lineage(built(cleared)) if cleared else None
    if plain:
        _replace_partitions(built(plain), fact_path)
    for year in cleared:
        rows = fresh.where(F.col("year").eqNullSafe(F.lit(year))).drop("year")
        name = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("load").parquet(f"{fact_path.rstrip('/')}/year={name}")


def correct_years(rows: DataFrame, fact_path: str, years: Sequence[int | None], corrected: dict[str, Column]) -> None:
    """Write years of a stored fact again, with other values in the columns ``corrected``.

    ``rows`` are the fact's rows with whatever the new values are made from. Every
    row stays with the load that wrote it.
    """
    columns = rows.sparkSession.read.parquet(fact_path).columns
    in_years = F.col("year").isin([y for y in years if y is not None])
    if None in years:
        in_years = F.coalesce(in_years, F.lit(True))
    _replace_partitions(rows.where(in_years).select(*[corrected.get(c, F.col(c)).alias(c) for c in columns]), fact_path)


def reload_sales_year(wh: Warehouse, fact_path: str, year: int) -> DataFrame:
    """Rebuild one year of a written ``fact_sales`` in place (see ``rebuild_years``).

    Returns per year (NULL included) the row count and summed amount of the
    table afterwards.
    """
    rebuild_years(wh, fact_path, [year])
    table = wh.sources.history_sales.sparkSession.read.parquet(fact_path)
    return table.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
