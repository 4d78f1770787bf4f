"""The raw sources of the sales warehouse and the staging layer.

Each source is read with an explicit schema, never inferred, so a changed
upstream type fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bevmart.versions import finish, new_folder, newest

# Declared layout of every raw source, as delivered.
RAW_SCHEMAS: dict[str, str] = {
    "history_sales": "order_id BIGINT, sale_date DATE, customer_id BIGINT, employee_id BIGINT, "
    "product_id BIGINT, quantity BIGINT",
    "current_bills": "bill_id BIGINT, billed_at TIMESTAMP_NTZ, client_id BIGINT, seller_id BIGINT, "
    "item_id BIGINT, units BIGINT, synced_at TIMESTAMP_NTZ",
    "field_sales": "order_id BIGINT, sale_date DATE, customer_id BIGINT, employee_id BIGINT, product_id BIGINT, quantity BIGINT",
    "customer_feed": "doc_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "staff_sheet": "employee_id BIGINT, full_name STRING, gender STRING, birth_serial DOUBLE, hire_serial DOUBLE",
    "stock_text": "file_name STRING, line_no INT, line STRING",
    "product_catalog": "product_id BIGINT, name STRING, category STRING, volume_cm3 INT, container STRING",
    "price_list": "product_id BIGINT, valid_from DATE, price DECIMAL(18,2)",
    "geo_areas": "geo_id INT, state STRING, region STRING",
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source stored as ``{root}/{name}.parquet``."""
    return spark.read.schema(raw_schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The eight raw inputs of the warehouse as DataFrames."""

    history_sales: DataFrame
    current_bills: DataFrame
    customer_feed: DataFrame
    staff_sheet: DataFrame
    stock_text: DataFrame
    product_catalog: DataFrame
    price_list: DataFrame
    geo_areas: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> SourceTables:
        return cls(**{f.name: read_source(spark, root, f.name) for f in fields(cls)})

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def stage_sources(sources: SourceTables, staging_root: str) -> DataFrame:
    """Land every source unchanged as one Parquet staging table each.

    No transformation: the same rows, repeats, NULLs, values and types. All
    tables of a run take the place of the earlier ones together, when the last
    is written, so a run that fails leaves the earlier staging as it was. The
    staged copies are counted from what was written. Returns ``table_name,
    row_count``.
    """
    spark = sources.history_sales.sparkSession
    counts, folder = [], new_folder(staging_root)
    for name, df in sources.as_dict().items():
        path = f"{folder}/{name}"
        df.write.parquet(path)
        staged = spark.read.schema(df.schema).parquet(path)
        counts.append(staged.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    finish(spark, staging_root, folder)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_staging(spark: SparkSession, staging_root: str) -> SourceTables:
    """Read the last finished staging back with the declared schemas."""
    last = newest(spark, staging_root)
    if last is None:
        raise FileNotFoundError(f"no finished staging below {staging_root}")
    return SourceTables(
        **{f.name: spark.read.schema(raw_schema(f.name)).parquet(f"{last.folder}/{f.name}") for f in fields(SourceTables)}
    )
