"""Inbound stock movements delivered as plain-text files.

Layout: a header ``product_id;movement_date;quantity``, then one
``product_id;yyyy-MM-dd;quantity`` line per movement. Each line is classified
once, with built-in string functions, as skipped (blank, comment, header),
valid, or bad with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import strict_iso_date
from bevmart.sources.records import read_records

# The header line, compared without case and spaces.
STOCK_HEADER = "product_id;movement_date;quantity"
FIELD_SEPARATOR = ";"

PARSED_COLUMNS = ["file_name", "line_no", "product_id", "movement_date", "quantity"]


def _prepared(line: Column) -> Column:
    """Trailing carriage return and outer spaces removed."""
    return F.trim(F.regexp_replace(line, r"\r\z", ""))


def classify_stock_lines(lines: DataFrame) -> DataFrame:
    """Attach ``outcome`` (skipped, valid, or a reason) and the typed fields.

    Reasons, first failing check wins: ``field_count`` (not exactly three
    fields), ``bad_product`` (not digits only), ``bad_date`` (not a real
    yyyy-MM-dd day), ``bad_quantity`` (not digits only).
    """
    text = _prepared(F.col("line"))
    fields = F.split(text, FIELD_SEPARATOR, -1)
    product = F.trim(F.get(fields, 0))
    day = F.trim(F.get(fields, 1))
    qty = F.trim(F.get(fields, 2))
    product_id = F.when(product.rlike(r"^[0-9]+\z"), product.try_cast("bigint"))
    movement_date = strict_iso_date(day)
    quantity = F.when(qty.rlike(r"^[0-9]+\z"), qty.try_cast("bigint"))
    skipped = (
        (text == "")
        | text.startswith("#")
        | (F.lower(F.regexp_replace(text, " ", "")) == STOCK_HEADER)
    )
    outcome = (
        F.when(skipped, "skipped")
        .when(F.size(fields) != 3, "field_count")
        .when(product_id.isNull(), "bad_product")
        .when(movement_date.isNull(), "bad_date")
        .when(quantity.isNull(), "bad_quantity")
        .otherwise("valid")
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        outcome.alias("outcome"),
        product_id.alias("product_id"),
        movement_date.alias("movement_date"),
        quantity.alias("quantity"),
    )


def parse_stock_text(lines: DataFrame) -> DataFrame:
    """Valid movement lines as typed rows; a repeated line gives two rows."""
    return classify_stock_lines(lines).where(F.col("outcome") == "valid").select(*PARSED_COLUMNS)


def quarantine_stock_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor valid, with the first failing reason."""
    return (
        classify_stock_lines(lines)
        .where(~F.col("outcome").isin("valid", "skipped"))
        .select("file_name", "line_no", "line", F.col("outcome").alias("reason"))
    )


def _relative_name(path_col: Column, folder: str) -> Column:
    """Path of a file relative to ``folder``, as it is named on storage.

    Spark lists files as URLs: the scheme, the host and the folder's own path
    are cut off by length, and what is left is decoded (a plus sign stands for
    itself in a path).
    """
    jvm = SparkSession.getActiveSession()._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/")
    path = F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(F.substr(path, F.lit(len(root) + 2)), F.lit("+"), F.lit("%2B")))


def lines_of_files(files: DataFrame, folder: str) -> DataFrame:
    """Split whole-file rows ``value, file_path`` into ``file_name, line_no, line``.

    Lines are separated by a line feed; a carriage return before it stays in
    the line. A final line feed does not start another line. ``line_no``
    counts from 1 in each file.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        _relative_name(F.col("file_path"), folder).alias("file_name"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_stock_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``, with its file and number.

    Large files are read by several tasks; line numbers are exact all the same.
    Lines are separated as in ``lines_of_files``.
    """
    return read_records(spark, folder, "\n").select(
        _relative_name(F.col("file_path"), folder).alias("file_name"), (F.col("number") + 1).cast("int").alias("line_no"),
        F.col("content").cast("string").alias("line"))


def read_stock_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Valid movements parsed from a folder of stock text files."""
    return parse_stock_text(read_stock_text_lines(spark, folder))
