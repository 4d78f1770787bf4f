"""Employees delivered as spreadsheet workbooks.

Two entry points: ``read_staff_workbook`` types rows already decoded from the
workbooks, and ``read_staff_xlsx_files`` decodes a folder of ``.xlsx`` files
itself, one workbook per task, where the files lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import serial_to_date
from bevmart.runtime import ship_package
from bevmart.sources.xlsx import sheet_rows

# Decoded sheet cells before typing, one column per header of the sheet.
STAFF_SHEET_COLUMNS = ["employee_id", "full_name", "gender", "birth_serial", "hire_serial"]
_DECODED = "employee_id DOUBLE, full_name STRING, gender STRING, birth_serial DOUBLE, hire_serial DOUBLE"


def read_staff_workbook(staff_sheet: DataFrame) -> DataFrame:
    """Typed staging rows: junk rows (no employee id) removed, identical rows
    kept as repeats, date serials turned into dates."""
    return staff_sheet.where(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").cast("bigint").alias("employee_id"),
        "full_name",
        "gender",
        serial_to_date("birth_serial").alias("birth_date"),
        serial_to_date("hire_serial").alias("hire_date"),
    )


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        frames = []
        for content in batch["content"]:
            rows = sheet_rows(bytes(content))
            if not rows:
                continue
            header = [str(h).strip().lower() if h is not None else "" for h in rows[0]]
            index = {name: header.index(name) for name in STAFF_SHEET_COLUMNS if name in header}
            records = []
            for row in rows[1:]:
                if all(v is None for v in row):
                    continue
                rec = {}
                for name in STAFF_SHEET_COLUMNS:
                    i = index.get(name)
                    rec[name] = row[i] if i is not None and i < len(row) else None
                records.append(rec)
            frames.append(pd.DataFrame.from_records(records, columns=STAFF_SHEET_COLUMNS))
        if frames:
            out = pd.concat(frames, ignore_index=True)
        else:
            out = pd.DataFrame(columns=STAFF_SHEET_COLUMNS)
        for name in ("employee_id", "birth_serial", "hire_serial"):
            out[name] = pd.to_numeric(out[name], errors="coerce").astype("float64")
        for name in ("full_name", "gender"):
            out[name] = out[name].astype(object).where(out[name].notna(), None)
        yield out


def read_staff_xlsx_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every ``.xlsx`` workbook in ``folder`` into staged staff rows.

    The binary files are listed and split by Spark; each workbook is decoded
    on an executor (its first sheet, header row naming the columns), then
    typed exactly as ``read_staff_workbook`` does.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("content")
    )
    ship_package(spark)
    decoded = files.mapInPandas(_decode_workbooks, schema=_DECODED)
    return read_staff_workbook(decoded)
