"""Customer master data delivered as XML documents.

Fields are read inside the JVM with Spark's XML support (``from_xml``). It is
lenient about what surrounds an element, so a strict parser decides, in Arrow
batches, whether a document is well-formed and what its root is. Every document
ends up either as a typed row or in the quarantine with a reason; none
disappears.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bevmart.functions.cleaning import RULES
from bevmart.runtime import cut_lineage, ship_package, spread
from bevmart.sources.records import read_records
from bevmart.versions import finish, new_folder

CORRUPT = "_corrupt_record"

# Layout of one <customer id="..."> element; every leaf is read as text and
# typed afterwards, so a bad value never rejects the whole document.
CUSTOMER_ELEMENT = StructType(
    [
        StructField("_id", StringType()),
        StructField("name", StringType()),
        StructField("type", StringType()),
        StructField("birthDate", StringType()),
        StructField(
            "address",
            StructType(
                [
                    StructField("street", StringType()),
                    StructField("city", StringType()),
                    StructField("geoId", StringType()),
                ]
            ),
        ),
    ]
)

# The element layout plus the column Spark fills with a document it cannot parse.
WITH_CORRUPT = StructType(CUSTOMER_ELEMENT.fields + [StructField(CORRUPT, StringType())])

PARSED_COLUMNS = ["customer_id", "name", "customer_type", "birth_date", "street", "city", "geo_id"]

# Texts are kept as written; the cleaning rules remove outer white space.
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}

# How the elements that the customer dimension uses are cleaned; see ``functions.cleaning``.
CUSTOMER_CLEANING = {"name": "text", "type": "customer_type", "birthDate": "iso_date", "geoId": "int"}

ROOT = StructType([StructField("root", StringType()), StructField("id", StringType())])


@F.pandas_udf(ROOT)
def root_element(documents: pd.Series) -> pd.DataFrame:
    """Name and ``id`` attribute of each document's root; no name if it isn't well-formed."""
    def of(text: str | None) -> tuple[str | None, str | None]:
        found = []

        def start(name: str, attributes: dict[str, str]) -> None:
            found.append((name, attributes.get("id")))
            parser.StartElementHandler = None

        parser = expat.ParserCreate()
        parser.StartElementHandler = start
        try:
            parser.Parse(text or "", True)
        except (expat.ExpatError, UnicodeError):
            return None, None
        return found[0]

    return pd.DataFrame([of(text) for text in documents], columns=["root", "id"], dtype=object)


def _positive_id(id_text: Column) -> Column:
    t = RULES["text"](id_text)
    n = t.try_cast("bigint")
    return F.when(t.rlike(r"^[0-9]+\z") & (n > 0), n)


def typed_customer(x: Column) -> list[Column]:
    """Typed columns from a parsed customer element ``x``."""
    return [
        _positive_id(x["_id"]).alias("customer_id"),
        RULES[CUSTOMER_CLEANING["name"]](x["name"]).alias("name"),
        RULES[CUSTOMER_CLEANING["type"]](x["type"]).alias("customer_type"),
        RULES[CUSTOMER_CLEANING["birthDate"]](x["birthDate"]).alias("birth_date"),
        RULES["text"](x["address"]["street"]).alias("street"),
        RULES["text"](x["address"]["city"]).alias("city"),
        RULES[CUSTOMER_CLEANING["geoId"]](x["address"]["geoId"]).alias("geo_id"),
    ]


def _judged(feed: DataFrame) -> DataFrame:
    """Every document with its parsed element ``x`` and the reason against it."""
    ship_package(feed.sparkSession)
    # The parse sits in a generator so that later filters on its fields are
    # not pushed below it: each document is parsed exactly once.
    parsed = spread(feed).select("doc_id", "received_at", "payload", F.inline(F.array(F.struct(
        F.from_xml("payload", WITH_CORRUPT, _XML_OPTIONS).alias("x"), root_element("payload").alias("root")))))
    reason = (
        F.when(F.col("root.root").isNull() | (F.col("root.root") != "customer"), "malformed")
        .when(F.col("root.id").isNull(), "no_id")
        .when(_positive_id(F.col("root.id")).isNull(), "bad_id")
    )
    return parsed.select("doc_id", "received_at", "payload", "x", reason.alias("reason"))


def classify_customer_docs(feed: DataFrame) -> DataFrame:
    """Parse every document once and attach its fate.

    Returns ``doc_id, received_at, payload, reason`` plus the typed columns;
    ``reason`` is NULL for a valid document, else ``malformed`` (not
    well-formed, or a root other than customer), ``no_id`` (no id attribute)
    or ``bad_id`` (id not a positive integer).
    """
    return _judged(feed).select("doc_id", "received_at", "payload", "reason", *typed_customer(F.col("x")))


def customer_texts(feed: DataFrame) -> DataFrame:
    """The valid documents' elements as written, one column for each of ``CUSTOMER_CLEANING``."""
    return _judged(feed).where(F.col("reason").isNull()).select("x.name", "x.type", "x.birthDate", "x.address.geoId")


def valid_docs(classified: DataFrame) -> DataFrame:
    """The classified documents that can be loaded, as typed rows."""
    return classified.where(F.col("reason").isNull()).select("doc_id", "received_at", *PARSED_COLUMNS)


def broken_docs(classified: DataFrame) -> DataFrame:
    """The classified documents that can't be loaded, with the reason and the text unchanged."""
    return classified.where(F.col("reason").isNotNull()).select("doc_id", "received_at", "reason", "payload")


def parse_customer_xml(feed: DataFrame) -> DataFrame:
    """Valid customer documents as typed rows, every version kept."""
    return valid_docs(classify_customer_docs(feed))


START, END = b"<customer", b"</customer>"


def _customer_elements(spark: SparkSession, path: str) -> DataFrame:
    """The customer elements in XML files of any size: file_path, byte_offset, content.

    An element begins at ``<customer`` before white space, ``>`` or ``/``, and ends
    with the next end tag, or before the next beginning if that comes first. So
    a broken element costs no other.
    """
    records = read_records(spark, path, START.decode())  # each but a file's first stands behind one "<customer"
    schema = "file_path string, byte_offset long, content binary, begins boolean, edge boolean"

    def joined(parts: list[bytes]) -> bytes:
        text = b"".join(parts)
        end = text.find(END)
        return text if end < 0 else text[:end + len(END)]

    def elements(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Elements that one range of a file holds. Its last one may go on in the next range, and what it begins with
        may belong to an earlier one; these are marked as its edges."""
        columns = ["file_path", "range_start", "number", "byte_offset", "content"]
        found, size = [], 0
        made = lambda: pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])
        each = (row for frame in frames for row in zip(*[frame[c] for c in columns]))
        for (file, _), group in groupby(each, itemgetter(0, 1)):
            at, parts, begun = 0, [], False
            for _, _, number, offset, content in group:
                begins = number > 0 and content[:1] in (b" ", b"\t", b"\n", b"\r", b">", b"/")
                if begins and parts:
                    found.append((file, at, joined(parts), begun, not begun))
                if begins or not parts:
                    at, parts, begun = offset - len(START), [], begins
                # other tags that begin with the same letters, such as <customers>, don't begin an element
                parts += [START, content] if number else [content]
                size += len(content)
            found.append((file, at, joined(parts), begun, True))
            if size > 4_000_000:
                yield made()
                found, size = [], 0
        yield made()

    found = records.mapInPandas(elements, schema)
    # One or two rows for each range: put together what belongs to one element.
    before = Window.partitionBy("file_path").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, 0)
    edges = found.where("edge").withColumn("element", F.count_if("begins").over(before)).where("element > 0")

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("byte_offset")
        return rows.head(1).assign(content=[joined(rows["content"].tolist())])[["file_path", "byte_offset", "content"]]

    edges = edges.groupBy("file_path", "element").applyInPandas(whole, "file_path string, byte_offset long, content binary")
    return found.where("NOT edge").select("file_path", "byte_offset", "content").unionByName(edges)


def classify_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Every customer element in the XML files below ``path``, at any depth, with its place and its fate.

    ``file_path, byte_offset, byte_length, reason, payload`` and the typed
    columns; places count bytes from 0, and ``reason`` is as in
    ``classify_customer_docs``. Text that isn't UTF-8 is malformed. The rows
    don't depend on how Spark divides the files.
    """
    text = F.col("content").cast("string")
    place = F.struct("file_path", "byte_offset", F.octet_length("content").cast("long").alias("byte_length"), F.is_valid_utf8(text).alias("readable"))
    feed = _customer_elements(spark, path).select(place.alias("doc_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                                  F.make_valid_utf8(text).alias("payload"))
    reason = F.when(~F.col("doc_id.readable"), "malformed").otherwise(F.col("reason")).alias("reason")
    return classify_customer_docs(feed).select("doc_id.file_path", "doc_id.byte_offset", "doc_id.byte_length", reason, "payload", *PARSED_COLUMNS)


def read_customer_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Valid customers from the XML files below ``path``, typed as those of the feed.

    ``classify_customer_files`` also has the broken elements, with the reason.
    """
    return classify_customer_files(spark, path).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def load_customer_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the customers in XML files as typed rows, and the broken elements with place and reason, below ``target``.

    Both take the place of an earlier load together (see ``versions``). Returns
    one row for each element: ``byte_offset, byte_length, customer_id, reason``.
    """
    folder = new_folder(target)
    judged = cut_lineage(classify_customer_files(spark, path))
    place = ["file_path", "byte_offset", "byte_length"]
    judged.where(F.col("reason").isNull()).select(*place, *PARSED_COLUMNS).write.parquet(f"{folder}/customers")
    judged.where(F.col("reason").isNotNull()).select(*place, "reason", "payload").write.parquet(f"{folder}/broken")
    finish(spark, target, folder)
    customers, broken = (spark.read.parquet(f"{folder}/{name}") for name in ("customers", "broken"))
    return customers.select(*place[1:], "customer_id", F.lit(None).cast("string").alias("reason")).unionByName(
        broken.select(*place[1:], F.lit(None).cast("bigint").alias("customer_id"), "reason"))
