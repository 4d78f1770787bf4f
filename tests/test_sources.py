"""Source readers: XML documents, stock text lines and workbooks, against
independent Python decoders and hand-built odd inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F

from bevmart.sources.customer_xml import broken_docs, classify_customer_docs, parse_customer_xml
from bevmart.sources.raw import raw_schema, read_source
from bevmart.sources.staff import read_staff_workbook, read_staff_xlsx_files
from bevmart.sources.stock_text import (
    classify_stock_lines,
    parse_stock_text,
    quarantine_stock_lines,
    read_stock_text_files,
)
from bevmart.sources.xlsx import sheet_rows
from tests.conftest import tables


def _expected_reason(payload: str):
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed"
    if root.tag != "customer":
        return "malformed"
    if "id" not in root.attrib:
        return "no_id"
    t = root.attrib["id"].strip()
    return None if re.fullmatch(r"[0-9]+", t) and int(t) > 0 else "bad_id"


def test_customer_documents_made_up(spark):
    # Made-up documents covering each way a document can fail or be cleaned.
    docs = [
        (1, '<customer id="7"><name>  A &amp; B </name><type> w </type><birthDate>1951-01-05</birthDate>'
            '<address><street>1 Main</street><city>Noliñ</city><geoId> 12 </geoId></address></customer>'),
        (2, '<customer id="8">\n  <name>Cut</name><type>R</ty'),
        (3, '<customer><name>no id</name></customer>'),
        (4, '<customer id="C-9"><name>bad id</name></customer>'),
        (5, '<client id="10"><name>other root</name></client>'),
        (6, '<customer id="11"><name>x</name><type>Retail</type><birthDate>1969-02-30</birthDate>'
            '<notes>ignored</notes></customer>'),
        (7, '<customer id="0"><name>zero</name></customer>'),
        (8, 'not xml'),
        (9, '<customer id="12"><name></name><birthDate/><address><geoId>x</geoId></address></customer>'),
    ]
    feed = spark.createDataFrame(
        [(i, dt.datetime(2009, 1, i), p) for i, p in docs], "doc_id long, received_at timestamp_ntz, payload string"
    )
    reasons = {r["doc_id"]: r["reason"] for r in classify_customer_docs(feed).collect()}
    assert reasons == {1: None, 2: "malformed", 3: "no_id", 4: "bad_id", 5: "malformed", 6: None, 7: "bad_id",
                       8: "malformed", 9: None}
    parsed = {r["doc_id"]: r for r in parse_customer_xml(feed).collect()}
    assert tuple(parsed[1])[2:] == (7, "A & B", "W", dt.date(1951, 1, 5), "1 Main", "Noliñ", 12)
    assert tuple(parsed[6])[2:] == (11, "x", None, None, None, None, None)
    assert tuple(parsed[9])[2:] == (12, None, None, None, None, None, None)
    assert broken_docs(classify_customer_docs(feed)).count() + parse_customer_xml(feed).count() == len(docs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_documents_match_a_strict_parser(spark, scale):
    feed = read_source(spark, tables(scale), "customer_feed")
    rows = classify_customer_docs(feed).select("payload", "reason", "name", "customer_id").collect()
    for r in rows:
        assert r["reason"] == _expected_reason(r["payload"])
        if r["reason"] is None:
            root = ET.fromstring(r["payload"])
            name = (root.findtext("name") or "").strip() or None
            assert (r["customer_id"], r["name"]) == (int(root.attrib["id"].strip()), name)


def _classify_line(line: str):
    text = re.sub(r"\r\Z", "", line).strip(" ")
    if text == "" or text.startswith("#") or text.replace(" ", "").lower() == "product_id;movement_date;quantity":
        return "skipped", None
    fields = [f.strip(" ") for f in text.split(";")]
    if len(fields) != 3:
        return "field_count", None
    if not re.fullmatch(r"[0-9]+", fields[0]):
        return "bad_product", None
    try:
        day = dt.date.fromisoformat(fields[1]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[1]) else None
    except ValueError:
        day = None
    if day is None:
        return "bad_date", None
    if not re.fullmatch(r"[0-9]+", fields[2]):
        return "bad_quantity", None
    return "valid", (int(fields[0]), day, int(fields[2]))


def test_stock_lines_made_up(spark):
    # Made-up lines: every skip rule and every rejection reason.
    lines = ["product_id;movement_date;quantity", " Product_ID ; movement_date;QUANTITY\r", "", "   \r",
             "# comment", "  105 ; 2002-01-01 ; 624  \r", "105;2002-02-30;1", "105;01/02/2002;1", "x5;2002-01-01;1",
             "105;2002-01-01;", "105;2002-01-01;1.5", "105;2002-01-01;1;", "105;2002-01-01", "105;2002-01-01;7\r\r"]
    df = spark.createDataFrame([("f.txt", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r["line_no"]: r["outcome"] for r in classify_stock_lines(df).collect()}
    assert got == {i + 1: _classify_line(l)[0] for i, l in enumerate(lines)}
    assert got[6] == "valid" and got[14] == "bad_quantity"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_lines_match_brute_force(spark, scale):
    lines = read_source(spark, tables(scale), "stock_text")
    raw = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    valid = {(r["file_name"], r["line_no"]): (r["product_id"], r["movement_date"], r["quantity"])
             for r in parse_stock_text(lines).collect()}
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine_stock_lines(lines).collect()}
    for key, line in raw.items():
        outcome, value = _classify_line(line)
        if outcome == "valid":
            assert valid[key] == value
        elif outcome == "skipped":
            assert key not in valid and key not in bad
        else:
            assert bad[key] == outcome


def test_stock_text_files_round_trip(spark, scratch):
    # Made-up files: one with carriage returns, one nested deeper, one ending in a line feed.
    files = {
        "depot00/entries_200201.txt": "product_id;movement_date;quantity\r\n101;2002-01-03;5\r\nbad\r\n101;2002-01-04;6",
        "depot01/entries_200202.txt": "product_id;movement_date;quantity\n\n102;2002-02-01;7\n102;2002-02-01;7\n",
        "depot02/x/entries_200203.txt": "# only a comment",
    }
    for rel, text in files.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = sorted(tuple(r) for r in read_stock_text_files(spark, scratch).collect())
    assert got == [
        ("depot00/entries_200201.txt", 2, 101, dt.date(2002, 1, 3), 5),
        ("depot00/entries_200201.txt", 4, 101, dt.date(2002, 1, 4), 6),
        ("depot01/entries_200202.txt", 3, 102, dt.date(2002, 2, 1), 7),
        ("depot01/entries_200202.txt", 4, 102, dt.date(2002, 2, 1), 7),
    ]


def _workbook(rows: list[list]) -> bytes:
    """A minimal .xlsx with inline strings, shared strings and numbers."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    shared = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{'ABCDE'[c]}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in shared) + "</sst>")
    return buf.getvalue()


def test_workbook_decoding(spark, scratch):
    # Made-up staff rows: padded text, a skipped cell, a junk row and a time-of-day fraction.
    rows = [["employee_id", "full_name", "gender", "birth_serial", "hire_serial"],
            [2001, "  Ana Ruíz", " f", 22357, 35579.75],
            [2002, "BO", None, None, 36127],
            [None, "TOTAL", None, None, None]]
    content = _workbook(rows)
    assert sheet_rows(content)[2] == [2002.0, "BO", None, None, 36127.0]
    with open(os.path.join(scratch, "staff_a.xlsx"), "wb") as f:
        f.write(content)
    got = sorted(tuple(r) for r in read_staff_xlsx_files(spark, scratch).collect())
    assert got == [(2001, "  Ana Ruíz", " f", dt.date(1961, 3, 17), dt.date(1997, 5, 29)),
                   (2002, "BO", None, None, dt.date(1998, 11, 28))]


def test_staff_workbook_rows(spark):
    staff = read_source(spark, tables("odd"), "staff_sheet")
    out = read_staff_workbook(staff)
    assert out.count() == staff.where("employee_id IS NOT NULL").count()


def test_customer_xml_files_round_trip(spark, scratch):
    # Made-up customer files: two documents in one file under a wrapping root,
    # one in another, one without an id (left out).
    from bevmart.sources.customer_xml import read_customer_xml_files

    os.makedirs(os.path.join(scratch, "a"))
    with open(os.path.join(scratch, "a", "part1.xml"), "w", encoding="utf-8") as f:
        f.write('<customers>\n<customer id="5"><name> Zoë &amp; Co </name><type>w</type>'
                '<birthDate>1970-02-28</birthDate><address><street>1 Elm</street><city>Olton</city>'
                '<geoId>4</geoId></address></customer>\n'
                '<customer id="6">\n  <name>Six</name>\n  <type>Retail</type>\n</customer>\n</customers>\n')
    with open(os.path.join(scratch, "part2.xml"), "w", encoding="utf-8") as f:
        f.write('<customers><customer id="7"><name>Seven</name><birthDate>2001-02-29</birthDate></customer>'
                '<customer><name>no id</name></customer></customers>')
    got = sorted(tuple(r) for r in read_customer_xml_files(spark, scratch).collect())
    assert got == [
        (5, "Zoë & Co", "W", dt.date(1970, 2, 28), "1 Elm", "Olton", 4),
        (6, "Six", None, None, None, None, None),
        (7, "Seven", None, None, None, None, None),
    ]


@pytest.mark.parametrize("payload, reason", [
    ('<!-- before --><customer id="1"/><!-- after -->', None),
    ('<customer id="1"></customer >', None),
    ('<customer note="a > b" id=" 1 "/>', None),
    ('<?xml version="1.0" encoding="UTF-16"?>\n<customer id="1"/>\n', None),
    ('<customer id="1"/><customer id="2"/>', "malformed"),
    ('<customer id="1"></customer> text </customer>', "malformed"),
    ('<client id="1"/>', "malformed"),
    ('', "malformed"),
    ('<customer note="id = 5"/>', "no_id"),
    ('<customer id=""/>', "bad_id"),
    ('<customer id="-3"/>', "bad_id"),
])
def test_a_parser_decides_whether_a_document_is_valid(spark, payload, reason):
    # Documents made up for the test, some of them broken on purpose.
    feed = spark.createDataFrame([(1, dt.datetime(2009, 1, 1), payload)], raw_schema("customer_feed"))
    row = classify_customer_docs(feed).first()
    assert row.reason == reason
    assert reason or row.customer_id == 1


def test_elements_of_a_large_file_don_t_depend_on_its_ranges(spark, scratch):
    # Made-up elements: broken, nested tags with the same beginning, long ones over several ranges, and text that isn't UTF-8.
    from bevmart.sources.customer_xml import classify_customer_files

    parts = [b'\xef\xbb\xbf<?xml version="1.0"?>\n<customers>\n', b'<customer id="1"><name>One</name></customer>', b"\n between ",
             b'<customer\tid="2"><customerNote>x</customerNote><name>Two</name></customer>', b"<customerNote/></customer>",
             b'<customer id="3"><name>cut', b'<customer id="4">' + b"<customerNote>long</customerNote>" * 90 + b"</customer>", b"\n",
             b'<customer id="5"/>\n', b'<customer id="x">\n</customer>', b"\r\n", b"<customer>no id</customer>", b"<customer",
             b'<customer id="6"><name>\xff</name></customer>', b'<customer id="7"><name>\xc3\xa9</name>' + b" " * 700 + b"</customer>"] * 3
    elements = {1: None, 3: None, 5: "malformed", 6: None, 8: None, 9: "bad_id", 11: "no_id", 13: "malformed", 14: None}
    content, expected = b"", []
    for n, part in enumerate(parts):
        if n % 15 in elements:
            expected.append((len(content), len(part), elements[n % 15]))
        content += part if n % 15 or not n else part[3:]
    with open(os.path.join(scratch, "dump.xml"), "wb") as f:
        f.write(content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for ranges in ("128m", "1000b", "137b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", ranges)
            found = classify_customer_files(spark, scratch).select("byte_offset", "byte_length", "reason").collect()
            assert sorted(map(tuple, found)) == expected, ranges
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_line_numbers_of_a_file_read_in_ranges(spark, scratch):
    from bevmart.sources.stock_text import read_stock_text_lines

    lines = [f"line {n}" + "\r" * (n % 3 == 0) + " " * (n % 50) for n in range(2000)]
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    try:
        found = read_stock_text_lines(spark, scratch)
        assert sorted((r.line_no, r.line) for r in found.collect()) == list(enumerate(lines, 1))
        assert found.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
