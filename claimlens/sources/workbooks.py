"""Spreadsheet workbooks (.xlsx) as text cells with file, sheet and row lineage.

Spark has no spreadsheet source, so workbooks are listed with the ``binaryFile`` source
and each one is decoded inside a task (``mapInArrow``) with the standard library's zip
and XML readers: shared strings, inline strings, sparse cells. Cells are returned as text
exactly as stored (no number or date conversion). Work scales across files; one workbook
is one task.

:func:`workbook_bytes` builds a workbook from rows of text cells (used to produce
workbooks from tables).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.lines import CELLS

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Workbooks are zip packages; other files in the folder are skipped.
ZIP_SIGNATURE = b"PK\x03\x04"
# Rows that leave the reader together.
BATCH_ROWS = 5000
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("src_sheet", T.StringType()),
        T.StructField("src_row", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CELLS]
)


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Characters XML cannot carry (and carriage returns, which XML parsers rewrite) are stored
# as _xHHHH_ escapes, as spreadsheet files do; a literal escape-like text is itself escaped.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_UNSAFE = re.compile(r"[\x00-\x08\x0b\x0c\x0d\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def encode_text(v: str) -> str:
    return _UNSAFE.sub(lambda m: "_x005F_" if m.group(0) == "_" else f"_x{ord(m.group(0)):04X}_", v)


def decode_text(v: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), v)


def _text(el) -> str:
    return decode_text("".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t")))


def _parts(file: IO[bytes], container: str, part: str) -> Iterator[ET.Element]:
    """The ``part`` elements of the document's ``container``, each forgotten once it was used."""
    container, part = f"{{{NS['m']}}}{container}", f"{{{NS['m']}}}{part}"
    within = None
    for event, element in ET.iterparse(file, ("start", "end")):
        if event == "start" and element.tag == container:
            within = element
        elif event == "end" and element.tag == part and within is not None:
            yield element
            within.clear()


def read_workbook(content: bytes | pa.Buffer) -> Iterator[tuple[str, int, list]]:
    """(sheet name, row number, first twelve cells) for every row with a non-empty cell.

    Sheets are read row by row, so memory holds the shared strings and one row."""
    with zipfile.ZipFile(pa.BufferReader(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as file:
                shared = [_text(si) for si in _parts(file, "sst", "si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("pr:Relationship", NS):
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[rel.get("Id")] = path
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in wb.findall("m:sheets/m:sheet", NS):
            path = rels.get(sheet.get(_REL_ID))
            if path is None or path not in names:
                continue
            with z.open(path) as file:
                for row in _parts(file, "sheetData", "row"):
                    cells = _row_cells(row, shared)
                    if any(x is not None and x != "" for x in cells):
                        yield sheet.get("name"), int(row.get("r")), cells


def _row_cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    """The first twelve cells of a row."""
    cells = [None] * len(CELLS)
    for pos, c in enumerate(row.findall("m:c", NS)):
        ref = c.get("r")
        idx = _column_index(ref) if ref else pos
        if idx >= len(CELLS):
            continue
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "inlineStr":
            is_el = c.find("m:is", NS)
            value = _text(is_el) if is_el is not None else None
        elif v is None:
            value = None
        elif kind == "s":
            value = shared[int(v.text)]
        else:
            value = decode_text(v.text) if v.text is not None else ""
        cells[idx] = value
    return cells


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each workbook, ``BATCH_ROWS`` at a time."""
    schema = pa.schema([(f.name, pa.int64() if f.name == "src_row" else pa.string()) for f in CELL_SCHEMA])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = content.as_buffer()
            if data[: len(ZIP_SIGNATURE)].to_pybytes() != ZIP_SIGNATURE:
                continue
            rows = ((path.as_py(), sheet, r, *cells) for sheet, r, cells in read_workbook(data))
            while some := list(islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every worksheet row with a non-empty cell of every workbook under ``folder``
    (recognised by content, whatever the file name): src_file (path relative to the
    folder), src_sheet, src_row and c01..c12 as text."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    cells = files.mapInArrow(_decode, CELL_SCHEMA)
    base = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^(file:)?(//)?", "")
    base_clean = re.sub(r"^(file:)?(//)?", "", base)
    src_file = F.when(rel.startswith(base_clean), F.substring(rel, len(base_clean) + 1, 1 << 20)).otherwise(rel)
    return cells.select(src_file.alias("src_file"), "src_sheet", "src_row", *CELLS)


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(sheets: dict[str, list[tuple[int, list]]]) -> bytes:
    """An .xlsx holding, per sheet name, rows (row number, cells) of inline text cells;
    None cells are left out."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        sheet_names = list(sheets)
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            + "".join(
                f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
                'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                for i in range(len(sheet_names))
            )
            + "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>'
            + "".join(
                f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                for i, n in enumerate(sheet_names)
            )
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                f'Target="worksheets/sheet{i + 1}.xml"/>'
                for i in range(len(sheet_names))
            )
            + "</Relationships>",
        )
        for i, n in enumerate(sheet_names):
            with z.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS["m"]}"><sheetData>'.encode())
                for r, cells in sorted(sheets[n], key=lambda x: x[0]):
                    cs = "".join(
                        f'<c r="{_col_letter(j)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(encode_text(v))}</t></is></c>'
                        for j, v in enumerate(cells)
                        if v is not None
                    )
                    sheet.write(f'<row r="{r}">{cs}</row>'.encode())
                sheet.write(b"</sheetData></worksheet>")
    return buf.getvalue()
