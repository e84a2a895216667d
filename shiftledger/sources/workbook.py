"""Spreadsheet workbooks (.xlsx) as a distributed source and sink, cell values only.

A workbook is a zip of XML parts.  Reading decodes the first sheet of each
workbook on an executor (``binaryFile`` rows into ``mapInArrow``); writing
builds one workbook per group on an executor (``applyInPandas``).  Only cell
values are handled: shared and inline strings, numbers, dates, booleans,
sparse rows and cells.  Of the styles, only a cell's number format is read,
because it alone tells a date from a number.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.columns import snake_case
from .files import storage_at

SHEET_ROW_LIMIT = 1_048_576
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{name}" for name in ("row", "c", "v", "t"))
# Built-in number formats that show dates or clock times.
_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# The parts of a number format that are shown as they stand: quoted, bracketed or escaped text.
_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


@cache
def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (``A`` → 0, ``AA`` → 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    s = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        s = chr(65 + rem) + s
    return s


def _text(el) -> str:
    return "".join([t.text or "" for t in el.iter(_TEXT)])


def _number_text(raw: str) -> str:
    try:
        v = float(raw)
    except ValueError:
        return raw
    if v.is_integer() and abs(v) < 1e15:
        return str(int(v))
    return repr(v)


def _date_styles(styles: bytes) -> set[int]:
    """Indexes of the cell styles whose number format shows a date or a clock time."""
    root = ET.fromstring(styles)
    own = {int(f.get("numFmtId")) for f in root.findall("m:numFmts/m:numFmt", _NS)
           if re.search("[ymdhs]", _LITERAL.sub("", f.get("formatCode", "")), re.IGNORECASE)}
    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS))
            if int(xf.get("numFmtId", 0)) in _DATE_FORMATS | own}


def _serial_text(raw: str, epoch: dt.datetime) -> str:
    """A date stored as days since ``epoch``, as ``MM/dd/yyyy HH:mm``, which the extract parsers read."""
    minutes = round(float(raw) * 24 * 60)
    return (epoch + dt.timedelta(minutes=minutes)).strftime("%m/%d/%Y %H:%M")


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of text (None for empty cells); dates to the minute."""
    return list(stream_first_sheet(content))


def stream_first_sheet(content: bytes) -> Iterator[list[str | None]]:
    """The rows of ``first_sheet_rows`` one by one: a long sheet is never held as a whole tree."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        book = ET.fromstring(z.read("xl/workbook.xml"))
        settings = book.find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        first = book.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        with z.open(target if target.startswith("xl/") else f"xl/{target}") as sheet:
            for _, element in ET.iterparse(sheet):
                if element.tag == _ROW:
                    yield _row_values(element, shared, dates, epoch)
                    element.clear()


def _row_values(row, shared: list[str], dates: set[int], epoch: dt.datetime) -> list[str | None]:
    cells = {}
    for pos, c in enumerate(c for c in row if c.tag == _CELL):
        ref, kind = c.get("r"), c.get("t")
        col = column_index(ref.rstrip("0123456789")) if ref else pos
        v = next((part for part in c if part.tag == _VALUE), None)
        if kind == "inlineStr":
            value = _text(c)
        elif v is None:
            value = None
        elif kind == "s":
            value = shared[int(v.text)]
        elif kind in ("str", "e"):
            value = v.text
        elif kind == "b":
            value = "TRUE" if v.text == "1" else "FALSE"
        elif dates and int(c.get("s", 0)) in dates:
            value = _serial_text(v.text, epoch)
        else:
            value = _number_text(v.text)
        cells[col] = value
    return [cells.get(i) for i in range(max(cells) + 1)] if cells else []


def read_workbooks(spark: SparkSession, folder: str, columns, source_col: str = "source_file",
                   batch_rows: int = 10_000) -> DataFrame:
    """Stack the first sheet of every ``.xlsx`` in ``folder`` (lock files ``~$…`` skipped), as text.

    Headers are normalised to snake_case and matched to ``columns``; cells
    of other headers are dropped and missing ones are null.  Cast the result
    with ``conform`` to force drifting columns to one type.
    """
    columns = list(columns)
    out_schema = StructType([StructField(c, StringType()) for c in columns] +
                            [StructField(source_col, StringType())])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "[!~]*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = stream_first_sheet(content.as_py())
                header = [snake_case(h) if h is not None else "" for h in next(rows, [])]
                where = {name: i for i, name in enumerate(header)}
                places = [where.get(c) for c in columns]
                while chunk := list(islice(rows, batch_rows)):
                    values = [[r[i] if i is not None and i < len(r) else None for r in chunk] for i in places]
                    values.append([path.as_py()] * len(chunk))
                    yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], names=[*columns, source_col])

    return files.mapInArrow(decode, out_schema)


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if hasattr(value, "item"):
        return _cell(ref, value.item())
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def workbook_bytes(header, rows) -> bytes:
    """A one-sheet workbook holding ``header`` and ``rows`` (values only)."""
    lines = []
    letters = [column_letters(j) for j in range(max(map(len, [header, *rows])))]
    for i, values in enumerate([header, *rows], start=1):
        cells = "".join([_cell(f"{letter}{i}", v) for letter, v in zip(letters, values)])
        lines.append(f'<row r="{i}">{cells}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["p"]}"><Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
            '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["p"]}"><Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>'),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


MANIFEST = StructType([StructField("group", StringType()), StructField("path", StringType()),
                       StructField("rows", LongType())])


def write_workbooks(df: DataFrame, folder: str, keys, headers: dict | None = None) -> DataFrame:
    """Write a workbook for each combination of ``keys``; return a manifest with a row per file.

    One task builds a combination's files, so choose keys that keep each one
    small, such as the file and the work date.  Rows beyond what a sheet
    holds go on in further workbooks.  ``headers`` optionally renames columns
    in the written header.  ``folder`` is a path or URI of storage that all
    executors reach; a repeated task writes the same files again.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    names = [headers.get(c, c) if headers else c for c in cols]

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        values = ["" if pd.isna(v) else str(v) for v in pdf[keys].iloc[0]]
        group = " ".join(values)
        # The digest keeps apart groups whose names differ only in characters unfit for a file name.
        digest = hashlib.sha1(repr(pdf[keys].iloc[0].tolist()).encode()).hexdigest()[:10]
        # Readers skip files whose names begin with an underscore or a dot.
        stem = (re.sub(r"[^0-9A-Za-z.-]+", "_", group).strip("_.") or "unnamed") + f"_{digest}"
        store, root = storage_at(folder)
        store.create_dir(root, recursive=True)
        cells = pdf[cols].astype(object).where(pd.notna(pdf[cols]), None).values.tolist()
        written = []
        for part, start in enumerate(range(0, len(cells), SHEET_ROW_LIMIT - 1), start=1):
            rows = cells[start:start + SHEET_ROW_LIMIT - 1]
            path = f"{root}/{stem}_{part}.xlsx"
            with store.open_output_stream(path) as out:
                out.write(workbook_bytes(names, rows))
            written.append((group, path, len(rows)))
        return pd.DataFrame(written, columns=MANIFEST.names)

    return df.groupBy(*keys).applyInPandas(write, MANIFEST)
