"""Excel (.xlsx) roster sheets, decoded on executors.

An .xlsx workbook is a zip of XML parts.  Workbooks are loaded with Spark's
``binaryFile`` source and one named sheet is decoded inside ``mapInPandas`` with
the standard library (``zipfile`` and ``xml.etree``): shared strings, inline
strings, numbers and booleans are read as cell text; the first row is the
header.  Declared columns are cast to their types; every other column passes
through as text.  Required columns are checked and a workbook lacking one fails.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(workbook: bytes, sheet: str) -> list[list[str | None]]:
    """Cell text of one sheet, row by row (None for an empty cell)."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        target_id = None
        for s in wb.iterfind("m:sheets/m:sheet", _NS):
            if s.get("name") == sheet:
                target_id = s.get(_REL_ID)
        if target_id is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == target_id)
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
        rows: list[list[str | None]] = []
        for row in ET.fromstring(z.read(part)).iterfind("m:sheetData/m:row", _NS):
            cells: dict[int, str | None] = {}
            for i, c in enumerate(row.iterfind("m:c", _NS)):
                idx = _column_index(c.get("r")) if c.get("r") else i
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s":
                    cells[idx] = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    cells[idx] = _text(is_) if is_ is not None else None
                elif kind == "b":
                    cells[idx] = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
                else:
                    cells[idx] = v.text if v is not None else None
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        return rows


def read_excel_sheet(
    spark: SparkSession,
    path: str,
    sheet: str,
    schema: T.StructType,
    required: tuple[str, ...] = (),
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook under ``path``.

    ``schema`` lists the declared columns; ``extra_columns`` names further header
    columns to pass through as text.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(c, T.StringType()) for c in extra_columns])
    wanted = [f.name for f in text_schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = sheet_rows(content, sheet)
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                missing = [c for c in required if c not in header]
                if missing:
                    raise ValueError(f"sheet {sheet!r} lacks required columns {missing}")
                pos = {h: i for i, h in enumerate(header)}
                body = rows[1:]
                yield pd.DataFrame(
                    {c: [r[pos[c]] if c in pos and pos[c] < len(r) else None for r in body] for c in wanted},
                    columns=wanted,
                )

    raw = spark.read.format("binaryFile").load(path).select("content")
    decoded = raw.mapInPandas(decode, text_schema)

    def cast(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            return F.when(c.rlike(r"^-?\d+(\.0+)?$"), F.regexp_replace(c, r"\.0+$", "")).cast(f.dataType).alias(f.name)
        return c.cast(f.dataType).alias(f.name)

    return decoded.select(*[cast(f) for f in schema.fields], *extra_columns)
