"""Round trips through the Stata, Excel and CSV readers and writers."""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import types as T

from namelink.sources import excel, stata
from namelink.sources.tables import ROSTER_SCHEMA

SHARD_SCHEMA = T.StructType(
    [
        T.StructField("record_number", T.LongType()),
        T.StructField("sellername1", T.StringType()),
        T.StructField("sellername2", T.StringType()),
        T.StructField("valid_mailadd", T.IntegerType()),
    ]
)


def test_stata_round_trip_numbers_rows_per_file(spark):
    folder = tempfile.mkdtemp(prefix="stata-")
    # Made-up deed shards: one with an empty string, one lacking sellername2.
    pd.DataFrame(
        {"record_number": [11, 12, 13], "sellername1": ["DOE JANE", "", "ROE  RICH "], "sellername2": ["X", "Y", "Z"], "valid_mailadd": [1, 0, 1]}
    ).to_stata(os.path.join(folder, "deeds_01_001.dta"), write_index=False)
    pd.DataFrame({"record_number": [21], "sellername1": ["ACME LLC"], "valid_mailadd": [1]}).to_stata(
        os.path.join(folder, "deeds_01_002b.dta"), write_index=False
    )
    rows = {(r.source_file, r.source_row): r for r in stata.read_stata(spark, folder, SHARD_SCHEMA).collect()}
    assert set(rows) == {("deeds_01_001.dta", 0), ("deeds_01_001.dta", 1), ("deeds_01_001.dta", 2), ("deeds_01_002b.dta", 0)}
    assert rows[("deeds_01_001.dta", 1)].sellername1 == ""
    assert rows[("deeds_01_001.dta", 2)].sellername1 == "ROE  RICH "
    assert rows[("deeds_01_002b.dta", 0)].sellername2 is None
    assert rows[("deeds_01_001.dta", 0)].record_number == 11
    as_null = stata.read_stata(spark, folder, SHARD_SCHEMA, blank_as_null=True)
    assert as_null.filter("source_row = 1 AND source_file = 'deeds_01_001.dta'").first().sellername1 is None


def _xlsx(path, sheets):
    """Write a minimal workbook by hand: {sheet name: rows of cell values} (made-up content)."""
    with zipfile.ZipFile(path, "w") as z:
        names = list(sheets)
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names)))
            + "</Relationships>",
        )
        for i, n in enumerate(names):
            body = []
            for r, row in enumerate(sheets[n]):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r + 1}"
                    if v is None:
                        continue
                    if isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                body.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i + 1}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + "".join(body)
                + "</sheetData></worksheet>",
            )


def test_excel_roster_sheet(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    _xlsx(
        os.path.join(folder, "managers.xlsx"),
        {
            "notes": [["x"], ["ignore me"]],
            "data": [
                ["obs_manager", "managername", "lastname_only", "fund_state", "firm"],
                [1, "JANE  DOE ", 0, "NY", "Made-up Fund"],
                [2, None, 1, None, None],
                [3, "1", 2, "CA", "Other"],
            ],
        },
    )
    df = excel.read_excel_sheet(spark, folder, "data", ROSTER_SCHEMA, required=("obs_manager", "managername"), extra_columns=("firm",))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, "JANE  DOE ", 0, "NY", "Made-up Fund"), (2, None, 1, None, None), (3, "1", 2, "CA", "Other")]
