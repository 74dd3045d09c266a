"""Reading real .xlsx archives: written here with the standard library."""

import datetime as dt
import zipfile

import pytest

from tillroll.plans import staging
from tillroll.sources import cells

D = dt.datetime

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="xml" ContentType="application/xml"/></Types>"""


def write_xlsx(path, sheets, shared, date1904=False):
    """A minimal workbook: ``sheets`` is a list of (name, rows-of-cell-xml)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    book = [f'<?xml version="1.0"?><workbook {ns} {rns}>',
            f'<workbookPr date1904="{1 if date1904 else 0}"/><sheets>']
    rels = ['<?xml version="1.0"?><Relationships '
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        for i, (name, rows) in enumerate(sheets, start=1):
            book.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>')
            body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in rows)
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<?xml version="1.0"?><worksheet {ns}><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml", "".join(book) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels) + "</Relationships>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {ns}>{sst}</sst>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet {ns}>'
                   '<numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy h:mm"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs>'
                   '</styleSheet>')


def s(ref, idx):
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def n(ref, value, style=None):
    st = f' s="{style}"' if style is not None else ""
    return f'<c r="{ref}"{st}><v>{value}</v></c>'


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = tmp_path_factory.mktemp("workbooks")
    # Made-up invoice lines.
    shared = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
              "CustomerID", "Country", "RED MUG", "France", "200A", "Spain", "Notes", "check"]
    header = [s(f"{c}1", i) for c, i in zip("ABCDEFGH", range(8))]
    first = [(1, header),
             (2, [n("A2", 1001), n("B2", 85123), s("C2", 8), n("D2", 6),
                  n("E2", "40546.3513888889", 1), n("F2", "2.5", 2), n("G2", 17), s("H2", 9)]),
             (3, ['<c r="A3" t="inlineStr"><is><t>C1002</t></is></c>', s("B3", 10),
                  '<c r="C3" t="e"><v>#N/A</v></c>', n("D3", -1),
                  '<c r="E3" t="inlineStr"><is><t>1/3/2011 9:00</t></is></c>', s("H3", 11)])]
    notes = [(1, [s("A1", 12)]), (2, [s("A2", 13)])]
    write_xlsx(root / "a.xlsx", [("Sheet1", first), ("Notes", notes)], shared)
    second = [(1, [s("A1", 0), s("B1", 4)]), (2, [n("A2", 5001), n("B2", "39084.3513888889", 1)])]
    write_xlsx(root / "b.xlsx", [("Export", second)], shared, date1904=True)
    return str(root)


def test_workbooks_stage_like_landed_rows(spark, landing):
    staged = staging.build_staging(staging.read_workbook_log(spark, landing))
    got = [(r.row_id, r.sheet_row, r.InvoiceNo, r.Description) for r in staged.orderBy("row_id").collect()]
    assert got == [(0, 2, "1001", "RED MUG"), (1, 3, "C1002", "nan"), (2, 2, "5001", "nan")]
