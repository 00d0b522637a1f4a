"""The workbook decoder on a small workbook built here (made-up content)."""

import io
import zipfile

import pytest

from effort_ledger.sources import workbooks
from effort_ledger.sources.workbooks import decode_workbook, read_workbooks, readable, standard_headers

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def build(sheet_xml, shared, date1904=False):
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
                           f'<sheet name="Tabelle1" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Themenliste + CRs" sheetId="2" r:id="rId2"/></sheets>'
                           f'</workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
                                      f'<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      f'<Relationship Id="rId2" Target="/xl/worksheets/s2.xml"/>'
                                      f'</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>",
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" '
                         f'formatCode="dd/mm/yyyy"/></numFmts><cellXfs><xf numFmtId="0"/>'
                         f'<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs>'
                         f'</styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData></sheetData></worksheet>',
        "xl/worksheets/s2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData>'
                                f'</worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return buf.getvalue()


SHARED = ["<si><t>Datum</t></si>", "<si><t>Geleistete\nStunden</t></si>",
          "<si><r><t>BAB-1 </t></r><r><t>rich</t></r></si>", "<si><t>Hinweis</t></si>"]
ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>3</v></c>'
    '<c r="C1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>OTRS</t></is></c></row>'
    '<row r="2"><c r="A2" s="1"><v>43466</v></c><c r="B2" t="s"><v>2</v></c>'
    '<c r="C2"><v>2.5</v></c><c r="D2" s="3"><v>4711</v></c></row>'
    '<row r="4"><c r="A4" s="2"><v>43525.5</v></c><c r="C4" t="str"><f>1+1</f><v>2</v></c>'
    '<c r="D4" t="b"><v>1</v></c></row>'
)


def test_decode_named_sheet_with_dates_strings_and_gaps():
    name, headers, rows = decode_workbook(build(ROWS, SHARED), sheet="Themenliste + CRs")
    assert name == "Themenliste + CRs"
    assert headers == ["Datum", "Hinweis", "Geleistete\nStunden", "OTRS"]
    assert list(rows) == [
        (1, {"Datum": "1.1.2019", "Hinweis": "BAB-1 rich", "Geleistete\nStunden": "2.5",
             "OTRS": "4711.0"}),
        (2, {}),
        (3, {"Datum": "1.3.2019", "Geleistete\nStunden": "2", "OTRS": "TRUE"}),
    ]


def test_1904_dates_and_first_sheet():
    _, _, rows = decode_workbook(build(ROWS, SHARED, date1904=True), sheet="Themenliste + CRs")
    assert next(rows)[1]["Datum"] == "2.1.2023"
    name, headers, rows = decode_workbook(build(ROWS, SHARED))
    assert (name, headers, list(rows)) == ("Tabelle1", [], [])


def test_each_standard_header_is_taken_once():
    aliases = {"Day": "Datum", "Tag": "Datum", "Note": "Hinweis"}
    assert standard_headers(["Day", "Tag", None, "Note"], aliases) == ["Datum", "Tag", None, "Hinweis"]
    assert standard_headers(["Day", "Datum", "Datum"], aliases) == ["Day", "Datum", "Datum"]


def test_broken_workbook_is_left_out_whole(spark, tmp_path):
    """One sheet stops in the middle of its rows, another has them out of order."""
    (tmp_path / "good.xlsx").write_bytes(build(ROWS, SHARED))
    (tmp_path / "cut.xlsx").write_bytes(build(ROWS + "<row", SHARED))
    (tmp_path / "mixed.xlsx").write_bytes(build(ROWS + ROWS, SHARED))
    decoded = read_workbooks(spark, str(tmp_path), sheet="Themenliste + CRs")
    assert {row.path.rpartition("/")[2] for row in decoded.where("error is not null").collect()} == {
        "cut.xlsx", "mixed.xlsx"}
    assert [row.row_no for row in readable(decoded).orderBy("row_no").collect()] == [1, 2, 3]


def test_no_row_of_a_broken_workbook_leaves_its_task(spark, tmp_path):
    """So no second decoding is needed to find the rows that do not count."""
    (tmp_path / "cut.xlsx").write_bytes(build(ROWS + "<row", SHARED))
    [row] = read_workbooks(spark, str(tmp_path), sheet="Themenliste + CRs").collect()
    assert row.row_no is None and row.error


def test_usual_rows_are_read_without_a_call_per_tag(monkeypatch):
    called = []
    monkeypatch.setattr(workbooks._SheetRows, "end", lambda sheet, tag: called.append(tag))
    usual = ROWS.split('<row r="4">')[0]
    _, _, rows = decode_workbook(build(usual, SHARED), sheet="Themenliste + CRs")
    assert [row_no for row_no, _ in rows] == [1]
    assert workbooks._C not in called


def test_usual_and_other_rows_give_the_same(monkeypatch):
    # Made-up cells: references, line ends, gaps, styled empty cells, rows without a number.
    heads = '<row r="1" spans="1:2"><c r="A1" t="inlineStr"><is><t>Hinweis</t></is></c></row>'
    cells = ['t="inlineStr"><is><t xml:space="preserve"> a &amp; &#228; &gt; </t></is></c>',
             't="inlineStr"><is><t></t></is></c>', 's="1"/>', 's="1"><v>43466</v></c>',
             't="inlineStr"><is><t>a\r\nb</t></is></c>', 't="b"><v>1</v></c>', '><v>1e3</v></c>']
    body = "".join(f'<row r="{2 * n + 2}"><c r="A{2 * n + 2}" {cell}</row>'.replace('" >', '">')
                   for n, cell in enumerate(cells)) + '<row><c t="s"><v>2</v></c></row>'
    monkeypatch.setattr(workbooks, "PARSED_AT_ONCE", 150)

    def decoded(sheet_xml):
        return list(decode_workbook(build(sheet_xml, SHARED), sheet="Themenliste + CRs")[2])

    found = decoded(heads + body)
    assert found == decoded("<!-- no pattern -->" + heads + body)
    assert dict(found)[1] == {"Hinweis": " a & ä > "} and dict(found)[9] == {"Hinweis": "a\nb"}
    assert found[-1] == (14, {"Hinweis": "BAB-1 rich"})
    for broken in ("&unknown;", "\x01", "]]>"):
        with pytest.raises(Exception):
            decoded(heads + f'<row r="2"><c r="A2" t="inlineStr"><is><t>{broken}</t></is></c></row>')
