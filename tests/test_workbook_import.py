"""Import from folders of small workbooks built here (made-up content)."""

import io
import os
import zipfile

from effort_ledger.operators.validation import BUDGET_SHEET
from effort_ledger.plans.jobs import Warehouse
from effort_ledger.plans.workbook_import import import_workbook_folders
from tests.fixtures import inputs
from tests.test_workbooks import MAIN, PKG, REL


def write_workbook(path, sheet, rows):
    """One sheet; text cells as inline strings, numbers as numbers. Positions are left out."""
    def cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        return f"<c><v>{value}</v></c>" if value is not None else "<c/>"

    body = "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in rows)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                            f'<sheet name="{sheet}" r:id="a"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship '
                                                       'Id="a" Target="s.xml"/></Relationships>')
        archive.writestr("xl/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData>'
                                     "</worksheet>")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data.getvalue())


def test_folders_are_imported_and_odd_files_set_aside(spark, scratch, tmp_path):
    hours = "Geleistete\nStunden"
    sheets, budgets = tmp_path / "timesheets", tmp_path / "budgets"
    write_workbook(f"{sheets}/may-1.xlsx", "Any", [
        ["Ticketnummer", "Day", hours], ["BAB-1 Fix login", "3.5.2019", 2.5],
        ["BAB-1 Fix login", "4.5.2019", 1], ["holiday", "5.5.2019", 8]])
    write_workbook(f"{sheets}/bad-2.xlsx", "Any", [
        ["Ticketnummer", "Day", hours], ["BAB-1 Fix login", "31.2.2019", 99]])
    write_workbook(f"{sheets}/both-6.xlsx", "Any", [
        ["Ticketnummer", "Day", "Datum", hours], ["BAB-1 Fix login", "x", "3.7.2019", 1]])
    write_workbook(f"{budgets}/plan-4.xlsx", BUDGET_SHEET, [
        ["ticketnummer", "kalkuliert"], ["BAB-1", 10], ["BAB-9", 5]])
    write_workbook(f"{budgets}/plan-5.xlsx", "Other sheet", [
        ["ticketnummer", "kalkuliert"], ["BAB-1", 77]])
    write_workbook(f"{sheets}/june.xlsx", "Any", [
        ["Ticketnummer", "Day", hours], ["BAB-1 Fix login", "3.6.2019", 50]])
    (sheets / "broken-3.xlsx").write_bytes(b"no workbook")

    stored = inputs(spark)
    report = import_workbook_folders(
        spark, str(sheets), str(budgets), stored.ledger_bookings, stored.ledger_tickets, scratch,
        headers={"Day": "Datum"})
    assert [tuple(row) for row in report.collect()] == [("BAB-1", "Fix login", 4.5, 10.0, 5.5)]

    wh = Warehouse(spark, scratch)
    columns = "file_seq long, reason string"
    invalid = {tuple(row) for row in wh.log("quarantine/files").read(columns).collect()}
    assert {(2, "bad_date"), (5, "missing_sheet")} <= invalid
    aside = wh.log("quarantine/workbooks").read(columns).collect()
    assert {tuple(row) for row in aside} == {(3, "unreadable"), (None, "missing_number")}
