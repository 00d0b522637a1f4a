"""Decode Excel workbooks (``.xlsx``) in parallel into header lists and cell rows.

``spark.read.format("binaryFile")`` deals the workbooks out to tasks, which open them where they are
read: no workbook is shuffled. Each is decoded once. Its rows leave the task when its end is reached,
so none of a broken workbook do; until then, those of a long sheet wait in a temporary file. Besides
them a task holds the compressed file, its table of texts and a few thousand rows. A workbook is not
splittable; a sheet has at most 1,048,576 rows, which bounds the work of one task.

Cells are returned as text: shared and inline strings as written, numbers in Python's
shortest float form (``4711.0``, ``2.5``), booleans as ``TRUE``/``FALSE``, and cells whose
number format is a date as ``d.M.yyyy`` (1900 or 1904 date system), the way the importers
expect dates. Formula cells give their cached value.
"""

from __future__ import annotations

import datetime
import io
import re
import tempfile
import zipfile
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
NS = {"m": MAIN_NS}
_ROW, _C, _V, _IS, _T, _DATA = (f"{MAIN_NS} {name}"
                                for name in ("row", "c", "v", "is", "t", "sheetData"))

# Bytes that XML forbids or changes.
_ODD_BYTES = bytes({*range(32)} - {9, 10})
# Rows as spreadsheet programs write them: cells with a text or a value, rows, and anything else.
_CHARS = r"([^<]*)"
_USUAL = re.compile(
    r'<c r="([A-Z]{1,3})\d+"(?: s="\d+")? t="inlineStr"><is><t(?: xml:space="preserve")?>' + _CHARS
    + r'</t></is></c>|<c r="([A-Z]{1,3})\d+"(?: s="(\d+)")?(?: t="(\w+)")?(?:/>|><v>' + _CHARS
    + r'</v></c>)|<row r="(\d+)"(?: [\w:]+="[^"<>&/]*")*>|(</row>)|(.)', re.ASCII | re.DOTALL)

# Built-in number formats that display dates (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

ROWS_AT_ONCE = 20_000
#: Bytes of a sheet that are parsed at once, and of decoded rows that wait in memory.
PARSED_AT_ONCE = 1 << 18
HELD_IN_MEMORY = 1 << 25

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("error", T.StringType()),
])


_TEXT = pa.string()
DECODED_ARROW = pa.schema([("path", _TEXT), ("sheet_name", _TEXT), ("headers", pa.list_(_TEXT)),
                           ("row_no", pa.int64()), ("cells", pa.map_(_TEXT, _TEXT)),
                           ("error", _TEXT)])


class MissingSheet(Exception):
    """The workbook has no sheet of the wanted name."""


@lru_cache(maxsize=None)
def _column_index(letters: str) -> int:
    if not re.fullmatch(r"[A-Z]{1,3}", letters):
        raise ValueError(f"no column {letters!r}")
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code, re.IGNORECASE)) \
            and not re.fullmatch(r"[^dy]*m+[^dy]*s.*", code)
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in BUILTIN_DATE_FORMATS or custom.get(fmt_id, False):
            dates.add(i)
    return dates


def _number_text(raw: str) -> str:
    return repr(float(raw))


def _serial_date_text(raw: str, date1904: bool) -> str:
    serial = float(raw)
    base = datetime.date(1904, 1, 1) if date1904 else datetime.date(1899, 12, 30)
    day = base + datetime.timedelta(days=int(serial))
    return f"{day.day}.{day.month}.{day.year}"


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> tuple[str, str, bool]:
    """(sheet name, part path, 1904 date system) of ``sheet``, or of the first sheet."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheets = wb.findall("m:sheets/m:sheet", NS)
    chosen = None
    for s in sheets:
        if sheet is None or s.get("name") == sheet:
            chosen = s
            break
    if chosen is None:
        raise MissingSheet(f"no sheet named {sheet!r}")
    rid = chosen.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship")
                  if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return chosen.get("name"), path, date1904


def _value_text(kind: str, value: str, style: str, strings: list[str], date_styles: set[int],
                date1904: bool) -> str:
    """The text of a cell with a value of its own."""
    if kind == "s":
        return strings[int(value)]
    if kind in ("str", "e"):
        return value
    if kind == "b":
        return "TRUE" if value.strip() == "1" else "FALSE"
    if date_styles and int(style) in date_styles:
        return _serial_date_text(value, date1904)
    return _number_text(value)


def _plain_text(escaped: str) -> str:
    """Text with its character references resolved."""
    return ET.fromstring(f"<t>{escaped}</t>").text


class _SheetRows:
    """Takes a sheet's XML piece by piece and gathers its rows with a value in ``done``.

    Pieces of whole rows in the usual form are split by one pattern, which is several times faster
    than a call per tag. The XML parser gets all else, so any form of a sheet is read.
    """

    def __init__(self, strings: list[str], date_styles: set[int], date1904: bool):
        self.formats = strings, date_styles, date1904
        self.done: list[tuple[int, dict[int, str]]] = []
        self.row, self.last, self.column, self.cells = 0, 0, -1, {}
        self.cell, self.value, self.inline, self.texts = {}, None, None, []
        self.in_data, self.usual = False, True
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.buffer_text = True
        self.parser.SetReparseDeferralEnabled(False)  # rows must be done before those behind them
        self.parser.XmlDeclHandler = self.declared
        self.parser.StartElementHandler, self.parser.EndElementHandler = self.start, self.end
        self.parser.CharacterDataHandler = self.texts.append

    def take(self, xml: bytes) -> None:
        """Read a piece that ends behind a row, or the last one."""
        if b"<!" in xml:  # comments and the like may hold anything
            self.usual = False
        if self.usual and not self.in_data:
            begin = xml.find(b"<sheetData>") + len(b"<sheetData>")
            if begin >= len(b"<sheetData>"):
                self.parser.Parse(xml[:begin])
                xml = xml[begin:]
        if not (self.usual and self.in_data and self.take_usual(xml)):
            self.parser.Parse(xml)

    def take_usual(self, xml: bytes) -> bool:
        """Read whole rows in the usual form; False, with nothing read, if there is anything else."""
        if (b"]]>" in xml or b"\xef\xbf\xbe" in xml or b"\xef\xbf\xbf" in xml
                or len(xml.translate(None, _ODD_BYTES)) < len(xml)):
            return False
        try:
            parts = _USUAL.findall(xml.decode())
        except UnicodeDecodeError:
            return False
        rows, row, last, cells = [], None, self.last, {}
        for text_at, text, at, style, kind, value, number, end, other in parts:
            if number:
                if row is not None:
                    return False
                row, cells = int(number), {}
            elif other or row is None:
                return False
            elif end:
                if cells:
                    if row <= last:
                        return False
                    last = row
                    rows.append((row, cells))
                self.row, row = row, None
            elif text_at:
                cells[_column_index(text_at)] = _plain_text(text) if "&" in text else text
            elif value and kind != "inlineStr":
                cells[_column_index(at)] = _value_text(
                    kind or "n", _plain_text(value) if "&" in value else value, style or "0",
                    *self.formats)
        if row is not None:
            return False
        self.last = last
        self.done.extend(rows)
        return True

    def declared(self, version: str, encoding: str | None, standalone: int) -> None:
        self.usual = self.usual and (encoding or "utf-8").lower() == "utf-8"

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == _C:
            self.cell, self.value, self.inline = attributes, None, None
        elif tag == _V or tag == _T:
            self.texts.clear()
        elif tag == _IS:
            self.inline = ""
        elif tag == _ROW:
            self.row, self.column, self.cells = int(attributes.get("r", self.row + 1)), -1, {}
        elif tag == _DATA:
            self.in_data = True

    def end(self, tag: str) -> None:
        if tag == _V:
            self.value = "".join(self.texts)
        elif tag == _T:
            if self.inline is not None:
                self.inline += "".join(self.texts)
        elif tag == _C:
            # Positions are optional: a cell without one follows the cell before it.
            ref, kind = self.cell.get("r"), self.cell.get("t", "n")
            self.column = _column_index(ref.rstrip("0123456789")) if ref else self.column + 1
            if kind == "inlineStr":
                if self.inline is not None:
                    self.cells[self.column] = self.inline
            elif self.value:
                self.cells[self.column] = _value_text(kind, self.value, self.cell.get("s", "0"),
                                                      *self.formats)
        elif tag == _ROW:
            self.texts.clear()
            if self.cells:
                if self.row <= self.last:
                    raise ValueError(f"row {self.row} comes after row {self.last}")
                self.last = self.row
                self.done.append((self.row, self.cells))


def _filled_rows(z: zipfile.ZipFile, part: str, date1904: bool) -> Iterator[tuple[int, dict[int, str]]]:
    """Number and cells of each row with a value, in ascending order."""
    sheet = _SheetRows(_shared_strings(z), _date_styles(z), date1904)
    with z.open(part) as file:
        rest = b""
        while more := file.read(PARSED_AT_ONCE):
            piece = rest + more
            end = piece.rfind(b"</row>") + len(b"</row>")
            if end < len(b"</row>"):
                end, sheet.usual = len(piece), False
            sheet.take(piece[:end])
            rest = piece[end:]
            yield from sheet.done
            sheet.done.clear()
        sheet.parser.Parse(rest, True)
        yield from sheet.done


def standard_headers(headers: list[str | None], aliases: Mapping[str, str]) -> list[str | None]:
    """Headers with the names that ``aliases`` has for them. A header that is there under its
    standard name stays the only one of that name."""
    found = list(headers)
    for at, header in enumerate(headers):
        if aliases.get(header, header) not in found:
            found[at] = aliases[header]
    return found


def decode_workbook(content: bytes, sheet: str | None = None, aliases: Mapping[str, str] | None = None
                    ) -> tuple[str, list, Iterator]:
    """Sheet name, header texts and ``(row_no, {header: text})`` rows of one workbook.

    The first row of the sheet is the header row; ``row_no`` counts data rows from 1 by
    their row number in the sheet. Blank rows between data rows are returned with no cells,
    as a spreadsheet reader keeps them; blank rows after the last data row do not exist in
    the file. The rows are parsed as they are taken.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    name, part, date1904 = _sheet_path(z, sheet)
    filled = _filled_rows(z, part, date1904)
    header_row, texts = next(filled, (0, {}))
    headers = standard_headers([texts.get(at) for at in range(max(texts, default=-1) + 1)],
                               aliases or {})

    def rows() -> Iterator[tuple[int, dict[str, str]]]:
        last = header_row
        named = {at: header for at, header in enumerate(headers) if header is not None}
        for row, cells in filled:
            for blank in range(last + 1, row):
                yield blank - header_row, {}
            yield row - header_row, {named[at]: text for at, text in cells.items() if at in named}
            last = row
    return name, headers, rows()


def _row_batch(path: str, name: str, headers: list, rows: list[tuple[int, dict[str, str]]]
               ) -> pa.RecordBatch:
    """Decoded rows of one workbook in the columns of ``DECODED_ARROW``."""
    n, starts, keys, values = len(rows), [0], [], []
    for _, cells in rows:
        keys.extend(cells)
        values.extend(cells.values())
        starts.append(len(keys))
    same = pa.array([0]).take(pa.array([0] * n, pa.int64()))
    cells = pa.MapArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys, _TEXT),
                                    pa.array(values, _TEXT))
    return pa.record_batch([pa.array([path], _TEXT).take(same), pa.array([name], _TEXT).take(same),
                            pa.array([headers], pa.list_(_TEXT)).take(same),
                            pa.array([row_no for row_no, _ in rows], pa.int64()), cells,
                            pa.nulls(n, _TEXT)], schema=DECODED_ARROW)


def _single_row(path: str, name: str | None = None, headers: list | None = None,
                error: str | None = None) -> pa.RecordBatch:
    """The row of a workbook that has no data rows or cannot be read."""
    return pa.RecordBatch.from_pylist([{"path": path, "sheet_name": name, "headers": headers,
                                        "error": error}], schema=DECODED_ARROW)


def _decoded_whole(path: str, content: bytes, sheet: str | None, aliases: Mapping[str, str]
                   ) -> Iterator[pa.RecordBatch]:
    """The rows of one workbook, once all of them are decoded."""
    with tempfile.SpooledTemporaryFile(HELD_IN_MEMORY) as held:
        name, headers, rows = decode_workbook(content, sheet, aliases)
        with pa.ipc.new_stream(held, DECODED_ARROW) as out:
            some = list(islice(rows, ROWS_AT_ONCE))
            if not some:
                out.write_batch(_single_row(path, name, headers))
            while some:
                out.write_batch(_row_batch(path, name, headers, some))
                some = list(islice(rows, ROWS_AT_ONCE))
        held.seek(0)
        yield from pa.ipc.open_stream(held)


def _decode_batches(sheet: str | None, aliases: Mapping[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                path = path.as_py()
                decoded = _decoded_whole(path, content.as_py(), sheet, aliases)
                try:
                    first = next(decoded)
                except Exception as exc:  # whatever is wrong with it, one file stops no import
                    yield _single_row(path, error=f"{type(exc).__name__}: {exc}")
                else:
                    yield first
                    yield from decoded
    return run


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None,
                   pattern: str = "*.xlsx", aliases: Mapping[str, str] | None = None) -> DataFrame:
    """One row per data row of the chosen sheet (the first if ``sheet`` is None) of every
    workbook under ``folder``, with ``path``, ``sheet_name``, ``headers``, ``row_no`` and
    ``cells`` (header text to cell text). ``aliases`` maps header texts to the names they count as.

    A workbook that cannot be read yields a single row, with ``error`` set; :func:`readable` leaves
    it out. One without data rows yields a row with a null ``row_no``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "content"))
    return files.mapInArrow(_decode_batches(sheet, aliases or {}), DECODED_SCHEMA)


def readable(decoded: DataFrame) -> DataFrame:
    """The rows of workbooks that were read to the end."""
    return decoded.where("error is null")


def timesheet_cells(decoded: DataFrame) -> DataFrame:
    """Decoded timesheet rows (with ``file_seq``) in the shape of ``timesheet_rows``. Hours are read as
    numbers; missing header columns give nulls."""
    cell = F.col("cells")
    return (decoded.where(F.col("row_no").isNotNull())
            .select("file_seq", "row_no",
                    cell.getItem("Ticketnummer").alias("ticket_text"),
                    cell.getItem("Hinweis").alias("remark"),
                    cell.getItem("Datum").alias("booked_on"),
                    cell.getItem("Geleistete\nStunden").try_cast("double").alias("hours")))


def budget_cells(decoded: DataFrame) -> DataFrame:
    """Decoded budget rows in the shape of ``budget_rows``; amounts stay text."""
    cell = F.col("cells")
    return (decoded.where(F.col("row_no").isNotNull())
            .select("file_seq", "row_no",
                    cell.getItem("JIRA").alias("jira"), cell.getItem("OTRS").alias("otrs"),
                    cell.getItem("Angeboten").alias("offered_days"),
                    cell.getItem("Thema").alias("topic"),
                    cell.getItem("ticketnummer").alias("ticket_key"),
                    cell.getItem("kalkuliert").alias("calc_hours")))


def manifest_rows(decoded: DataFrame, kind: str) -> DataFrame:
    """Manifest rows (one per workbook) derived from the first row of each decoded sheet."""
    return (decoded.where("row_no is null or row_no = 1").groupBy("file_seq", "path")
            .agg(F.first("sheet_name").alias("sheet_name"), F.first("headers").alias("headers"))
            .select("file_seq", F.lit(kind).alias("file_kind"),
                    F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                    "sheet_name", "headers", F.current_timestamp().alias("received_at")))
