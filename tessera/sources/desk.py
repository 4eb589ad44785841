"""Files uploaded at the desk: ranked queues to deal or merge, and lists of login links.

Each file is parsed whole in one task; typed rows and rejects come out of one pass.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import has_visible_char
from tessera.operators.ordinal import with_ordinal
from tessera.session import materialize
from tessera.sources import workbook
from tessera.sources.tables import read_table
from tessera.sources.uploads import NULL_TOKENS, decode, detect_encoding

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column headers of a ranked queue and the queue columns they fill.
QUEUE_HEADERS = {
    "Priority number": "priority",
    "Priority Name": "priority_name",
    "Request ID": "request_id",
    "Housemaid Name": "name",
    "Housemaid Nationality": "nationality",
    "Housemaid Type": "type",
    "Gender": "gender",
    "Been in the table for (in days)": "days_waiting",
    "Docs status": "docs_status",
}
LINK_HEADER = "Login link"
QUEUE_ROWS = (
    "path string, reason string, sheet string, position bigint, priority int, priority_name string, request_id bigint, "
    "name string, nationality string, type string, gender string, days_waiting double, docs_status string"
)
LINK_ROWS = "path string, reason string, row_number bigint, link string"
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

Sheet = list[tuple[int, list[str | None]]]


def number(text: str | None) -> float | None:
    text = (text or "").strip()
    return float(text) if _NUMBER.fullmatch(text) else None


def whole_number(text: str | None, bits: int) -> int | None:
    """The whole number that ``text`` writes, also as '12.0', if it fits ``bits`` bits."""
    text = (text or "").strip()
    if re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        value = int(text)
    else:
        as_float = number(text)
        if as_float is None or as_float != as_float // 1:
            return None
        value = int(as_float)
    return value if -(1 << bits - 1) <= value < 1 << bits - 1 else None


def read_sheets(path: str, content: bytes) -> list[tuple[str, Sheet]]:
    """The named sheets of a workbook, or a comma file as one sheet; ValueError if it is neither or can't be read."""
    if path.lower().endswith(".xlsx"):
        return workbook.read_workbook(content)
    if not path.lower().endswith(".csv"):
        raise ValueError("unsupported")
    text = decode(content, detect_encoding(content))
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    lines = [(n, line) for n, line in enumerate(csv.reader(io.StringIO(text, newline="")), 1) if line]
    if not lines:
        raise ValueError("unreadable")
    return [("", lines)]


def queue_rows(sheet: Sheet) -> Iterator[dict]:
    """Typed rows of a ranked queue, numbered in file order; rows without any value are left out."""
    filled = [cells for _, cells in sheet if any(c not in (None, "") for c in cells)]
    header = [(h or "").strip() for h in filled[0]] if filled else []
    places = {column: header.index(title) for title, column in QUEUE_HEADERS.items() if title in header}
    position = 0
    for cells in filled[1:]:
        row = {c: cells[i] if i < len(cells) and cells[i] not in NULL_TOKENS else None for c, i in places.items()}
        row["priority"] = whole_number(row.get("priority"), 32)
        row["request_id"] = whole_number(row.get("request_id"), 64)
        row["days_waiting"] = number(row.get("days_waiting"))
        if any(v is not None for v in row.values()):
            position += 1
            yield row | {"position": position}


def _parse_queues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in QUEUE_ROWS.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                sheets = read_sheets(path, bytes(content or b""))
            except (ValueError, csv.Error) as error:
                reason = "unsupported" if str(error) == "unsupported" else "unreadable"
                yield pd.DataFrame([{"path": path, "reason": reason}], columns=columns, dtype=object)
                continue
            chosen = next((rows for name, rows in sheets if name == "Combined"), sheets[0][1])
            named = [("Combined", chosen)]
            if len(sheets) > 1:
                named += [("Accepted", sheets[0][1]), ("Rejected", sheets[1][1])]
            rows = [{"path": path, "sheet": name} | row for name, sheet in named for row in queue_rows(sheet)]
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def _parse_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in LINK_ROWS.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = [{"path": path, "reason": "unsupported"}]
            if path.lower().endswith(".xlsx"):
                try:
                    sheet = dict(workbook.read_workbook(bytes(content or b""))[0][1])
                    header = [(h or "").strip() for h in sheet.pop(1, [])]
                    rows = [{"path": path, "reason": f"no column '{LINK_HEADER}'"}]
                    if LINK_HEADER in header:
                        at = header.index(LINK_HEADER)
                        rows = [{"path": path, "row_number": n, "link": cells[at]} for n, cells in sheet.items() if at < len(cells)]
                        rows = [row for row in rows if row["link"] is not None and row["link"] not in NULL_TOKENS]
                except workbook.WorkbookError:
                    rows = [{"path": path, "reason": "unreadable"}]
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def _box(spark: SparkSession, base_dir: str, box: str) -> DataFrame:
    return read_table(spark, base_dir, "desk_files").filter(F.col("box") == box).select("path", "content")


def parsed_queues(files: DataFrame) -> DataFrame:
    """Queue rows, and a row with a ``reason`` for each file that gives none, of ``files`` (path, content)."""
    return files.mapInPandas(_parse_queues, QUEUE_ROWS)


def ingest_queue_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed queue rows of every uploaded queue.

    A workbook's first two sheets are its Accepted and Rejected queues; the sheet
    named Combined, else the first, is its Combined queue, as a comma file is.
    """
    return parsed_queues(_box(spark, base_dir, "queue")).filter("reason is null").drop("reason")


def rejected_queue_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded queues that can't be read, and why."""
    return parsed_queues(_box(spark, base_dir, "queue")).filter("reason is not null").select("path", "reason")


def ingest_link_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The login links of all uploaded lists, numbered by path and row."""
    parsed = _box(spark, base_dir, "links").mapInPandas(_parse_links, LINK_ROWS)
    links = parsed.filter(F.col("reason").isNull() & has_visible_char(F.col("link"))).drop("reason")
    return with_ordinal(materialize(links), ["path", "row_number"]).select("path", "row_number", "ordinal", "link")


def rejected_link_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded link files that give no list, and why."""
    parsed = _box(spark, base_dir, "links").mapInPandas(_parse_links, LINK_ROWS)
    return parsed.filter("reason is not null").select("path", "reason")
