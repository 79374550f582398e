"""Store upload files (CSV with a header) read as upload lines, binding columns
by each file's own header names rather than by position.

Uploads are limited to a few MiB, so each file is parsed whole, in one task.
The store comes from a ``store_id=`` folder when present, the receipt time from
the file's modification time.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.sources.schemas import UPLOAD_FILE_COLUMNS

_COLUMNS = ["store_id", "line_no", *UPLOAD_FILE_COLUMNS]


def records(text: str) -> Iterator[list[str] | None]:
    """The fields of each CSV record, header first; None for a line with a quote that is never closed.

    A quoted field may hold line breaks.  An open quote is taken for one of those only if the lines up
    to the next open quote make a record as long as the header; otherwise its line alone is broken.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    lines = io.StringIO(text, newline="").readlines()
    open_quotes = [i for i, line in enumerate(lines) if line.count('"') % 2]
    partner = dict(zip(open_quotes, open_quotes[1:]))
    at, width = 0, None
    while at < len(lines):
        end, fields = at, None
        if lines[at].count('"') % 2:
            end = partner.get(at, at)
            whole = next(csv.reader(lines[at : end + 1]), []) if end > at else []
            if end > at and len(whole) == (width or len(whole)):
                fields = whole
            else:
                end = at
        else:
            fields = next(csv.reader(lines[at : at + 1]), [])
        width = width or len(fields or [])
        yield fields
        at = end + 1


def _parse(path: str, text: str) -> list[tuple]:
    """Store, line number and upload columns of each data line; all columns of a broken line are null."""
    store = re.search(r"store_id=([^/]*)/", path)
    store_id = unquote(unquote(store[1])) if store else None
    lines = records(text.removeprefix("\ufeff"))
    place = {name.strip(): i for i, name in reversed(list(enumerate(next(lines, None) or [])))}
    found = []
    for number, fields in enumerate(lines, 1):
        if fields is None:
            found.append((store_id or None, number, *[None] * len(UPLOAD_FILE_COLUMNS)))
        elif any(field.strip() for field in fields):
            at = [place.get(name, len(fields)) for name in UPLOAD_FILE_COLUMNS]
            found.append((store_id or None, number, *((fields[i] or None) if i < len(fields) else None for i in at)))
    return found


def _parse_all(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for name, path, received_at, text in part.itertuples(index=False):
            rows = pd.DataFrame(_parse(path, text), columns=_COLUMNS)
            rows.insert(0, "file_name", name)
            rows.insert(2, "received_at", received_at)
            yield rows


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Upload lines with the columns of the ``upload_rows`` feed, all fields as text.

    An empty file, or one whose header has no ``item_id`` column, is an error.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
    header = F.split(F.regexp_replace(F.substring_index("value", "\n", 1), "[\"\r\\x{FEFF}]", ""), ",")
    named = F.exists(header, lambda h: F.trim(h) == "item_id")
    bad = files.filter(~named).select("file_name").first()
    if bad:
        raise ValueError(f"upload file {bad['file_name']} has no item_id column")
    # The reader passes over files without a byte, its listing doesn't.
    if len(files.inputFiles()) != files.count():
        raise ValueError(f"an upload file under {path} is empty")
    fields = ", ".join(f"{c} string" for c in UPLOAD_FILE_COLUMNS)
    schema = f"file_name string, store_id string, received_at timestamp, line_no int, {fields}"
    return files.mapInPandas(_parse_all, schema)
