"""Zip archives that must each hold exactly one CSV file.

Archives are read as binary files, one archive per task (zip members cannot
be split); the single CSV member is decoded inside the task and its lines come
back in bounded chunks, so decompression is spread over the cluster and
nothing passes the driver.  An
archive with no CSV or with several fails the job with a clear error.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from raintrace.sources.delivered import SAMPLE_HEADER

# The decoder runs in Python workers; ship this module's code with the task so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveError(ValueError):
    """An archive does not hold exactly one CSV file."""


def single_csv_member(archive: zipfile.ZipFile, name: str) -> str:
    members = [m for m in archive.namelist() if m.lower().endswith(".csv")]
    if not members:
        raise FileNotFoundError(f"{name}: no CSV file in the archive")
    if len(members) > 1:
        raise ArchiveError(f"{name}: {len(members)} CSV files in the archive, expected one")
    return members[0]


CHUNK_ROWS = 50_000


def _rows_of(batches: Iterator[pd.DataFrame], columns: Sequence[str], sep: str,
             chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """Decode each archive's CSV member, yielding at most ``chunk_rows`` rows at a
    time so a large archive streams through the task instead of filling it."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive_name = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                member = single_csv_member(archive, archive_name)
                source = member.rsplit("/", 1)[-1]
                with archive.open(member) as fh:
                    reader = csv.reader(io.TextIOWrapper(fh, encoding="utf-8", newline=""), delimiter=sep)
                    header = next(reader, [])
                    pos = [header.index(c) if c in header else None for c in columns]
                    lines: list[int] = []
                    cells: list[list[str | None]] = [[] for _ in columns]
                    for n, row in enumerate(reader, start=1):
                        lines.append(n)
                        for out, i in zip(cells, pos):
                            cell = row[i] if i is not None and i < len(row) else None
                            out.append(None if cell == "" else cell)
                        if len(lines) >= chunk_rows:
                            yield _frame(archive_name, source, lines, columns, cells)
                            lines, cells = [], [[] for _ in columns]
                    if lines:
                        yield _frame(archive_name, source, lines, columns, cells)


def _frame(archive: str, source: str, lines: list[int], columns: Sequence[str],
           cells: list[list[str | None]]) -> pd.DataFrame:
    return pd.DataFrame({"archive": archive, "source_file": source, "line_no": lines,
                         **{c: v for c, v in zip(columns, cells)}})


def read_zipped_csv(spark: SparkSession, path: str, columns: Sequence[str] = SAMPLE_HEADER,
                    sep: str = ";") -> DataFrame:
    """Rows of the one CSV inside every ``*.zip`` under ``path``, all text, by header name."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
                .select("path", "content"))
    schema = "archive string, source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in columns)
    wanted = list(columns)
    return archives.mapInPandas(lambda it: _rows_of(it, wanted, sep), schema)
