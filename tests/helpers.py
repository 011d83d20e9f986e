"""Build small line tables and text folders for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

RECEIVED = dt.datetime(2017, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def line_table(folder: str, name: str, files: dict[str, list[str]], copies: int = 1, with_received: bool = False) -> str:
    """Write ``<folder>/<name>.parquet`` with one row per line of each file.

    ``files`` maps a file name to its lines; every row is written ``copies``
    times, as a table that redelivers rows would hold them.
    """
    rows: dict[str, list] = {"file_name": [], "line_no": [], "line": [], "line_end": []}
    if with_received:
        rows["received_at"] = []
    for fname, lines in files.items():
        for i, line in enumerate(lines, 1):
            for _ in range(copies):
                rows["file_name"].append(fname)
                rows["line_no"].append(i)
                rows["line"].append(line)
                rows["line_end"].append("\n" if i < len(lines) else "")
                if with_received:
                    rows["received_at"].append(RECEIVED)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(rows), path)
    return path


def write_files(folder: str, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return folder


def part_files(folder: str) -> list[str]:
    return sorted(
        os.path.join(folder, f) for f in os.listdir(folder) if not f.startswith(("_", ".")) and f.startswith("part-")
    )
