"""Cutting uploads into CSV parts of a bounded number of rows, written inside tasks."""

from __future__ import annotations

import csv
import hashlib
import io

import pandas as pd


def stem_of(path: str) -> str:
    """File name after the last '/', up to its first '.'."""
    return path.rsplit("/", 1)[-1].split(".", 1)[0]


def part_name(path: str, part_no: int) -> str:
    return f"{stem_of(path)}_Split_{part_no}.csv"


def part_folder(out: str, path: str) -> str:
    """Where the parts of an upload go: a folder of its own, since uploads may share a file name."""
    return f"{out.rstrip('/')}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_part(group: pd.DataFrame, out: str) -> pd.DataFrame:
    """Write one part (rows of one file and part number, with the file's header) as a UTF-8
    CSV without BOM, and return its manifest row."""
    import pyarrow.fs as pafs

    group = group.sort_values("row_no")
    path, part_no = group["source_file"].iloc[0], int(group["part_no"].iloc[0])
    header = list(group["header"].iloc[0])
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(header)
    for cells in group["cells"]:
        w.writerow(list(cells))
    name = part_name(path, part_no)
    fs, root = pafs.FileSystem.from_uri(part_folder(out, path))
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{name}") as f:
        f.write(buf.getvalue().encode("utf-8"))
    return pd.DataFrame({"source_path": [path], "part_name": [name], "part_no": [part_no],
                         "n_rows": [len(group)], "first_row_no": [int(group["row_no"].iloc[0])]})
