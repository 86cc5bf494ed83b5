"""Counting the products that searches ask for, where products are bits in bitmaps.

The sets are read range by range of products from the shared folder, so a task holds one range's bitmaps at a time,
and a search leaves it as one number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SEARCHES_HELD = 20_000
ROWS_READ = 2000
SEARCHES_COMBINED = 1000


def read_ranges(path: str, keys: pd.Index) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each range of products: which of the keys have a set there, and these sets, one a row.

    path: Parquet (key, bucket, bits), where a range's rows follow each other in one file. A key's set may come in
    several rows. Sets of other keys are left out."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = pafs.FileSystem.from_uri(path)
    for file in fs.get_file_info(pafs.FileSelector(root)):
        if not file.path.endswith(".parquet"):
            continue
        bucket, held = None, {}
        with fs.open_input_file(file.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(ROWS_READ, columns=["key", "bucket", "bits"]):
                number = keys.get_indexer(batch["key"].to_pandas())
                buckets = batch["bucket"].to_numpy()
                for row in np.flatnonzero(number >= 0):
                    if buckets[row] != bucket and held:
                        yield np.fromiter(held, np.int64), np.stack([*held.values()])
                        held = {}
                    bucket, key = buckets[row], number[row]
                    bits = np.frombuffer(batch["bits"][int(row)].as_buffer(), np.uint64)
                    held[key] = held[key] | bits if key in held else bits
        if held:
            yield np.fromiter(held, np.int64), np.stack([*held.values()])


def count_products(searches: pd.DataFrame, path: str) -> pd.DataFrame:
    """(spec, n): how many products are in one set of every part of a search.

    searches: (spec, parts), where a part is a list of the keys of sets, as read_ranges takes them."""
    parts = searches["parts"].explode()
    wanted = parts.reset_index(drop=True).explode()
    keys = pd.Index(wanted.unique())
    key, part = keys.get_indexer(wanted), wanted.index.to_numpy()
    search = np.repeat(np.arange(len(searches)), searches["parts"].map(len))  # of each part
    counts = np.zeros(len(searches), np.int64)
    for found, sets in read_ranges(path, keys):
        place = np.full(len(keys), -1)
        place[found] = np.arange(len(found))
        row = place[key]
        met = np.zeros(len(search), bool)
        met[part[row >= 0]] = True
        possible = np.ones(len(searches), bool)
        possible[search[~met]] = False
        use = np.flatnonzero((row >= 0) & possible[search[part]])
        if not len(use):
            continue
        for some in np.split(use, _starts(search[part[use]])[SEARCHES_COMBINED::SEARCHES_COMBINED]):
            of_part = _starts(part[some])
            any_of = np.bitwise_or.reduceat(sets[row[some]], of_part)
            owner = search[part[some[of_part]]]
            all_of = np.bitwise_and.reduceat(any_of, _starts(owner))
            counts[owner[_starts(owner)]] += np.bitwise_count(all_of).sum(axis=1, dtype=np.int64)
    return pd.DataFrame({"spec": searches["spec"], "n": counts})


def _starts(numbers: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def count_batches(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    """Count the products of all searches, many at a time, since each time reads the sets anew."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SEARCHES_HELD:
            yield count_products(pd.concat(held, ignore_index=True), path)
            held, rows = [], 0
    if rows:
        yield count_products(pd.concat(held, ignore_index=True), path)
