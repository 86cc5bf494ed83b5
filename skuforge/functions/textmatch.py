"""Containment of many LIKE patterns in product text, in one scan per text.

Each pattern is keyed by its longest literal run (text between wildcards). A multi-pattern
automaton over the keys finds, for every text, which keys occur; only patterns whose key occurs
are then checked in full. Text and patterns arrive lower-cased by Spark, so matching here is
exact and case-sensitive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd

try:
    import ahocorasick
except ImportError:
    ahocorasick = None


def literal_key(pattern: str) -> str:
    """Longest run of non-wildcard characters of a LIKE pattern ('' when it has none)."""
    return max(re.split(r"[%_]", pattern), key=len)


def like_regex(pattern: str) -> re.Pattern:
    """Compiled containment test for a LIKE pattern in which '%' and '_' are wildcards and every
    other character (backslash included) is literal."""
    parts = [".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern]
    return re.compile("".join(parts), re.DOTALL)


class PatternSet:
    """Patterns (id, text) prepared for scanning: keys in an automaton, full checks compiled."""

    def __init__(self, patterns: list[tuple[object, str]]):
        self.by_key: dict[str, list[tuple[object, str, re.Pattern | None]]] = {}
        for pid, text in patterns:
            key = literal_key(text)
            exact = None if key == text else like_regex(text)
            self.by_key.setdefault(key, []).append((pid, text, exact))
        keys = [k for k in self.by_key if k]
        if ahocorasick is not None and keys:
            self.automaton = ahocorasick.Automaton()
            for k in keys:
                self.automaton.add_word(k, k)
            self.automaton.make_automaton()
        else:
            self.automaton = None
        self.keys = keys
        # Patterns made only of wildcards have no key; they are checked against every text.
        self.always = self.by_key.get("", [])

    def found_keys(self, text: str) -> set[str]:
        if not text:
            return set()
        if self.automaton is not None:
            return {k for _, k in self.automaton.iter(text)}
        return {k for k in self.keys if k in text}

    def matches(self, text: str | None) -> set[int]:
        """Ids of the patterns contained in the text."""
        if text is None:
            return set()
        hits = {pid for pid, _, exact in self.always if exact.search(text)}
        for key in self.found_keys(text):
            for pid, _, exact in self.by_key[key]:
                if exact is None or exact.search(text):
                    hits.add(pid)
        return hits


def read_patterns(path: str) -> pd.DataFrame:
    """Patterns written by Spark as Parquet (pattern, by_name, by_any) under a shared folder. Raises
    FileNotFoundError if the folder is missing."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = pafs.FileSystem.from_uri(path)
    if fs.get_file_info(root).type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    return pq.read_table(root, columns=["pattern", "by_name", "by_any"], filesystem=fs).to_pandas()


BITMAP_BYTES = 4096
SETS_HELD = 4000


def scan_sets(batches: Iterator[pd.DataFrame], pattern_path: str) -> Iterator[pd.DataFrame]:
    """The products in whose text each pattern occurs, as bitmaps in the form of Spark's bitmap functions.

    batches: (bucket, bit, name, description, description_sale), lower-cased. Gives (key, bucket, bits), where a key is `n`
    or `d` with the pattern: found in the name, or in any of the texts. A set may come in several rows."""
    patterns = read_patterns(pattern_path)
    ps = PatternSet([(p, p) for p in patterns["pattern"]])
    by_name, by_any = set(patterns["pattern"][patterns["by_name"]]), set(patterns["pattern"][patterns["by_any"]])
    held: dict[tuple[str, int], bytearray] = {}

    def sets() -> pd.DataFrame:
        rows = [(key, bucket, bytes(bits)) for (key, bucket), bits in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["key", "bucket", "bits"])

    for batch in batches:
        for bucket, bit, name, *others in batch.itertuples(index=False):
            named = ps.matches(name)
            found = ["n" + p for p in named & by_name]
            if by_any:
                found += ["d" + p for p in named.union(*(ps.matches(t) for t in others)) & by_any]
            for key in found:
                bits = held.setdefault((key, bucket), bytearray(BITMAP_BYTES))
                bits[bit // 8] |= 1 << bit % 8
            if len(held) > SETS_HELD:
                yield sets()
    yield sets()
