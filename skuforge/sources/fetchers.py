"""Image fetchers run inside tasks: a callable from URL to bytes that raises on failure."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

Fetcher = Callable[[str], bytes]
# Fetched content is handed on whenever this much has gathered, so a task never holds many large images.
HELD_BYTES = 32 << 20


def url_echo_fetcher(url: str) -> bytes:
    """Offline fetcher for dry runs and tests: succeeds with the URL's own UTF-8 bytes, fails on
    a blank URL or one ending in '7'."""
    if url is None or url.strip() == "" or url.endswith("7"):
        raise OSError(f"cannot fetch {url!r}")
    return url.encode("utf-8")


def http_fetcher(timeout: float = 20.0) -> Fetcher:
    """Fetcher that downloads over HTTP(S) with the standard library."""
    def fetch(url: str) -> bytes:
        from urllib.request import urlopen

        if url is None or url.strip() == "":
            raise OSError("blank URL")
        with urlopen(url.strip(), timeout=timeout) as resp:
            return resp.read()
    return fetch


def fetch_batches(batches: Iterator[pd.DataFrame], fetcher: Fetcher) -> Iterator[pd.DataFrame]:
    """(url) rows to (url, ok, content, error), one fetch per row, in frames of about HELD_BYTES at most."""
    columns = ["url", "ok", "content", "error"]
    for batch in batches:
        rows, held = [], 0
        for url in batch["url"]:
            try:
                data = bytes(fetcher(url))
                rows.append((url, True, data, None))
                held += len(data)
            except Exception as exc:
                rows.append((url, False, None, f"{type(exc).__name__}: {exc}"))
            if held >= HELD_BYTES:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)
