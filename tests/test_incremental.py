"""The import of files as they land, where one source file comes in several pieces."""

import datetime as dt
import os
from skuforge.sources import fetchers

SCHEMA = "source_file string, received_at timestamp, row_no long, product_code string, name string, cost_1 string"


def test_large_images_are_handed_on_early(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(fetchers, "HELD_BYTES", 10)
    urls = pd.DataFrame({"url": ["abcdef", "ghijkl", "x7", "mnopqr"]})
    frames = list(fetchers.fetch_batches(iter([urls]), fetchers.url_echo_fetcher))
    assert [f["url"].tolist() for f in frames] == [["abcdef", "ghijkl"], ["x7", "mnopqr"]]
    assert [x for f in frames for x in f["ok"]] == [True, True, False, True]
