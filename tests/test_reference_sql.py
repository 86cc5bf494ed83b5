"""Every query with reference SQL equals it, on the smallest tables and on the odd ones (nulls,
repeated rows, repeated keys)."""

import os

import pytest

from skuforge.plans import jobs
from skuforge.plans import reference_sql as ref
from tests.compare import compare

QUERIES = sorted(n[:-4].lower() for n in dir(ref) if n.endswith("_SQL"))
# Columns the reference cannot state: fresh ids and the fetcher's error text.
IGNORE = {"insert_products": ("product_id",), "fetch_images": ("error",)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, data_root, folder_name, query):
    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, query)(spark, folder)
    ok, report = compare(df, folder, getattr(ref, f"{query.upper()}_SQL"), IGNORE.get(query, ()))
    assert ok, report
