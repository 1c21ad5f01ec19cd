"""Tests for Python worker memory usage during HTML parsing. All markup is synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tomegraph.functions import dom
from tomegraph.jobs.sites import try_site_rules
from tomegraph.site_rules import DEFAULT_RULES

_PARAGRAPH = "\U0001f409 " + "word " * 4000


def _make_page(title):
    return f'<h1>{title}</h1><div class="article-content"><p>{_PARAGRAPH}</p></div>'


def test_batch_is_not_fully_materialized_as_python_objects(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    pages = pa.array([_make_page(n) if n % 7 else None for n in range(500)])
    dom.extract_content_blocks(pages[:2], ["article-content"])
    tracemalloc.start()
    try:
        blocks = dom.extract_content_blocks(pages, ["article-content"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    content = {"direct": [_PARAGRAPH], "nested": [], "wrapped": []}
    assert blocks.to_pylist() == [
        {"title": str(n), **content} if n % 7 else None for n in range(500)
    ]
    assert peak_bytes < pages.nbytes / 4


def test_try_site_rules_uses_small_arrow_batches(spark, tmp_path, monkeypatch):
    def size_limited_arrow_udf(func, return_type, arrow_udf=F.arrow_udf):
        def wrapper(pages: pa.Array) -> pa.Array:
            if pages.nbytes > 2**22:
                raise MemoryError(f"A batch of {pages.nbytes} bytes.")
            return func(pages)

        return arrow_udf(wrapper, return_type)

    listing = '<div class="ogn-childpages"><ul><li><a href="/7">Seven</a></ul></div>'
    pages = spark.range(0, 400, 1, 1).select(
        expr(
            "concat('https://spells.test/', if(id = 0, 'all-spells/', string(id))) AS url"
        ),
        when(col("id") == 0, listing).otherwise(_make_page("Seven")).alias("html"),
    )
    pages.write.parquet(pages_dir := str(tmp_path / "pages"))
    monkeypatch.setattr("tomegraph.jobs.corpus.spread", lambda df: df)
    monkeypatch.setattr(F, "arrow_udf", size_limited_arrow_udf)
    rows = try_site_rules(spark, pages_dir, pages_dir, DEFAULT_RULES).rows.collect()
    assert [row[:4] for row in rows] == [
        ("spell", "https://spells.test/7", "same", "Seven")
    ]
