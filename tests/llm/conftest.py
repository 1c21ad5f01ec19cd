"""Corpus fixtures: the smallest provided dataset extended with edge-case rows, and an empty dataset."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.plain import generate_text
from tests.support import Tables, data_folder
from tomegraph.llm.tables import SCHEMAS

_PASSAGE = generate_text("passage", 60)

# Synthetic test data.
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE",
    "two\u00a0words\x00 \u212aELVIN İ ÉTÉ \U0001f409",
    "Short QUESTION?",
    "é" * 300,
    "a" * 3000,
    "ha " * 2000,
    "CC-BY-NC-SA, under the MIT\nlicense; Apache License (version 2) and cc by nc",
    "same line\n\nsame line\r\nsame line\n \n \n<|endoftext|>  <|endoftext|>it's\u00a0 \u2003 x",
    f"é{_PASSAGE}é",
    f"©{_PASSAGE}è",
    f"{generate_text(1, 30)} {_PASSAGE} {generate_text(2, 30)} {_PASSAGE}",
    generate_text("long", 60_000) + " under the MIT license " + _PASSAGE,
]
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": (-1) ** n * (2**40 + n), "text": text}
        for n, text in enumerate(_EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": item_id, "text": text}
        for item_id, text in [
            (100, None),
            (101, "?!"),
            (102, "short question"),
            (99, _PASSAGE),
            (103, _PASSAGE[:200]),
        ]
    ],
    "labels": [{"doc_id": 2**40, "toxic": None}, {"doc_id": -7, "toxic": 1}],
    "pages": [
        {"page_id": -1 - n, "url": url}
        for n, url in enumerate(
            [
                None,
                "",
                "example.net/en/",
                "x://NET/",
                "http://a.net",
                "http://planet/",
                "http://a.org?x=/fr/",
            ]
            + [
                "://É.Example.NET/en/?a://b",
                "http://notexample.net/en/",
                "http://a.net:80/\n#x",
                "http://a.org/FR/",
            ]
        )
    ],
}


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    return _write_corpus_tables(
        tmp_path_factory.mktemp("corpus"),
        lambda name, table: table.to_pylist() + _EDGE_CASE_ROWS[name],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus_tables(
        tmp_path_factory.mktemp("empty-corpus"), lambda name, table: []
    )


@pytest.fixture(scope="session")
def texts(corpus):
    return {row["doc_id"]: row["text"] for row in corpus.rows("documents")}


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory for (doc_id, text) rows. Each extra column is filled with its own name."""

    def create_df(rows, *extra_cols):
        ids = [row[0] for row in rows]
        texts = [row[1] for row in rows]
        columns = {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "string")}
        columns |= {name: pa.array([name] * len(rows), "string") for name in extra_cols}
        return spark.createDataFrame(pa.table(columns)).coalesce(2)

    return create_df


def _write_corpus_tables(output_dir, get_rows):
    source = Tables(data_folder("sf0.001"))
    target = Tables(output_dir)
    for name in SCHEMAS:
        table = pq.read_table(source.path(name))
        pq.write_table(
            pa.Table.from_pylist(get_rows(name, table), table.schema), target.path(name)
        )
    return target
