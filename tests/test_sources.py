"""Tests for file format compatibility and for stored tables under retries and failures. Corrupt data is synthetic."""

import json
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, read_part_files
from tomegraph import scratch
from tomegraph.session import temporary_settings
from tomegraph.sources import filesystem, json_files, stored_table
from tomegraph.sources.graph_files import write_gexf
from tomegraph.sources.page_files import (
    scan_page_files,
    scan_saved_site,
    write_page_files,
    write_saved_site,
)
from tomegraph.sources.stored_table import StoredTable


def _counters_table(spark, table_dir):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return StoredTable(spark, str(table_dir), "key bigint, n bigint", merge)


@pytest.mark.parametrize("one_line", [False, True])
@pytest.mark.parametrize("first", [0, 14, 23])
def test_json_array_files_are_valid_and_preserve_order(
    spark, tmp_path, one_line, first
):
    json_strings = json_files.to_json_strings(
        spark.range(0, 23, 1, 3).filter(f"id >= {first}")
    )
    n_written = json_files.write_json_arrays(
        json_strings, str(tmp_path / "out"), one_line, bytes_per_file=45
    )
    files = read_part_files(tmp_path / "out")
    assert files and n_written == 23 - first
    assert [record["id"] for file in files for record in json.loads(file)] == list(
        range(first, 23)
    )
    assert all(len(file) <= 45 and ("\n" in file) != one_line for file in files)


def test_order_is_preserved_when_one_task_writes_over_1000_files(spark, tmp_path):
    json_strings = json_files.to_json_strings(spark.range(0, 1010, 1, 1))
    json_files.write_json_arrays(json_strings, str(tmp_path / "out"), bytes_per_file=1)
    assert list(map(json.loads, read_part_files(tmp_path / "out"))) == [
        [{"id": n}] for n in range(1010)
    ]


def test_renumbering_preserves_order_when_counters_exceed_zero_padding(spark, tmp_path):
    counters = ["99999-id-c100", "99999-id-c999", "99999-id-c1000", "100000-id-c000"]
    for counter in counters:
        (tmp_path / f"part-{counter}.txt").write_text(counter)
    assert (
        filesystem.renumber_part_files(spark, str(tmp_path), ".txt") == 4
        and read_part_files(tmp_path) == counters
    )


@pytest.mark.parametrize(
    "content",
    ['[{"a": 1}] x', '[\n{"a": 1},\n{"a": 2}', '[{"a": 1}]\n{"a": 2}', '{"a": 1} x'],
)
def test_scan_json_fails_on_malformed_records(spark, tmp_path, content):
    (tmp_path / "records.json").write_text(content)
    with pytest.raises(
        PySparkException, match="one whole JSON array|Not a JSON object"
    ):
        json_files.scan_json(spark, str(tmp_path), "a int").collect()


def test_schema_inference_avoids_field_name_collisions(spark):
    text = '{"doc":1,"doc_id":2,"Title":3,"title":4,"title_2":5}'
    df = spark.range(1).toDF("doc_id").withColumn("doc", lit(text))
    parsed = scratch.save(json_files.parse_json_column(df, "doc")).rows.first()
    assert parsed.asDict(True) == {
        "doc_id": 0,
        "doc": {"doc": 1, "doc_id": 2, "Title_3": 3, "title": 4, "title_2": 5},
    }


@pytest.mark.parametrize(
    "content",
    [
        '{"b": [1], "a": "é"}\n\n{"a": null}',
        '[{"a": "\\u00e9", "b": [1]}, {}]',
        '\n [\n{"a": "é",\n "b": [1]},\n{}]',
    ],
)
def test_scan_json_detects_layout(spark, tmp_path, content):
    (tmp_path / "records.json").write_text(content, encoding="utf-8")
    assert_same_rows(
        json_files.scan_json(spark, str(tmp_path)), [("é", [1]), (None, None)]
    )


@pytest.mark.parametrize("layout", ["lines", "array", None])
def test_raw_json_ids_are_sequential_across_files_and_splits(spark, tmp_path, layout):
    for name, numbers in {
        "a": range(5),
        "b": range(5, 400),
        "c": [],
        "d": range(400, 460),
    }.items():
        texts = [f'{{"n":{n}}}' for n in numbers]
        is_json_lines = layout == "lines" if layout else name == "b"
        (tmp_path / name).write_text(
            "\n".join(texts) if is_json_lines else f"[{','.join(texts)}]"
        )
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 900,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        raw_df = json_files.scan_raw_json(spark, str(tmp_path), layout)
    assert_same_rows(raw_df, [(n, f'{{"n":{n}}}') for n in range(460)])


def test_gexf_ids_stay_distinct_with_invalid_xml_characters(spark, tmp_path):
    names = ["a\x01", "a\x02", " <&\"'>\t\r\n%s é\U0001f409"]
    vertices = spark.createDataFrame(
        [(name,) for name in names], "id string"
    ).selectExpr(
        "id",
        "struct(1 AS r, 2 AS g, 3 AS b, 0 AS a) AS color",
        "0.5D AS x",
        "0.25D AS y",
    )
    write_gexf(
        vertices, vertices.selectExpr("id AS src", "id AS dst"), str(tmp_path / "graph")
    )
    root = ElementTree.fromstring("".join(read_part_files(tmp_path / "graph")).encode())
    ids = {node.get("id") for node in root.iterfind(".//{*}node")}
    assert len(ids) == 3 and names[2] in ids
    assert {edge.get("source") for edge in root.iterfind(".//{*}edge")} == ids
    assert root.find(".//{*}position").attrib == {"x": "0.5", "y": "0.25", "z": "0.0"}


def test_page_files_are_named_by_page_id(spark, tmp_path):
    out_dir = tmp_path / "saved pages 100%"
    assert (
        write_page_files(
            spark.range(3).selectExpr("id AS page_id", "repeat('é', id) AS html"),
            str(out_dir),
        )
        == 2
    )
    assert {path.name: path.read_text("utf-8") for path in out_dir.rglob("*.*")} == {
        "1.html": "é",
        "2.html": "éé",
    }
    assert_same_rows(
        scan_page_files(spark, str(out_dir)).drop("url"), [(1, "é", 2), (2, "éé", 4)]
    )


def test_saved_site_round_trip_preserves_urls_and_empty_pages(spark, tmp_path):
    pages = [
        ("https://A.example/É/?q=a+b%20#x", "é"),
        ("https://a.example/É", ""),
        ("", "\n"),
    ]
    site_dir = str(tmp_path / "saved site 100%")
    write_saved_site(
        spark.createDataFrame(pages, "url string, html string").coalesce(2), site_dir
    )
    assert_same_rows(scan_saved_site(spark, site_dir), pages)


def test_stored_table_rejects_schema_mismatch(spark, tmp_path):
    _counters_table(spark, tmp_path).replace(
        spark.range(1).selectExpr("id AS key", "id AS n")
    )
    with pytest.raises(ValueError, match="another kind of table"):
        StoredTable(spark, str(tmp_path), "url string").read()


def test_superseded_commits_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = _counters_table(spark, tmp_path)
    df = spark.range(1).selectExpr("id AS key", "id AS n")
    table.replace(df)
    (previous_commit,) = tmp_path.iterdir()
    monkeypatch.setattr(stored_table, "_own_commits", set())
    for _ in range(2):
        table.replace(df)
    assert (
        table.superseded() == [str(previous_commit)]
        and len(list(tmp_path.iterdir())) == 2
    )


def test_upsert_is_idempotent_across_retries_and_compaction(spark, tmp_path):
    table = _counters_table(spark, tmp_path)
    assert table.read().count() == 0
    for batch_id in [-5, -5, 0, 1, 2, 1, 3, 4, 5, 6, 6, 7]:
        table.upsert(
            spark.range(0, 3, 1, 1).selectExpr("id % 2 AS key", "1L AS n"), batch_id
        )
    assert_same_rows(table.read(), [(0, 18), (1, 9)])
    assert len(list(tmp_path.iterdir())) == 2 and table.last_batch_id() == 7


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = _counters_table(spark, tmp_path)
    table.replace(spark.range(2).selectExpr("id AS key", "1L AS n"))
    snapshot = table.read()
    commit_dirs = list(tmp_path.iterdir())
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 1).selectExpr("id AS key", "bigint(1 / (8 - id)) AS n")
        )
    assert list(tmp_path.iterdir()) == commit_dirs
    assert_same_rows(snapshot, [(0, 1), (1, 1)])

    table.replace(spark.range(5, 6).selectExpr("id AS key", "2L AS n"))
    assert_same_rows(table.read(), [(5, 2)])
    assert len(list(tmp_path.iterdir())) == 1


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_scratch_root(spark)
    (tmp_path / "someone-elses").touch()
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert all(
                str(tmp_path) in file
                for file in scratch.save(spark.range(3)).rows.inputFiles()
            )
            scratch.release(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def _make_site_mirror(site_dir):
    pages = {
        "a.html": "",
        "b.html": "b",
        "é 1%/c+d%20.html": "",
        "only/empty/e.html": "",
        "f.html/_g=1.html": "",
    }
    ignored = dict.fromkeys(
        [
            "notes.txt",
            ".hidden.html",
            "_draft.html",
            "_drafts/h.html",
            "only/.cache/i.html",
        ],
        "",
    )
    for name, html in (pages | ignored).items():
        (site_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (site_dir / name).write_text(html)
    return [(f"https://a.example/{name}", html) for name, html in pages.items()]


def test_mirror_scan_finds_empty_pages_without_collecting_file_names(
    spark, tmp_path, monkeypatch
):
    pages = _make_site_mirror(tmp_path)
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda df: pytest.fail("File names were collected."),
    )
    assert_same_rows(scan_saved_site(spark, str(tmp_path), "https://a.example"), pages)


def test_mirror_scan_finds_empty_pages_on_hadoop_only_filesystem(spark, tmp_path):
    pages = _make_site_mirror(tmp_path / "site")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mirrors.link./saved", tmp_path.as_uri()
    )
    assert_same_rows(
        scan_saved_site(spark, "viewfs://mirrors/saved/site", "https://a.example"),
        pages,
    )
