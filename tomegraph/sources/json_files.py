"""Read and write JSON Lines and JSON array files, the formats used to exchange records with other tools."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    concat,
    count,
    from_json,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tomegraph.functions.json_values import (
    STRICT_JSON_OPTIONS,
    WHITE_SPACE,
    parse_json_objects,
    strict_decoder,
)
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import new_scratch_path, save
from tomegraph.sources import filesystem

LAYOUTS = ("lines", "array")

# Limit the size of array files, since readers must load each one fully into memory.
BYTES_PER_ARRAY = 16 * 2**20

_ARRAY_START = re.compile(r"\ufeff?[ \t\r\n]*\[[ \t\r\n]*")
_ARRAY_NEXT = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*\Z")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or any file in it has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(file.endswith(".parquet") for file in spark.read.text(path).inputFiles())


def scan_json(
    spark: SparkSession, path: str, schema: str | None = None, layout: str | None = None
) -> DataFrame:
    """Parse the records from ``scan_raw_json`` using ``schema``, or a schema inferred from all records.

    Blank lines are skipped. The read fails on any other record that is not a single object matching the schema.
    """
    raw_df = scan_raw_json(spark, path, layout, in_file_order=False).filter(
        btrim("text", lit(WHITE_SPACE)) != ""
    )
    error_expr = raise_error(concat(lit("Not a JSON object: "), left("text", lit(200))))
    validated_df = parse_json_objects(raw_df, "text", {}).select(
        when(col("is_object"), col("text")).otherwise(error_expr)
    )
    return parse_json_column(validated_df.toDF("record"), "record", schema).select(
        "record.*"
    )


def read_written_json(
    spark: SparkSession, path: str, schema: str | StructType, layout: str
) -> DataFrame:
    """Read JSON written by this module, which does not need the validation in ``scan_json``."""
    return spark.read.json(
        path, schema=schema, multiLine=layout == "array", mode="FAILFAST"
    )


def scan_raw_json(
    spark: SparkSession,
    path: str,
    layout: str | None = None,
    in_file_order: bool = True,
) -> DataFrame:
    """Read each line or array element as raw ``text`` with a unique ``position``.

    If ``layout`` is omitted, it is detected per file: an array if the whole file is a single JSON array,
    otherwise JSON Lines. A malformed array fails the read to avoid silently losing all of its records.

    With ``in_file_order``, positions are sequential from 0 across files in filename order. They are computed
    by offsetting each split's rows by the cumulative row count of the preceding splits.
    """
    if layout not in (None, *LAYOUTS):
        raise ValueError(f"The layout must be one of {', '.join(LAYOUTS)}.")
    metadata_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("split")
    lines_df, files_df = (
        spark.read.text(path, wholetext=whole_text).select(*metadata_cols, "value")
        for whole_text in (False, True)
    )
    split_udf = _make_file_splitter_udf(may_be_lines=layout is None)
    if layout is None:
        array_candidates, has_other_files = _find_json_array_candidates(lines_df)
        lines_df = lines_df.filter(~col("file").isin(array_candidates))
        files_df = files_df.filter(col("file").isin(array_candidates))
        layout = (
            "lines" if not array_candidates else None if has_other_files else "array"
        )
    lines_df = lines_df.selectExpr(
        "file", "split", "monotonically_increasing_id() AS offset", "value AS text"
    )
    explode_expr = posexplode(split_udf(col("value").cast("binary")))
    elements_df = files_df.select("file", "split", explode_expr.alias("offset", "text"))
    raw_df = {
        "lines": lines_df,
        "array": elements_df,
        None: lines_df.union(elements_df),
    }[layout]
    if not in_file_order:
        return raw_df.select(monotonically_increasing_id().alias("position"), "text")

    # Line offsets depend on the scan's partitioning, so materialize them to keep them stable.
    raw_df, join_fn = (
        (raw_df, DataFrame.join)
        if layout == "array"
        else (save(raw_df).rows, skew_join)
    )
    split_stats_df = raw_df.groupBy("file", "split").agg(
        F.min("offset").alias("first"), count("*").alias("n_rows")
    )
    n_preceding_rows = F.sum("n_rows").over(Window.orderBy("file", "split")) - col(
        "n_rows"
    )
    shifts_df = split_stats_df.select(
        "file", "split", (n_preceding_rows - col("first")).alias("shift")
    )
    return join_fn(raw_df, shifts_df, ["file", "split"]).selectExpr(
        "offset + shift AS position", "text"
    )


def parse_json_column(
    df: DataFrame, col_name: str, schema: str | StructType | None = None
) -> DataFrame:
    """Parse a column of JSON objects into a struct, so its fields cannot collide with other columns.

    If ``schema`` is omitted, it is inferred from all rows and mixed-type fields are returned as JSON strings.
    Keys that differ only in case remain separate: the lowercase key keeps its name and the others get a
    numeric suffix. A record that does not match the schema fails the read.
    """
    if schema is None:
        spark = df.sparkSession.newSession()
        scratch_dir = new_scratch_path(df.sparkSession, "json")
        df.select(translate(col_name, "\r\n", "  ")).dropna().write.text(
            scratch_dir, compression="snappy"
        )
        spark.conf.set("spark.sql.caseSensitive", "true")
        schema = spark.read.json(scratch_dir, mode="FAILFAST").schema
        filesystem.remove_owned_folder(spark, scratch_dir)
    parsed_col = from_json(
        col_name, schema, {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    return df.withColumn(
        col_name,
        (
            parsed_col
            if isinstance(schema, str)
            else parsed_col.cast(_deduplicate_field_names(schema))
        ),
    )


def to_json_strings(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in column ``text``, including null fields."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}).alias("text"))


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines to a new directory. With ``single_file``, only the write stage runs as a single task."""
    with filesystem.publishing(df.sparkSession, path) as staging_dir:
        (df.repartition(1) if single_file else df).write.json(
            staging_dir, ignoreNullFields=False
        )


def write_json_arrays(
    df: DataFrame,
    path: str,
    one_line: bool = False,
    bytes_per_file: int = BYTES_PER_ARRAY,
) -> int:
    """Write the JSON values in column ``text`` to a new directory of array files and return the value count.

    Nulls are skipped. Files are limited to ``bytes_per_file`` unless a single value exceeds it. Read in filename
    order, they preserve row order, or ``position`` order if that column is present (it must have no gaps). No
    shuffle is needed: each file holds a contiguous range of rows and is named according to its start position.
    """
    spark = df.sparkSession
    observation = Observation()
    position = (
        col("position") if "position" in df.columns else monotonically_increasing_id()
    )
    build_arrays = partial(
        _build_json_arrays,
        separator=b", " if one_line else b",\n",
        room=bytes_per_file - 1,
    )
    arrays_df = df.select(position, col("text").cast("binary")).mapInArrow(
        build_arrays, "run long, n long, value string"
    )
    with filesystem.publishing(spark, path) as staging_dir:
        observed_df = arrays_df.observe(observation, F.sum("n").alias("n")).drop("n")
        observed_df.write.partitionBy("run").text(
            staging_dir, lineSep=" " if one_line else "\n"
        )
        if not filesystem.renumber_part_files(spark, staging_dir, ".json"):
            filesystem.write_text(
                spark,
                f"{staging_dir}/{filesystem.file_name(0, '.json')}",
                "[] " if one_line else "[]\n",
            )
    return observation.get["n"] or 0


def _find_json_array_candidates(lines: DataFrame) -> tuple[list[str], bool]:
    """Return the paths of files that start with ``[``, and whether any other non-blank files exist.

    The paths are safe to collect because they are a subset of Spark's own file listing.
    """
    non_blank_df = lines.selectExpr(
        "*", "monotonically_increasing_id() AS offset"
    ).filter(col("value").rlike(r"\S"))
    starts_with_bracket = min_by(
        col("value").rlike(r"\A\s*+\["), struct("split", "offset")
    ).alias("opens")
    files_df = non_blank_df.groupBy("file").agg(starts_with_bracket)
    return files_df.selectExpr(
        "collect_list(if(opens, file, NULL))", "bool_or(NOT opens)"
    ).first()


def _make_file_splitter_udf(may_be_lines: bool) -> Callable[[Column], Column]:
    def split_records(content: bytes) -> list[str]:
        if (
            elements := _split_json_array(content.decode(errors="replace"))
        ) is not None:
            return elements
        lines = [line.decode(errors="replace") for line in content.strip().splitlines()]
        # Detect JSON Lines: the first or last line is a complete value, and no comma precedes the last line.
        is_jsonl_candidate = (
            may_be_lines and len(lines) > 1 and not lines[-2].endswith(",")
        )
        if is_jsonl_candidate and any(
            _split_json_array(f"[{line}]") for line in (lines[0], lines[-1])
        ):
            return lines
        raise ValueError(
            f"The file that begins {content[:80]!r} is not one whole JSON array."
        )

    def split_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [split_records(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    return arrow_udf(split_files, "array<string>")


def _split_json_array(content: str) -> list[str] | None:
    """Return the raw text of each element, or ``None`` if ``content`` is not exactly one JSON array."""
    decoder = strict_decoder()
    elements = []
    delimiter_match = _ARRAY_START.match(content)
    if delimiter_match and _ARRAY_END.match(content, delimiter_match.end()):
        return []
    while delimiter_match:
        try:
            _, end = decoder.raw_decode(content, delimiter_match.end())
        except ValueError:
            return None
        elements.append(content[delimiter_match.end() : end])
        if _ARRAY_END.match(content, end):
            return elements
        delimiter_match = _ARRAY_NEXT.match(content, end)
    return None


def _build_json_arrays(
    batches: Iterable[pa.RecordBatch], separator: bytes, room: int
) -> Iterator[pa.RecordBatch]:
    start_position, next_position, values, n_bytes = 0, 0, [], 0

    def build_record_batch() -> pa.RecordBatch:
        content = pa.array([b"[" + separator.join(values) + b"]"]).view(pa.string())
        return pa.record_batch(
            {"run": [start_position], "n": [len(values)], "value": content}
        )

    for positions, json_values in (batch.columns for batch in batches):
        for position, value in zip(positions.to_pylist(), json_values.to_pylist()):
            required_bytes = 0 if value is None else len(value) + len(separator)
            if values and (
                position != next_position or n_bytes + required_bytes > room
            ):
                yield build_record_batch()
                values, n_bytes = [], 0
            start_position, next_position, n_bytes = (
                start_position if values else position,
                position + 1,
                n_bytes + required_bytes,
            )
            if value is not None:
                values.append(value)
    if values:
        yield build_record_batch()


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    original_names = {name.lower() for name in data_type.names}
    used_names = set()
    name_map = {}
    for name in sorted(data_type.names, reverse=True):
        name_map[name], suffix = name, 1
        while name_map[name].lower() in (
            used_names if suffix == 1 else used_names | original_names
        ):
            suffix += 1
            name_map[name] = f"{name}_{suffix}"
        used_names.add(name_map[name].lower())
    return StructType(
        [
            StructField(name_map[field.name], _deduplicate_field_names(field.dataType))
            for field in data_type
        ]
    )
