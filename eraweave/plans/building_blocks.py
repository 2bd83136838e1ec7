"""The loads' building blocks, each run on its own over the landed tables.

These jobs expose the single steps of a load (tokenise, extract, pad,
union, date, store, count) so each can be inspected and checked in
isolation.  They work on the pressure lines unless the step only exists for
temperature (dropping the filler field).
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.functions import cast_to_date as _cast_to_date
from eraweave.functions import concat_date_parts as _concat_date_parts
from eraweave.functions import split_whitespace as _split_whitespace
from eraweave.functions import split_keep_leading_empty, strip_bom
from eraweave.operators import layouts as layout_ops
from eraweave.operators.parse import (
    apply_declared_schema as _apply_declared_schema,
    extract_fields as _extract_fields,
    fail_on_short_lines,
    output_columns,
    pad_missing,
    parse_records,
    read_layout,
    union_layouts,
)
from eraweave.plans import series
from eraweave.plans.loads import default_target, load_tolerant, reconcile
from eraweave.sources.catalog import count_table_rows as _count_table_rows
from eraweave.sources.catalog import read_table, register_view, table_exists, write_table
from eraweave.sources.tables import DATASETS, read_layouts, read_lines

# ---------------------------------------------------------------- era readers


def _reader(name: str, layout: str):
    def read(spark: SparkSession, root: str) -> DataFrame:
        return read_layout(read_lines(spark, root, name), series.dataset(spark, root, name), layout)

    read.__name__ = f"read_{layout}"
    read.__doc__ = f"Records of the {layout} files in the {name} columns; fails on a short line."
    return read


read_pressure_1756 = _reader("pressure", "pressure_1756")
read_pressure_1859 = _reader("pressure", "pressure_1859")
read_pressure_general = _reader("pressure", "pressure_general")
read_temperature_1756 = _reader("temperature", "temperature_1756")
read_temperature_1859 = _reader("temperature", "temperature_1859")
read_temperature_general = _reader("temperature", "temperature_general")


def parse_declared_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Each layout's declaration as ordered, typed fields, with validity."""
    return layout_ops.parse_declared_schemas(read_layouts(spark, root))


# ---------------------------------------------------------------- single steps


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, root, "pressure")
    return lines.select("file_path", "line_no", _split_whitespace(strip_bom(F.col("line"))).alias("tokens"))


def split_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every pressure line."""
    return _tokens(spark, root)


def _checked_lines(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Lines of one layout that hold all its fields (short lines are quarantined upstream)."""
    ds = series.dataset(spark, root, "pressure")
    recs = parse_records(read_lines(spark, root, "pressure"), ds, layouts=(ds.layout(layout),))
    return fail_on_short_lines(recs.where(~F.col("short")))


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """The declared fields of every line of both datasets, by position, as a map from name to token.

    Fails on the first line with fewer tokens than its layout declares, naming
    layout, file and line.
    """
    frames = []
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        lines = fail_on_short_lines(parse_records(read_lines(spark, root, name), ds))
        # A filler that an indented line leaves out is an empty token.
        tokens = _split_whitespace(strip_bom(F.col("line")))
        tokens = F.when(F.col("token_count") > F.size(tokens), F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)
        names = F.lit(None).cast("array<string>")
        for lay in ds.layouts:
            names = F.when(F.col("layout") == lay.name, F.array(*map(F.lit, lay.fields))).otherwise(names)
        fields = F.map_from_arrays(names, F.slice(tokens, F.lit(1), F.size(names)))
        frames.append(lines.select("layout", "file_path", "line_no", fields.alias("fields")))
    return frames[0].union(frames[1])


def apply_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """The 1859-1861 barometer fields named and typed by their declaration."""
    layouts = layout_ops.collect_layouts(read_layouts(spark, root))
    lay = next(x for x in layouts if x.name == "pressure_1859")
    ddl = ", ".join(f"{f} STRING" for f in lay.fields)
    lines = _checked_lines(spark, root, "pressure_1859")
    tokens = _split_whitespace(strip_bom(F.col("line")))
    positional = lines.select(*[F.get(tokens, i).alias(f"_{i}") for i in range(lay.field_count)])
    return _apply_declared_schema(positional, ddl)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The 1756-1858 temperature fields without the filler column."""
    ds = series.dataset(spark, root, "temperature")
    lay = ds.layout("temperature_1756")
    recs = parse_records(read_lines(spark, root, "temperature"), ds, layouts=(lay,)).where(~F.col("short"))
    tokens = split_keep_leading_empty(strip_bom(F.col("line")))
    fields = recs.select("file_path", "line_no", *_extract_fields(tokens, list(lay.fields)))
    return fields.drop(lay.filler)


def _era_frames(spark: SparkSession, root: str) -> list[DataFrame]:
    ds = series.dataset(spark, root, "pressure")
    frames = []
    for lay in ds.layouts:
        lines = _checked_lines(spark, root, lay.name).select("file_path", "line_no", "line")
        tokens = _split_whitespace(strip_bom(F.col("line")))
        own = lines.select("file_path", "line_no", *_extract_fields(tokens, list(lay.fields)))
        frames.append(pad_missing(own, list(ds.columns), lay.missing_marker).select("file_path", "line_no", *ds.columns))
    return frames


def pad_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """General-era pressure records padded to the twelve pressure columns."""
    ds = series.dataset(spark, root, "pressure")
    return _era_frames(spark, root)[[lay.name for lay in ds.layouts].index("pressure_general")]


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The three padded pressure eras combined by column name, duplicates kept."""
    return union_layouts(_era_frames(spark, root))


def concat_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """The 'year-month-day' text of every accepted pressure record."""
    recs = series.accepted(spark, root, "pressure")
    return recs.select("file_path", "line_no", _concat_date_parts(F.col("year"), F.col("month"), F.col("day")).alias("date_text"))


def cast_to_date(spark: SparkSession, root: str) -> DataFrame:
    """That text cast to a date; text that is no date becomes NULL."""
    parts = concat_date_parts(spark, root)
    return parts.withColumn("obs_date", _cast_to_date(F.col("date_text")))


def register_view_of_lines(spark: SparkSession, root: str) -> DataFrame:
    """The pressure lines exposed to SQL as a view and queried through it."""
    register_view(read_lines(spark, root, "pressure"), "pressure_lines")
    return spark.sql("SELECT file_path, line_no, line, station, received_at FROM pressure_lines")


def write_parquet_table(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pressure records stored as a Parquet catalog table, read back by name."""
    ds = series.dataset(spark, root, "pressure")
    table, location = default_target(spark, "pressure_records")
    write_table(series.accepted(spark, root, "pressure").select(*output_columns(ds)), table, location)
    return read_table(spark, table, output_columns(ds))


def scan_catalog_table(spark: SparkSession, root: str, *, table: str = "stored_pressure_records") -> DataFrame:
    """A stored table read through the catalog by name; the pressure records are stored under it where it does not exist yet."""
    ds = series.dataset(spark, root, "pressure")
    name = f"{table}_{zlib.crc32(root.encode()):08x}"
    if not table_exists(spark, name):
        write_table(series.accepted(spark, root, "pressure").select(*output_columns(ds)), name, default_target(spark, name)[1])
    return read_table(spark, name, output_columns(ds))


def count_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of accepted pressure records, as one row."""
    return series.accepted(spark, root, "pressure").agg(F.count(F.lit(1)).alias("input_rows"))


def count_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored pressure table, counted in SQL."""
    result = load_tolerant(spark, root, "pressure")
    return _count_table_rows(spark, result.table)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows produced against rows stored for the tolerant pressure load."""
    result = load_tolerant(spark, root, "pressure")
    return reconcile(spark, result.input_rows, result.table)
