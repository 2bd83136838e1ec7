"""Turning archive lines into era records.

Every line of a dataset is parsed in a single map-only pass: its file path
picks the layout, the layout says how many fields the line must hold and at
which token each output column sits, and columns an era lacks are padded with
the layout's missing marker.  All eras of a dataset are handled by one
projection of ``CASE`` expressions rather than one scan per era, so the
archive is read once however many layouts exist.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraweave.functions import (
    glob_matches,
    split_whitespace,
    starts_with_whitespace,
    strip_bom,
    valid_date,
)
from eraweave.operators.layouts import Dataset, Layout

# Marker text that identifies a short-line failure inside a Spark error.
SHORT_LINE_TAG = "SHORT_LINE"
_SHORT_MESSAGE = re.compile(SHORT_LINE_TAG + r": ([^\n]*?)(?:\s*SQLSTATE|\n|$)")

LINE_COLUMNS = ("station", "file_path", "line_no")


class ShortLineError(RuntimeError):
    """A matched line holds fewer tokens than its layout declares."""


def short_line_error_from(exc: BaseException) -> ShortLineError | None:
    """The ShortLineError carried by a Spark failure, if that is its cause."""
    text = str(exc)
    if SHORT_LINE_TAG not in text:
        return None
    found = _SHORT_MESSAGE.search(text)
    return ShortLineError(found.group(1) if found else text)


def layout_match_count(path: Column, layouts: tuple[Layout, ...]) -> Column:
    """Number of layouts whose glob matches the path."""
    if not layouts:
        return F.lit(0)
    flags = [glob_matches(path, lay.path_glob).cast("int") for lay in layouts]
    return reduce(lambda a, b: a + b, flags).cast("int")


def layout_name(path: Column, layouts: tuple[Layout, ...]) -> Column:
    """Name of the single layout matching the path; NULL for none or several."""
    if not layouts:
        return F.lit(None).cast("string")
    # The numbers of all matching layouts, joined, so that every glob is tried once; only a lone number has a name.
    matching = F.concat_ws(",", *[F.when(glob_matches(path, lay.path_glob), F.lit(str(k))) for k, lay in enumerate(layouts)])
    names = [F.lit(x) for k, lay in enumerate(layouts) for x in (str(k), lay.name)]
    return F.element_at(F.create_map(*names), matching)


def _layout_numbers(layouts: tuple[Layout, ...]) -> dict[str, int]:
    """A number for each layout's name; no sum of two or more of them is a number of its own."""
    return {lay.name: len(layouts) + k for k, lay in enumerate(layouts)}


def _layout_number(path: Column, layouts: tuple[Layout, ...]) -> Column:
    """Number of the single layout matching the path; something else for none or several."""
    numbers = _layout_numbers(layouts)
    found = [F.when(glob_matches(path, lay.path_glob), F.lit(numbers[lay.name])).otherwise(F.lit(0)) for lay in layouts]
    return reduce(lambda a, b: a + b, found, F.lit(0))


def _by_layout(layout: Column, values: dict[object, tuple[object, Column]], default: Column) -> Column:
    """CASE on the layout's name or number; layouts whose values share a key share a branch."""
    groups: dict[object, tuple[list[object], Column]] = {}
    for name, (key, value) in values.items():
        groups.setdefault(key, ([], value))[0].append(name)
    expr = None
    for names, value in groups.values():
        cond = layout.isin(*names)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def assign_layouts(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the ``layout`` that reads each line's file (NULL when none or several)."""
    return lines.withColumn("layout", layout_name(F.col("file_path"), dataset.layouts))


def parse_records(lines: DataFrame, dataset: Dataset, layouts: tuple[Layout, ...] | None = None) -> DataFrame:
    """Parse the lines of matched files into one record per line.

    Lines of files that match no layout are dropped.  The result keeps every
    input column and adds ``layout``, ``raw_token_count`` and ``first_token``
    (tokens as written), ``token_count`` (filler counted),
    ``field_count``, ``short`` (fewer tokens than fields), the dataset's output
    columns as verbatim tokens or the missing marker, and ``obs_date``.
    Short lines are kept and flagged; callers decide to fail or quarantine.
    """
    if layouts is None:
        layouts = dataset.layouts
    else:
        # Lines of other layouts go before their text is split.
        lines = lines.where(layout_match_count(F.col("file_path"), layouts) > 0)
    ex = _parse_expressions(dataset, layouts, lines.sparkSession.sparkContext.applicationId)
    tokenised = lines.select("*", F.inline(ex["parsed"])).where(F.col("_layout").isin(*ex["numbers"]))
    tokenised = tokenised.withColumn("_tokens", ex["tokens"])
    passthrough = [c for c in lines.columns if c not in ex["columns"]]
    records = tokenised.select(
        *passthrough,
        ex["layout"].alias("layout"),
        F.size("_raw").cast("int").alias("raw_token_count"),
        F.get(F.col("_raw"), 0).alias("first_token"),
        F.size("_tokens").cast("int").alias("token_count"),
        ex["field_count"].alias("field_count"),
        *[expr.alias(name) for name, expr in ex["columns"].items()],
        "_date",
    )
    return records.withColumn("short", F.col("token_count") < F.col("field_count")).select(
        *[c for c in records.columns if c != "_date"], "short", F.col("_date").alias("obs_date")
    )


@lru_cache(maxsize=64)
def _parse_expressions(dataset: Dataset, layouts: tuple[Layout, ...], application_id: str) -> dict:
    """The parsing expressions of a set of layouts, built once per application.

    Building a column expression is a round trip to the JVM; the expressions
    depend only on the layouts, so every parse of the same layouts reuses them.
    """
    numbers = _layout_numbers(layouts)
    fillers = [numbers[lay.name] for lay in layouts if lay.filler is not None]

    def parsed(read: Column) -> Column:
        clean = strip_bom(read["line"])
        return F.struct(
            _layout_number(read["file_path"], layouts).alias("_layout"),
            split_whitespace(clean).alias("_raw"),
            (starts_with_whitespace(clean) if fillers else F.lit(False)).alias("_indented"),
        )

    def dated(read: Column) -> Column:
        def part(column: str) -> Column:
            found = {}
            for lay in layouts:
                pos = lay.position(column)
                if pos is None:
                    found[numbers[lay.name]] = (("pad", lay.missing_marker), F.lit(lay.missing_marker))
                elif lay.filler is None:
                    found[numbers[lay.name]] = (("token", pos), F.get(read["_raw"], F.lit(pos)))
                else:
                    at = F.when(read["_indented"], F.lit(pos - 1)).otherwise(F.lit(pos))
                    found[numbers[lay.name]] = (("after filler", pos), F.get(read["_raw"], at))
            return _by_layout(read["_layout"], found, F.lit(None).cast("string"))

        date = valid_date(*[part(c) for c in dataset.date_parts])
        return F.struct(*[read[c].alias(c) for c in ("_layout", "_raw", "_indented")], date.alias("_date"))

    # Layout, tokens and date come out of a generator, so they are computed once per
    # line: later filters on derived columns stop at the generator instead of
    # being rewritten into repeated regular-expression calls below it.
    # Inside a lambda they also stay out of the method that Spark generates for the
    # whole stage: the JVM leaves methods above 8000 bytes uncompiled.
    generated = F.transform(F.transform(F.array(F.struct("file_path", "line")), parsed), dated)
    tokens = F.col("_raw")
    if fillers:
        # An indented line of a filler layout leaves the filler empty.
        padded = F.col("_layout").isin(*fillers) & F.col("_indented")
        tokens = F.when(padded, F.concat(F.array(F.lit("")), F.col("_raw"))).otherwise(F.col("_raw"))
    layout = F.col("_layout")
    tok = F.col("_tokens")
    field_count = _by_layout(
        layout, {numbers[lay.name]: (lay.field_count, F.lit(lay.field_count)) for lay in layouts}, F.lit(None)
    ).cast("int")
    cols = {}
    for column in dataset.columns:
        per_layout = {}
        for lay in layouts:
            pos = lay.position(column)
            if pos is None:
                per_layout[numbers[lay.name]] = (("pad", lay.missing_marker), F.lit(lay.missing_marker))
            else:
                per_layout[numbers[lay.name]] = (("token", pos), F.get(tok, pos))
        cols[column] = _by_layout(layout, per_layout, F.lit(None).cast("string"))
    return {
        "parsed": generated,
        "numbers": tuple(numbers.values()),
        "layout": _by_layout(layout, {k: (name, F.lit(name)) for name, k in numbers.items()}, F.lit(None).cast("string")),
        "number": _by_layout(F.col("layout"), {name: (k, F.lit(k)) for name, k in numbers.items()}, F.lit(0)),
        "tokens": tokens,
        "field_count": field_count,
        "columns": cols,
    }


def with_surplus_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``surplus``: the record that the tokens after a line's own record make up, NULL where they make none.

    ``records`` come from :func:`parse_records`, with their ``line``.  The surplus must
    number exactly one further record of the layout; its filler may be missing.
    """
    ex = _parse_expressions(dataset, dataset.layouts, records.sparkSession.sparkContext.applicationId)
    surplus = F.col("token_count") - F.col("field_count")
    tokens = F.slice(split_whitespace(strip_bom(F.col("line"))), -surplus, surplus)
    fillers = [lay.name for lay in dataset.layouts if lay.filler is not None]
    bare = F.col("layout").isin(*fillers) & (surplus == F.col("field_count") - 1)
    whole = F.when(surplus == F.col("field_count"), tokens).when(bare, F.concat(F.array(F.lit("")), tokens))
    # The line's own columns give way to a struct, as both records use the same names.
    own = [c for c in records.columns if c not in dataset.columns]
    held = records.select(*own, F.struct(*dataset.columns).alias("_own"), whole.alias("_tokens"), ex["number"].alias("_layout"))
    further = F.struct(*[expr.alias(name) for name, expr in ex["columns"].items()])
    return held.select(
        *own, *[F.col(f"_own.{c}").alias(c) for c in dataset.columns], F.when(F.col("_tokens").isNotNull(), further).alias("surplus")
    )


def short_line_message() -> Column:
    """Error text naming layout, file and line of a short line."""
    return F.concat(
        F.lit(SHORT_LINE_TAG + ": layout "),
        F.col("layout"),
        F.lit(", file "),
        F.col("file_path"),
        F.lit(", line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("token_count").cast("string"),
        F.lit(" tokens, "),
        F.col("field_count").cast("string"),
        F.lit(" fields"),
    )


def fail_on_short_lines(records: DataFrame) -> DataFrame:
    """Make any evaluation of the records fail at the first short line.

    The check sits in a filter, so it also runs when only a count is asked.
    """
    return records.where(F.when(F.col("short"), F.raise_error(short_line_message())).isNull())


def fail_on_short_lines_in_projection(records: DataFrame, column: str = "line_no") -> DataFrame:
    """Raise on a short line while projecting ``column``.

    Used where every column is written, so the check shares the projection
    that tokenises the line instead of tokenising it a second time.
    """
    guarded = F.when(F.col("short"), F.raise_error(short_line_message()).cast("bigint")).otherwise(
        F.col(column)
    )
    return records.withColumn(column, guarded)


def output_columns(dataset: Dataset, *, lead: tuple[str, ...] = LINE_COLUMNS, date: bool = True) -> list[str]:
    cols = list(lead) + list(dataset.columns)
    return cols + ["obs_date"] if date else cols


def read_layout(lines: DataFrame, dataset: Dataset, layout_name_: str) -> DataFrame:
    """Era reader: the records of one layout in the dataset's columns.

    Fails, naming layout, file and line, if a line of the layout is short.
    """
    lay = dataset.layout(layout_name_)
    records = parse_records(lines, dataset, layouts=(lay,))
    return fail_on_short_lines(records).select("file_path", "line_no", *dataset.columns)


def pad_missing(df: DataFrame, names: list[str], fill: str = "NaN") -> DataFrame:
    """Add each missing column as the constant ``fill``."""
    missing = [n for n in names if n not in df.columns]
    return df.withColumns({n: F.lit(fill) for n in missing}) if missing else df


def union_layouts(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL matched by column name; all frames must carry the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def extract_fields(tokens: Column, names: list[str], offset: int = 0) -> list[Column]:
    """The tokens at positions ``offset..`` named after ``names``; NULL past the end."""
    return [F.get(tokens, offset + i).alias(n) for i, n in enumerate(names)]


def apply_declared_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Give a frame's columns the names and types of a Spark DDL declaration."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    return df.select(
        *[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )
