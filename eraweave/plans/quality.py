"""Archive quality reports: what landed, how it parses, where it is dirty.

Every report is a distributed aggregation over the landed tables.  Where a
report only needs one value per file (the layout a path selects, the
manifest entry), lines are first reduced to one row per file so path
matching runs once per file instead of once per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.functions import (
    BYTE_ORDER_MARK,
    SENTINEL_TOKENS,
    date_reason,
    is_decimal_token,
)
from eraweave.operators.layouts import Dataset, collect_layouts
from eraweave.operators.parse import layout_match_count, layout_name
from eraweave.plans import series
from eraweave.sources.catalog import write_table
from eraweave.sources.tables import DATASETS, read_layouts, read_lines, read_manifest


def _datasets(spark: SparkSession, root: str) -> dict[str, Dataset]:
    return {name: series.dataset(spark, root, name) for name in DATASETS}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: dataset, station, line count, arrival time."""
    frames = []
    for name in DATASETS:
        frames.append(
            read_lines(spark, root, name)
            .groupBy("file_path")
            .agg(
                F.count(F.lit(1)).alias("line_count"),
                F.min("station").alias("station"),
                F.min("received_at").alias("received_at"),
            )
            .withColumn("dataset", F.lit(name))
        )
    return _union(frames)


def _with_layout_match(files: DataFrame, datasets: dict[str, Dataset]) -> DataFrame:
    """Add match_count and layout for each file, against its own dataset's layouts."""
    count_expr: Column | None = None
    name_expr: Column | None = None
    for name, ds in datasets.items():
        is_ds = F.col("dataset") == F.lit(name)
        cnt = layout_match_count(F.col("file_path"), ds.layouts)
        lay = layout_name(F.col("file_path"), ds.layouts)
        count_expr = F.when(is_ds, cnt) if count_expr is None else count_expr.when(is_ds, cnt)
        name_expr = F.when(is_ds, lay) if name_expr is None else name_expr.when(is_ds, lay)
    return files.withColumns({"match_count": count_expr.cast("int"), "layout": name_expr})


def assign_file_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Which layout reads each landed file; NULL when none or several match."""
    files = _with_layout_match(file_inventory(spark, root), _datasets(spark, root))
    return files.select("file_path", "dataset", "layout", "match_count", "line_count")


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that no layout of their dataset reads."""
    files = _with_layout_match(file_inventory(spark, root), _datasets(spark, root))
    return files.where(F.col("match_count") == 0).select(
        "file_path", "dataset", "station", "line_count", "received_at"
    )


def quarantine_unmatched_lines(spark: SparkSession, root: str, table: str, location: str, mode: str = "error") -> DataFrame:
    """Store the lines of unmatched files in a quarantine table and return the file list."""
    datasets = _datasets(spark, root)
    frames = []
    for name, ds in datasets.items():
        lines = read_lines(spark, root, name)
        frames.append(
            lines.where(layout_match_count(F.col("file_path"), ds.layouts) == 0).withColumn("dataset", F.lit(name))
        )
    write_table(_union(frames), table, location, mode=mode)
    return unmatched_files(spark, root)


# Reference SQL (DuckDB, over the views archive_files, pressure_lines and
# temperature_lines) for the manifest reconciliation below.
MANIFEST_RECONCILIATION_SQL = """
WITH a AS (SELECT file_path, count(*) AS announced FROM archive_files GROUP BY 1),
     l AS (SELECT DISTINCT file_path FROM pressure_lines UNION SELECT DISTINCT file_path FROM temperature_lines)
SELECT coalesce(a.file_path, l.file_path) AS file_path, coalesce(a.announced, 0) AS announced,
       l.file_path IS NOT NULL AS landed,
       CASE WHEN coalesce(a.announced, 0) > 0 AND l.file_path IS NULL THEN 'missing'
            WHEN l.file_path IS NOT NULL AND coalesce(a.announced, 0) = 0 THEN 'unannounced'
            WHEN l.file_path IS NOT NULL AND a.announced > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM a FULL OUTER JOIN l ON a.file_path = l.file_path
"""


def _accepted_both_sql() -> str:
    from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS
    from eraweave.plans.loads import ACCEPTED_PRESSURE_SQL, ACCEPTED_TEMPERATURE_SQL

    return f"""
SELECT 'pressure' AS dataset, station, file_path, line_no, layout, "year", "month", "day", obs_date,
       [{", ".join(PRESSURE_READINGS)}] AS readings
FROM ({ACCEPTED_PRESSURE_SQL}) AS p
UNION ALL
SELECT 'temperature' AS dataset, station, file_path, line_no, layout, "year", "month", "day", obs_date,
       [{", ".join(TEMPERATURE_READINGS)}] AS readings
FROM ({ACCEPTED_TEMPERATURE_SQL}) AS t
"""


# Reference SQL (DuckDB) for the record-level reports below.
ACCEPTED_BOTH_SQL = _accepted_both_sql()
INVALID_DATE_ROWS_SQL = f"""
SELECT dataset, file_path, line_no, "year", "month", "day",
       CASE WHEN regexp_full_match("year", '[0-9]+') AND regexp_full_match("month", '[0-9]+') AND regexp_full_match("day", '[0-9]+')
            THEN 'impossible_date' ELSE 'not_numeric' END AS reason
FROM ({ACCEPTED_BOTH_SQL}) AS a WHERE obs_date IS NULL
"""
ERA_YEAR_MISMATCH_SQL = f"""
SELECT a.layout, a.file_path, a.line_no, a.obs_date, l.first_year, l.last_year
FROM ({ACCEPTED_BOTH_SQL}) AS a JOIN layouts AS l ON l.layout = a.layout
WHERE a.obs_date IS NOT NULL AND (year(a.obs_date) < l.first_year OR (l.last_year IS NOT NULL AND year(a.obs_date) > l.last_year))
"""
MISSING_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT dataset, station, obs_date FROM ({ACCEPTED_BOTH_SQL}) AS a WHERE obs_date IS NOT NULL),
     p AS (SELECT *, lag(obs_date) OVER (PARTITION BY dataset, station ORDER BY obs_date) AS prev FROM d)
SELECT dataset, station, CAST(prev + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(obs_date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE obs_date - prev > 1
"""
DUPLICATE_STATION_DATES_SQL = f"""
SELECT dataset, station, obs_date, count(DISTINCT file_path) AS file_count, count(*) AS row_count,
       count(DISTINCT readings) AS versions
FROM ({ACCEPTED_BOTH_SQL}) AS a WHERE obs_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT file_path) >= 2
"""



def _file_layouts_sql() -> str:
    parts = []
    for name in DATASETS:
        parts.append(f"""
SELECT f.file_path, '{name}' AS dataset, f.station, f.line_count, f.received_at,
       CAST(count(l.layout) AS INTEGER) AS match_count,
       CASE WHEN count(l.layout) = 1 THEN min(l.layout) END AS layout
FROM (SELECT file_path, min(station) AS station, count(*) AS line_count, min(received_at) AS received_at
      FROM {name}_lines GROUP BY 1) AS f
LEFT JOIN layouts AS l
  ON l.dataset = '{name}'
 AND f.file_path LIKE replace(replace(replace(l.path_glob, '\\', '\\\\'), '_', '\\_'), '*', '%') ESCAPE '\\'
GROUP BY 1, 2, 3, 4, 5""")
    return " UNION ALL ".join(parts)


FILE_LAYOUTS_SQL = _file_layouts_sql()
ASSIGN_FILE_LAYOUTS_SQL = f"SELECT file_path, dataset, layout, match_count, line_count FROM ({FILE_LAYOUTS_SQL}) AS f"
UNMATCHED_FILES_SQL = (
    f"SELECT file_path, dataset, station, line_count, received_at FROM ({FILE_LAYOUTS_SQL}) AS f WHERE match_count = 0"
)
DECLARED_ROWS_CHECK_SQL = f"""
WITH m AS (SELECT file_path, max(declared_rows) AS declared_rows FROM archive_files GROUP BY 1),
     p AS (SELECT file_path, count(*) FILTER (WHERE obs_date IS NOT NULL) AS parsed_rows FROM ({ACCEPTED_BOTH_SQL}) AS a GROUP BY 1),
     f AS (SELECT file_path FROM ({FILE_LAYOUTS_SQL}) AS x WHERE layout IS NOT NULL)
SELECT m.file_path, m.declared_rows, coalesce(p.parsed_rows, 0) AS parsed_rows,
       coalesce(p.parsed_rows, 0) - m.declared_rows AS difference, coalesce(p.parsed_rows, 0) - m.declared_rows = 0 AS matches
FROM m JOIN f USING (file_path) LEFT JOIN p USING (file_path)
"""


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Manifest against landed files: missing, unannounced, repeated or ok."""
    announced = read_manifest(spark, root).groupBy("file_path").agg(F.count(F.lit(1)).alias("announced"))
    landed = _union(
        [read_lines(spark, root, name).select("file_path").distinct() for name in DATASETS]
    ).distinct().withColumn("landed", F.lit(True))
    both = announced.join(landed, "file_path", "full_outer")
    n = F.coalesce(F.col("announced"), F.lit(0)).cast("bigint")
    is_landed = F.coalesce(F.col("landed"), F.lit(False))
    issue = (
        F.when((n > 0) & ~is_landed, F.lit("missing"))
        .when(is_landed & (n == 0), F.lit("unannounced"))
        .when(is_landed & (n > 1), F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return both.select("file_path", n.alias("announced"), is_landed.alias("landed"), issue.alias("issue"))


def accepted_both(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Accepted records of both datasets in a shared shape.

    Columns: dataset, station, file_path, line_no, layout, year, month, day,
    obs_date, received_at, line, plus ``readings`` (the verbatim reading
    tokens in the dataset's column order) and any ``extra`` columns.
    """
    frames = []
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        recs = series.accepted(spark, root, name)
        frames.append(
            recs.select(
                F.lit(name).alias("dataset"),
                "station",
                "file_path",
                "line_no",
                "layout",
                "year",
                "month",
                "day",
                "obs_date",
                "received_at",
                "line",
                F.array(*[F.col(c) for c in ds.reading_columns]).alias("readings"),
                *(extra or []),
            )
        )
    return _union(frames)


def declared_rows_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared record counts of announced files against parsed dated rows."""
    manifest = read_manifest(spark, root).groupBy("file_path").agg(F.max("declared_rows").alias("declared_rows"))
    parsed = (
        accepted_both(spark, root)
        .groupBy("file_path")
        .agg(F.count(F.when(F.col("obs_date").isNotNull(), F.lit(1))).alias("parsed_rows"))
    )
    # Files that landed and match a layout: the matched-lines side decides.
    matched = assign_file_layouts(spark, root).where(F.col("layout").isNotNull()).select("file_path")
    joined = manifest.join(matched, "file_path", "inner").join(parsed, "file_path", "left")
    parsed_rows = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("bigint")
    diff = parsed_rows - F.col("declared_rows")
    return joined.select(
        "file_path",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        parsed_rows.alias("parsed_rows"),
        diff.alias("difference"),
        (diff == 0).alias("matches"),
    )


def invalid_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records whose year, month and day do not form a calendar date."""
    recs = accepted_both(spark, root).where(F.col("obs_date").isNull())
    return recs.select(
        "dataset",
        "file_path",
        "line_no",
        "year",
        "month",
        "day",
        date_reason(F.col("year"), F.col("month"), F.col("day")).alias("reason"),
    )


def _era_bounds(spark: SparkSession, root: str) -> tuple[Column, Column]:
    layouts = collect_layouts(read_layouts(spark, root))
    first = last = None
    for lay in layouts:
        cond = F.col("layout") == F.lit(lay.name)
        fy = F.lit(lay.first_year).cast("int")
        ly = F.lit(lay.last_year).cast("int")
        first = F.when(cond, fy) if first is None else first.when(cond, fy)
        last = F.when(cond, ly) if last is None else last.when(cond, ly)
    return first, last


def era_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Dated records whose year lies outside their layout's era."""
    first, last = _era_bounds(spark, root)
    recs = accepted_both(spark, root).where(F.col("obs_date").isNotNull())
    bounded = recs.select("layout", "file_path", "line_no", "obs_date", first.alias("first_year"), last.alias("last_year"))
    y = F.year("obs_date")
    outside = (y < F.col("first_year")) | (F.col("last_year").isNotNull() & (y > F.col("last_year")))
    return bounded.where(outside)


def duplicate_dates_within_file(spark: SparkSession, root: str) -> DataFrame:
    """Dates that occur more than once in one file, and whether the repeats differ."""
    recs = accepted_both(spark, root).where(F.col("obs_date").isNotNull())
    grouped = recs.groupBy("file_path", "obs_date").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sort_array(F.collect_list("line_no")).alias("line_numbers"),
        F.size(F.collect_set(F.array_join("readings", " "))).alias("_versions"),
    )
    return grouped.where(F.col("occurrences") > 1).select(
        "file_path", "obs_date", "occurrences", "line_numbers", (F.col("_versions") > 1).alias("conflicting")
    )


def duplicate_station_dates(spark: SparkSession, root: str) -> DataFrame:
    """Station days delivered by two or more files, with the number of versions."""
    recs = accepted_both(spark, root).where(F.col("obs_date").isNotNull())
    grouped = recs.groupBy("dataset", "station", "obs_date").agg(
        # Sets of one day's few files need one pass; distinct counts would shuffle every row three times.
        F.size(F.collect_set("file_path")).cast("bigint").alias("file_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set(F.array_join("readings", " "))).cast("bigint").alias("versions"),
    )
    return grouped.where(F.col("file_count") >= 2)


def missing_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without an observation between a station's first and last day."""
    from pyspark.sql import Window

    days = accepted_both(spark, root).where(F.col("obs_date").isNotNull()).select("dataset", "station", "obs_date").distinct()
    w = Window.partitionBy("dataset", "station").orderBy("obs_date")
    with_prev = days.withColumn("_prev", F.lag("obs_date").over(w))
    gaps = with_prev.where(F.datediff("obs_date", "_prev") > 1)
    return gaps.select(
        "dataset",
        "station",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        (F.datediff("obs_date", "_prev") - 1).cast("int").alias("gap_days"),
    )


def missing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing markers, sentinels and junk per layout and declared reading column.

    Counts are taken per layout in one aggregation with a conditional count per
    column, then turned into one row per column; rows are never multiplied.
    """
    frames = []
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        recs = series.accepted(spark, root, name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in ds.reading_columns:
            tok = F.col(c)
            aggs += [
                F.count(F.when(tok == "NaN", 1)).alias(f"{c}__nan"),
                F.count(F.when(tok.isin(*SENTINEL_TOKENS), 1)).alias(f"{c}__sentinel"),
                F.count(F.when((tok != "NaN") & ~tok.isin(*SENTINEL_TOKENS) & ~is_decimal_token(tok), 1)).alias(f"{c}__other"),
            ]
        per_layout = recs.groupBy("layout").agg(*aggs)
        declared = {lay.name: [c for c in ds.reading_columns if c in lay.value_fields] for lay in ds.layouts}
        entries = []
        for c in ds.reading_columns:
            owners = [n for n, cols in declared.items() if c in cols]
            entries.append(
                F.when(
                    F.col("layout").isin(*owners),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nan").alias("nan_tokens"),
                        F.col(f"{c}__sentinel").alias("sentinel_tokens"),
                        F.col(f"{c}__other").alias("other_non_numeric"),
                    ),
                )
            )
        stacked = per_layout.select("layout", "rows", F.explode(F.array_compact(F.array(*entries))).alias("e"))
        frames.append(
            stacked.select(
                "layout",
                "e.column_name",
                "rows",
                "e.nan_tokens",
                "e.sentinel_tokens",
                "e.other_non_numeric",
                (F.col("rows") - F.col("e.nan_tokens") - F.col("e.sentinel_tokens") - F.col("e.other_non_numeric")).alias("numeric"),
            )
        )
    return _union(frames)


def line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per matched file: lines by problem class, plus CRLF and BOM counts."""
    frames = []
    for name in DATASETS:
        recs = series.records(spark, root, name)
        n, tc = F.col("field_count"), F.col("token_count")
        cls = (
            F.when(F.col("raw_token_count") == 0, F.lit("blank"))
            .when(F.col("first_token").startswith("#"), F.lit("comment"))
            .when(tc < n, F.lit("short"))
            .when(tc > n, F.lit("surplus"))
            .when(F.col("obs_date").isNull(), F.lit("bad_date"))
            .otherwise(F.lit("ok"))
        )
        frames.append(
            recs.select(
                "file_path",
                "layout",
                cls.alias("cls"),
                F.col("line").endswith("\r").alias("crlf"),
                F.col("line").startswith(BYTE_ORDER_MARK).alias("bom"),
            )
        )
    lines = _union(frames)
    classes = ["ok", "blank", "comment", "short", "surplus", "bad_date"]
    return lines.groupBy("file_path", "layout").agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in classes],
        F.count(F.when(F.col("crlf"), 1)).alias("crlf_lines"),
        F.count(F.when(F.col("bom"), 1)).alias("bom_lines"),
    )


def sample_records_for_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of parsed records.

    A row is kept when a hash of (seed, file_path, line_no) falls below the
    fraction, so the choice depends on the row and the seed only, not on
    partitioning or task order, and a rerun returns the same rows.
    """
    buckets = 1_000_000
    recs = accepted_both(spark, root)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("file_path"), F.col("line_no")), F.lit(buckets))
    return recs.where(draw < F.lit(int(round(fraction * buckets)))).select("layout", "file_path", "line_no", "line")


def _missing_value_counts_sql() -> str:
    from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS
    from eraweave.plans.loads import ACCEPTED_PRESSURE_SQL, ACCEPTED_TEMPERATURE_SQL

    parts = []
    for accepted, readings in ((ACCEPTED_PRESSURE_SQL, PRESSURE_READINGS), (ACCEPTED_TEMPERATURE_SQL, TEMPERATURE_READINGS)):
        parts.append(
            f"SELECT layout, column_name, tok FROM (UNPIVOT ({accepted}) ON {', '.join(readings)} INTO NAME column_name VALUE tok) AS u"
        )
    tokens = " UNION ALL ".join(parts)
    return f"""
WITH t AS ({tokens}),
     d AS (SELECT layout, list_transform(string_split(declared_schema, ','), lambda x: split_part(x, ' ', 1)) AS fields FROM layouts),
     c AS (SELECT t.layout, t.column_name, count(*) AS rows,
                  count(*) FILTER (WHERE tok = 'NaN') AS nan_tokens,
                  count(*) FILTER (WHERE tok IN ('-999', '-99.9', '9999.9')) AS sentinel_tokens,
                  count(*) FILTER (WHERE tok <> 'NaN' AND tok NOT IN ('-999', '-99.9', '9999.9')
                                   AND NOT regexp_full_match(tok, '[+-]?[0-9]+([.,][0-9]+)?')) AS other_non_numeric
           FROM t JOIN d ON d.layout = t.layout AND list_contains(d.fields, t.column_name)
           GROUP BY 1, 2)
SELECT layout, column_name, rows, nan_tokens, sentinel_tokens, other_non_numeric,
       rows - nan_tokens - sentinel_tokens - other_non_numeric AS numeric
FROM c
"""


# Reference SQL (DuckDB) for missing_value_counts.
MISSING_VALUE_COUNTS_SQL = _missing_value_counts_sql()

# Reference SQL (DuckDB) for duplicate_dates_within_file.
DUPLICATE_DATES_WITHIN_FILE_SQL = f"""
SELECT file_path, obs_date, count(*) AS occurrences, list_sort(list(line_no)) AS line_numbers,
       count(DISTINCT readings) > 1 AS conflicting
FROM ({ACCEPTED_BOTH_SQL}) AS a WHERE obs_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""
