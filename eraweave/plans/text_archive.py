"""Load a folder of delivered text files into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraweave.operators.layouts import dataset_from_table
from eraweave.operators.parse import layout_name, union_layouts
from eraweave.plans.loads import AUDIT_SCHEMA, default_target, load_with_rejects
from eraweave.sources.catalog import write_table
from eraweave.sources.tables import DATASETS
from eraweave.sources.text import read_text_files

ROWS_SCHEMA = (
    "dataset STRING, layout STRING, station STRING, file_path STRING, year STRING, month STRING, day STRING, "
    "readings ARRAY<STRING>, obs_date DATE"
)


def load_text_archive(
    layouts: DataFrame,
    archive: str,
    *,
    targets: dict[str, tuple[str, str]] | None = None,
    audit: tuple[str, str] | None = None,
    mode: str = "error",
) -> DataFrame:
    """Load both datasets from the text files below the folder ``archive``; returns the stored rows.

    Each dataset reads the files that its layouts name, quarantines short
    lines, and stores the rest.  A layout without any file fails its dataset
    with an error that names the path; the other dataset still loads.
    ``targets`` maps a dataset to its (table, location).  ``audit`` is the
    (table, location) of the outcome per dataset, with the rows produced and stored.
    """
    spark = layouts.sparkSession
    rows = spark.createDataFrame([], ROWS_SCHEMA)
    outcomes = []
    for name in DATASETS:
        table, location = (targets or {}).get(name) or default_target(spark, name)
        try:
            ds = dataset_from_table(layouts, name)
            lines = union_layouts([read_text_files(spark, archive, layout.path_glob) for layout in ds.layouts])
            result = load_with_rejects(lines, ds, table, location, mode=mode)
        except Exception as exc:  # the next dataset still loads
            outcomes.append((name, "failed", None, None, None, (str(exc).strip() or type(exc).__name__).splitlines()[0]))
            continue
        outcomes.append((name, "ok", result.input_rows, result.table_rows, result.counts_match, None))
        stored = spark.table(table)
        rows = rows.unionByName(
            stored.select(
                F.lit(name).alias("dataset"), layout_name(F.col("file_path"), ds.layouts).alias("layout"), "station", "file_path",
                *ds.date_parts, F.array(*ds.reading_columns).alias("readings"), "obs_date",
            )
        )
    write_table(spark.createDataFrame(outcomes, AUDIT_SCHEMA), *(audit or default_target(spark, "text_load_audit")), mode=mode)
    return rows
