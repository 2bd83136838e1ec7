"""Era layouts: which files a layout reads and which fields a line holds.

Layouts are configuration, not data: a handful of rows per archive that
describe how each era wrote its files.  They are read once on the driver to
build column expressions; the archive lines themselves never leave the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name of the declared field that only pads indented lines and is dropped.
FILLER_FIELD = "filler"

# The one type a declaration may name, and the Spark type it stands for.
KNOWN_TYPES = {"StringType": "STRING"}


class LayoutError(ValueError):
    """A layout declaration that cannot be used."""


@dataclass(frozen=True)
class Layout:
    """One era's file layout."""

    name: str
    dataset: str
    path_glob: str
    fields: tuple[str, ...]
    first_year: int | None = None
    last_year: int | None = None
    missing_marker: str = "NaN"
    filler: str | None = None

    @property
    def field_count(self) -> int:
        """Tokens a record line must hold, filler counted."""
        return len(self.fields)

    @property
    def value_fields(self) -> tuple[str, ...]:
        """Declared fields that are output, in file order."""
        return tuple(f for f in self.fields if f != self.filler)

    def position(self, column: str) -> int | None:
        """0-based token position of an output column, None when padded."""
        try:
            return self.fields.index(column)
        except ValueError:
            return None


@dataclass(frozen=True)
class Dataset:
    """A set of era layouts that together form one daily series."""

    name: str
    layouts: tuple[Layout, ...]
    columns: tuple[str, ...] = field(default=())

    @property
    def date_parts(self) -> tuple[str, str, str]:
        return ("year", "month", "day")

    @property
    def reading_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.date_parts)

    def layout(self, name: str) -> Layout:
        for lay in self.layouts:
            if lay.name == name:
                return lay
        raise KeyError(name)


def parse_declaration(declared_schema: str) -> list[tuple[str, str | None, bool]]:
    """Split a declaration into (name, spark_type, valid) entries.

    Entries are separated by commas and each entry by one blank into a name
    and a type.  Nothing is trimmed, so a blank after a comma makes the entry
    invalid, as does an unknown type.
    """
    out = []
    for entry in declared_schema.split(","):
        parts = entry.split(" ")
        name = parts[0]
        spark_type = KNOWN_TYPES.get(parts[1]) if len(parts) == 2 else None
        valid = len(parts) == 2 and parts[0] != "" and parts[1] != "" and spark_type is not None
        out.append((name, spark_type, valid))
    return out


def parse_declared_schemas(layouts: DataFrame) -> DataFrame:
    """One row per (layout, declaration entry) with its name, type and validity."""
    entries = layouts.select(
        "layout", F.posexplode(F.split("declared_schema", ",", -1)).alias("pos", "entry")
    )
    parts = F.split("entry", " ", -1)
    type_map = F.create_map(*[x for k, v in KNOWN_TYPES.items() for x in (F.lit(k), F.lit(v))])
    spark_type = F.when(F.size(parts) == 2, F.element_at(type_map, F.get(parts, 1)))
    valid = (
        (F.size(parts) == 2)
        & (F.get(parts, 0) != "")
        & (F.get(parts, 1) != "")
        & spark_type.isNotNull()
    )
    return entries.select(
        "layout",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(parts, 0).alias("field"),
        spark_type.alias("spark_type"),
        valid.alias("valid"),
    )


def layout_from_row(row) -> Layout:
    """Build a Layout from one configuration row, rejecting bad declarations."""
    entries = parse_declaration(row["declared_schema"])
    bad = [name for name, _, ok in entries if not ok]
    if bad:
        raise LayoutError(f"layout {row['layout']}: malformed schema entries {bad}")
    fields = tuple(name for name, _, _ in entries)
    return Layout(
        name=row["layout"],
        dataset=row["dataset"],
        path_glob=row["path_glob"],
        fields=fields,
        first_year=row["first_year"],
        last_year=row["last_year"],
        missing_marker=row["missing_marker"] or "NaN",
        filler=FILLER_FIELD if fields and fields[0] == FILLER_FIELD else None,
    )


def collect_layouts(layouts: DataFrame) -> list[Layout]:
    """Read the (small) layout configuration table onto the driver."""
    return sorted((layout_from_row(r) for r in layouts.collect()), key=lambda lay: lay.name)


def build_dataset(name: str, layouts: list[Layout]) -> Dataset:
    """Group the layouts of one dataset and fix its output columns.

    The output columns are the value fields of the widest layout; every
    other layout's fields must be among them, so each era is a padded subset.
    """
    own = tuple(lay for lay in layouts if lay.dataset == name)
    if not own:
        raise LayoutError(f"no layouts for dataset {name!r}")
    widest = max(own, key=lambda lay: len(lay.value_fields))
    columns = widest.value_fields
    for lay in own:
        extra = set(lay.value_fields) - set(columns)
        if extra:
            raise LayoutError(f"layout {lay.name} has fields {sorted(extra)} outside {widest.name}")
    return Dataset(name=name, layouts=own, columns=columns)


def dataset_from_table(layouts: DataFrame, name: str) -> Dataset:
    """The named dataset described by a layouts configuration table."""
    return build_dataset(name, collect_layouts(layouts))
