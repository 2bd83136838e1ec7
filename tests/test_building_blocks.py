"""The loads' single steps against the reference load and hand-written lines."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import SparkRuntimeException

from eraweave.plans import building_blocks
from tests.helpers import reference_rows, sorted_records
from tests.test_small_archive import CLEAN_PRESSURE, CLEAN_TEMPERATURE, P_NEW, P_OLD, T_OLD, _write


def test_fields_of_every_layout_and_failure_on_a_short_line(spark, scratch):
    root = _write(spark, os.path.join(scratch, "clean"), CLEAN_PRESSURE, CLEAN_TEMPERATURE)
    found = {(r.file_path, r.line_no): r.fields for r in building_blocks.extract_fields(spark, root).collect()}
    assert len(found) == 7
    assert found[P_OLD, 2] == {"year": "1800", "month": "01", "day": "03", "pressure_morn": "750,2", "temp_morn": "NaN"}
    assert found[P_NEW, 2] == {"year": "1900", "month": "3", "day": "1", "pressure_morn": "-999"}
    assert [found[T_OLD, k]["filler"] for k in (1, 2)] == ["", "*"] and found[T_OLD, 1]["temperature_morn"] == "-7.4"
    broken = _write(spark, os.path.join(scratch, "broken"), [*CLEAN_PRESSURE, (P_OLD, 3, "1800 1 4")], CLEAN_TEMPERATURE)
    with pytest.raises(SparkRuntimeException, match=f"layout p_old, file {P_OLD}, line 3"):
        building_blocks.extract_fields(spark, broken).collect()


def test_single_steps_equal_the_reference_load(spark, sf001):
    rows = reference_rows(sf001, "pressure")
    columns = ["file_path", "line_no", "year", "month", "day", "pressure_morn", "temp_even", "pressure_reduced_noon"]
    assert sorted_records(building_blocks.union_by_name(spark, sf001).toPandas(), columns) == sorted_records(rows, columns)
    general = rows[rows.file_path.str.contains("/air_pressure_general/")]
    assert sorted_records(building_blocks.pad_missing_columns(spark, sf001).toPandas(), columns) == sorted_records(general, columns)
    assert building_blocks.count_input_rows(spark, sf001).first().input_rows == len(rows)
    rows["date_text"] = rows.year + "-" + rows.month + "-" + rows.day
    dated = building_blocks.cast_to_date(spark, sf001).toPandas()
    assert sorted_records(dated, ["file_path", "line_no", "date_text"]) == sorted_records(rows, ["file_path", "line_no", "date_text"])
    landed = spark.read.parquet(f"{sf001}/pressure_lines.parquet")
    assert building_blocks.register_view_of_lines(spark, sf001).exceptAll(landed.select("file_path", "line_no", "line", "station", "received_at")).count() == 0
    temperature = reference_rows(sf001, "temperature")
    old = temperature[temperature.file_path.str.contains("_1756_1858_")]
    fields = ["file_path", "line_no", "year", "month", "day", "temperature_morn", "temperature_noon", "temperature_even"]
    dropped = building_blocks.drop_columns(spark, sf001)
    assert dropped.columns == fields and sorted_records(dropped.toPandas(), fields) == sorted_records(old, fields)


def test_an_existing_table_is_read_and_not_written_again(spark, sf001):
    first = building_blocks.scan_catalog_table(spark, sf001)
    assert first.count() == len(reference_rows(sf001, "pressure"))
    again = building_blocks.scan_catalog_table(spark, sf001)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
