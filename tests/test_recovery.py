"""Recovered station days against hand-written lines and a plain reading of the archive."""

from __future__ import annotations

import datetime as dt
import fnmatch
import os

from eraweave.plans.recovery import recover_quarantined_days
from tests.test_small_archive import LAYOUT_SCHEMA, LAYOUTS, LINE_SCHEMA, P_NEW, P_OLD, T0, T_NEW, T_OLD


def test_hand_written_lines(spark, scratch):
    # Made-up damaged lines.
    pressure = [
        (P_OLD, 1, "1800 1 2 750.1"), (P_OLD, 2, "1800 1 3"), (P_OLD, 3, "1800 1 4 750.4 3.0 1800 01 05 750.5 NaN"),
        (P_OLD, 4, "1800 1 6 750.6 3.0 1800 1 7 750.7"), (P_OLD, 5, "1800 1 8 1.0"), (P_OLD, 6, "1800 1 8 750.8 2.0"), (P_OLD, 7, "1800 2 30 750.1"),
        (P_NEW, 1, "1900 3 1 1001.0 1900 3 2 1002.0"), (P_NEW, 2, "1900 3 1 1001.0 1900 3 2 1002.5\r"), (P_NEW, 3, ""), (P_NEW, 4, "1900 3 5 1.0 1900 3 1 9.9"),
    ]
    temperature = [
        (T_OLD, 1, " 1771 1 1 -7.4 1771 1 2 -7.5"), (T_OLD, 2, "* 1771 1 3 -7.4 * 1771 1 4 -7.6"), (T_OLD, 3, " 1771 1 5"), (T_NEW, 1, "1990 6 1 12.0"),
    ]
    spark.createDataFrame(LAYOUTS, LAYOUT_SCHEMA).write.parquet(os.path.join(scratch, "layouts.parquet"))
    for name, rows in (("pressure", pressure), ("temperature", temperature)):
        lines = [(p, n, line, "s1", T0) for p, n, line in rows]
        spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(os.path.join(scratch, f"{name}_lines.parquet"))
    found = {(r.dataset[0], r.obs_date.isoformat()): (r.readings, r.kind, r.line_no) for r in recover_quarantined_days(spark, scratch).collect()}
    assert found == {
        ("p", "1800-01-02"): (["750.1", "NaN"], "short", 1),
        ("p", "1800-01-05"): (["750.5", "NaN"], "run_together", 3),
        ("p", "1900-03-02"): (["1002.5", "NaN"], "run_together", 2),
        ("t", "1771-01-02"): (["-7.5", "NaN"], "run_together", 1),
        ("t", "1771-01-04"): (["-7.6", "NaN"], "run_together", 2),
        ("t", "1990-06-01"): (["12.0", "NaN"], "short", 1),
    }


def _date(parts: list[str]) -> dt.date | None:
    try:
        return dt.date(*map(int, parts)) if all(p.isascii() and p.isdigit() for p in parts) else None
    except ValueError:
        return None


def test_equals_a_plain_reading_of_the_archive(spark, sf01):
    layouts = spark.read.parquet(os.path.join(sf01, "layouts.parquet")).collect()
    expected = {}
    for dataset in ("pressure", "temperature"):
        own = [(lay.path_glob, [f.split(" ")[0] for f in lay.declared_schema.split(",")]) for lay in layouts if lay.dataset == dataset]
        columns = [f for f in max((fields for _, fields in own), key=lambda f: len([c for c in f if c != "filler"])) if f not in ("filler", "year", "month", "day")]
        held, lost = set(), {}
        for r in spark.read.parquet(os.path.join(sf01, f"{dataset}_lines.parquet")).collect():
            matched = [fields for glob, fields in own if fnmatch.fnmatchcase(r.file_path, glob)]
            if len(matched) != 1:
                continue
            fields, text = matched[0], r.line.removeprefix("﻿")
            tokens = text.split()
            filler = fields[0] == "filler"
            if filler and text[:1].isspace():
                tokens = ["", *tokens]
            n = len(fields)
            parts = [("whole" if len(tokens) >= n else "short", tokens[:n])]
            rest = tokens[n:]
            if len(rest) == n or (filler and len(rest) == n - 1):
                parts.append(("run_together", rest if len(rest) == n else ["", *rest]))
            for kind, part in parts:
                row = dict(zip(fields, part, strict=False))
                day = _date([row.get(c, "") for c in ("year", "month", "day")])
                if day is None or not set(row) & set(columns):
                    continue
                key = (dataset, r.station, day)
                if kind == "whole":
                    held.add(key)
                else:
                    version = (r.received_at, r.file_path, r.line_no, kind, [row.get(c, "NaN") for c in columns])
                    lost[key] = max(lost.get(key, version), version)
        expected |= {k: v for k, v in lost.items() if k not in held}
    found = {(r.dataset, r.station, r.obs_date): (r.file_path, r.line_no, r.kind, r.readings) for r in recover_quarantined_days(spark, sf01).collect()}
    assert found
    assert found == {k: v[1:] for k, v in expected.items()}
