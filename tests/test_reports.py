"""More reports against pandas brute force over the same typed and parsed inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from eraweave.plans import climate, daily, exports, quality, series
from eraweave.sources.tables import DATASETS
from tests.helpers import duck, sorted_records


def _dates(pdf: pd.DataFrame) -> pd.DataFrame:
    for c in pdf.columns:
        if "date" in c or c.startswith("gap_") or c.startswith("spell_"):
            pdf[c] = pd.to_datetime(pdf[c])
    return pdf


@pytest.fixture(scope="module")
def typed_t(spark, sf01):
    pdf = _dates(daily.typed_temperature(spark, sf01).toPandas())
    m, n, e, mean = (pdf[c] for c in ("temperature_morn", "temperature_noon", "temperature_even", "temperature_mean"))
    three = m.notna() & n.notna() & e.notna()
    pdf["daily_mean"] = np.where(mean.notna(), mean, np.where(three, (m + n + e) / 3.0, np.nan))
    pdf["year"] = pdf["obs_date"].dt.year
    pdf["month"] = pdf["obs_date"].dt.month
    return pdf


@pytest.fixture(scope="module")
def typed_p(spark, sf01):
    pdf = _dates(daily.typed_pressure(spark, sf01).toPandas())
    pdf["year"] = pdf["obs_date"].dt.year
    pdf["month"] = pdf["obs_date"].dt.month
    return pdf


@pytest.fixture(scope="module")
def accepted(spark, sf01):
    return _dates(quality.accepted_both(spark, sf01).toPandas())


def _same(got: pd.DataFrame, ref: pd.DataFrame, keys: list[str] | None = None) -> None:
    keys = keys or list(ref.columns)
    assert sorted_records(_dates(got), keys) == sorted_records(_dates(ref), keys)


def test_annual_frost_gdd_diurnal(spark, sf01, typed_t):
    g = typed_t.groupby(["station", "year"])
    ref = g.agg(
        days_with_mean=("daily_mean", "count"), annual_mean=("daily_mean", "mean"),
        lowest_min=("temperature_min", "min"), highest_max=("temperature_max", "max"),
    ).reset_index()
    _same(climate.annual_temperature_summary(spark, sf01).toPandas(), ref)

    f = typed_t.assign(frost=typed_t["temperature_min"] < 0, ice=typed_t["temperature_max"] < 0)
    ref = f.groupby(["station", "year"]).agg(
        frost_days=("frost", "sum"), ice_days=("ice", "sum"),
        days_with_min=("temperature_min", "count"), days_with_max=("temperature_max", "count"),
    ).reset_index()
    ref = ref[(ref["days_with_min"] + ref["days_with_max"]) > 0]
    _same(climate.frost_days_per_year(spark, sf01).toPandas(), ref)

    d = typed_t[typed_t["daily_mean"].notna()].assign(g=lambda x: np.maximum(x["daily_mean"] - 5, 0))
    ref = d.groupby(["station", "year"]).agg(gdd=("g", "sum"), days=("g", "size")).reset_index()
    _same(climate.growing_degree_days(spark, sf01).toPandas(), ref)

    r = typed_t[typed_t["temperature_min"].notna() & typed_t["temperature_max"].notna()]
    r = r.assign(rng=r["temperature_max"] - r["temperature_min"])
    ref = r.groupby(["station", "year", "month"]).agg(days=("rng", "size"), mean_range=("rng", "mean")).reset_index()
    _same(climate.diurnal_range_monthly(spark, sf01).toPandas(), ref)


def test_extreme_days_and_anomalies(spark, sf01, typed_t):
    d = typed_t[typed_t["daily_mean"].notna()].copy()
    g = d.groupby(["station", "year"])["daily_mean"]
    hot = d[d["daily_mean"] == g.transform("max")].assign(kind="warmest")
    cold = d[d["daily_mean"] == g.transform("min")].assign(kind="coldest")
    ref = pd.concat([hot, cold])[["station", "year", "kind", "obs_date", "daily_mean"]]
    _same(climate.yearly_extreme_days(spark, sf01).toPandas(), ref)

    gm = d.groupby(["station", "month"])["daily_mean"]
    d["anomaly"] = d["daily_mean"] - gm.transform("mean")
    sd = gm.transform("std")
    d["z_score"] = np.where(sd.notna() & (sd != 0), d["anomaly"] / sd, np.nan)
    _same(climate.daily_temperature_anomalies(spark, sf01).toPandas(), d[["station", "obs_date", "daily_mean", "anomaly", "z_score"]])


def test_consistency_violations(spark, sf01, typed_t):
    rows = []
    t = typed_t[typed_t["temperature_min"].notna() & typed_t["temperature_max"].notna()]
    for r in t.itertuples(index=False):
        lo, hi = r.temperature_min, r.temperature_max
        if lo > hi:
            rows.append((r.station, r.obs_date, "temperature_min", lo, lo, hi))
        for c in ("temperature_morn", "temperature_noon", "temperature_even", "temperature_mean"):
            v = getattr(r, c)
            if not pd.isna(v) and (v < lo or v > hi):
                rows.append((r.station, r.obs_date, c, v, lo, hi))
    ref = pd.DataFrame(rows, columns=["station", "obs_date", "column_name", "value", "temperature_min", "temperature_max"])
    _same(climate.internal_consistency_violations(spark, sf01).toPandas(), ref)


def test_trend(spark, sf01, typed_t):
    annual = typed_t.groupby(["station", "year"]).agg(n=("daily_mean", "count"), m=("daily_mean", "mean")).reset_index()
    annual = annual[annual["n"] >= 300]
    rows = []
    for station, g in annual.groupby("station"):
        if len(g) >= 10:
            slope, intercept = np.polyfit(g["year"].astype(float), g["m"], 1)
            rows.append((station, len(g), g["year"].min(), g["year"].max(), slope * 10, intercept))
    ref = pd.DataFrame(rows, columns=["station", "years", "first_year", "last_year", "slope_per_decade", "intercept"])
    got = climate.annual_mean_trend(spark, sf01).toPandas()
    assert len(got) == len(ref)
    if len(ref):
        m = got.merge(ref, on="station")
        assert np.allclose(m["slope_per_decade_x"], m["slope_per_decade_y"], atol=1e-6)


def test_pressure_reports(spark, sf01, typed_p):
    p = typed_p[typed_p["pressure_morn"].notna()]
    ref = p.groupby(["station", "layout", "year", "month"]).agg(
        days=("pressure_morn", "size"), mean_pressure=("pressure_morn", "mean"),
        min_pressure=("pressure_morn", "min"), max_pressure=("pressure_morn", "max"),
    ).reset_index()
    _same(climate.monthly_pressure_stats(spark, sf01).toPandas(), ref)

    lookup = {(r.station, r.obs_date): (r.layout, r.pressure_morn) for r in p.itertuples(index=False)}
    drops = []
    for (station, day), (layout, value) in lookup.items():
        prev = lookup.get((station, day - pd.Timedelta(days=1)))
        if prev is not None and prev[0] == layout:
            drops.append((station, day, layout, prev[1] - value))
    dr = pd.DataFrame(drops, columns=["station", "obs_date", "layout", "drop"])
    dr["rank"] = dr.groupby("station")["drop"].rank(method="min", ascending=False).astype(int)
    _same(climate.largest_pressure_drops(spark, sf01).toPandas(), dr[dr["rank"] <= 10])

    rows = []
    old = typed_p[typed_p["layout"] == "pressure_1859"]
    for slot in ("morn", "noon", "even"):
        s = old[old[f"pressure_{slot}"].notna() & old[f"pressure_reduced_{slot}"].notna()]
        s = s.assign(slot=slot, off=s[f"pressure_{slot}"] - s[f"pressure_reduced_{slot}"], temp=s[f"temp_{slot}"])
        rows.append(s[["station", "month", "slot", "off", "temp"]])
    ex = pd.concat(rows)
    ref = ex.groupby(["station", "month", "slot"]).agg(examples=("off", "size"), mean_offset=("off", "mean"), mean_temp=("temp", "mean")).reset_index()
    _same(climate.pressure_reduction_offsets(spark, sf01).toPandas(), ref)


def test_coverage_and_completeness(spark, sf01, typed_t, typed_p):
    frames = []
    for name, t in (("pressure", typed_p), ("temperature", typed_t)):
        g = t.groupby("station")["obs_date"]
        f = pd.DataFrame({"first_date": g.min(), "last_date": g.max(), "observed_days": g.size()}).reset_index()
        f["dataset"] = name
        frames.append(f)
    ref = pd.concat(frames)
    ref["span_days"] = (ref["last_date"] - ref["first_date"]).dt.days + 1
    ref["coverage"] = ref["observed_days"] / ref["span_days"]
    _same(climate.station_coverage_summary(spark, sf01).toPandas(), ref)

    p = typed_p.assign(dataset="pressure", usable=typed_p["pressure_morn"].notna())
    t = typed_t.assign(dataset="temperature", usable=typed_t["daily_mean"].notna())
    both = pd.concat([p[["dataset", "station", "year", "usable"]], t[["dataset", "station", "year", "usable"]]])
    ref = both.groupby(["dataset", "station", "year"]).agg(observed_days=("usable", "size"), usable_days=("usable", "sum")).reset_index()
    ref["days_in_year"] = [366 if (y % 4 == 0 and y % 100 != 0) or y % 400 == 0 else 365 for y in ref["year"]]
    ref["completeness"] = ref["usable_days"] / ref["days_in_year"]
    _same(climate.yearly_completeness(spark, sf01).toPandas(), ref)


def test_date_problems(spark, sf01, accepted):
    bad = accepted[accepted["obs_date"].isna()].copy()

    def reason(r):
        parts = (r["year"], r["month"], r["day"])
        return "not_numeric" if not all(str(x).isdigit() and str(x).isascii() for x in parts) else "impossible_date"

    bad["reason"] = bad.apply(reason, axis=1)
    _same(quality.invalid_date_rows(spark, sf01).toPandas(), bad[["dataset", "file_path", "line_no", "year", "month", "day", "reason"]])

    lay = duck(sf01).sql("SELECT layout, first_year, last_year FROM layouts").df()
    dated = accepted[accepted["obs_date"].notna()].merge(lay, on="layout")
    y = dated["obs_date"].dt.year
    out = dated[(y < dated["first_year"]) | (dated["last_year"].notna() & (y > dated["last_year"]))]
    _same(quality.era_year_mismatch(spark, sf01).toPandas(), out[["layout", "file_path", "line_no", "obs_date", "first_year", "last_year"]])


def test_duplicates(spark, sf01, accepted):
    dated = accepted[accepted["obs_date"].notna()].copy()
    dated["rkey"] = dated["readings"].map(lambda xs: "\x1f".join(xs))
    g = dated.groupby(["file_path", "obs_date"])
    ref = g.agg(occurrences=("line_no", "size"), line_numbers=("line_no", lambda s: str(sorted(s))), v=("rkey", "nunique")).reset_index()
    ref = ref[ref["occurrences"] > 1].assign(conflicting=lambda x: x["v"] > 1)
    got = quality.duplicate_dates_within_file(spark, sf01).toPandas()
    got["line_numbers"] = got["line_numbers"].map(lambda xs: str(sorted(int(x) for x in xs)))
    _same(got, ref[["file_path", "obs_date", "occurrences", "line_numbers", "conflicting"]])

    g = dated.groupby(["dataset", "station", "obs_date"])
    ref = g.agg(file_count=("file_path", "nunique"), row_count=("line_no", "size"), versions=("rkey", "nunique")).reset_index()
    _same(quality.duplicate_station_dates(spark, sf01).toPandas(), ref[ref["file_count"] >= 2])


def test_declared_rows_and_layout_assignment(spark, sf01, accepted):
    con = duck(sf01)
    manifest = con.sql("SELECT file_path, max(declared_rows) AS declared_rows FROM archive_files GROUP BY 1").df()
    assigned = quality.assign_file_layouts(spark, sf01).toPandas()
    matched = set(assigned.loc[assigned["layout"].notna(), "file_path"])
    parsed = accepted[accepted["obs_date"].notna()].groupby("file_path").size().rename("parsed_rows").reset_index()
    ref = manifest[manifest["file_path"].isin(matched)].merge(parsed, on="file_path", how="left")
    ref["parsed_rows"] = ref["parsed_rows"].fillna(0).astype(int)
    ref["declared_rows"] = ref["declared_rows"].astype("Int64")
    ref["difference"] = (ref["parsed_rows"] - ref["declared_rows"]).astype("Int64")
    ref["matches"] = np.where(ref["declared_rows"].isna(), None, ref["difference"] == 0)
    _same(quality.declared_rows_check(spark, sf01).toPandas(), ref[["file_path", "declared_rows", "parsed_rows", "difference", "matches"]])

    lines = pd.concat(
        [con.sql(f"SELECT file_path, count(*) AS line_count FROM {n}_lines GROUP BY 1").df().assign(dataset=n) for n in DATASETS]
    )
    assert sorted(assigned["file_path"]) == sorted(lines["file_path"])
    m = assigned.merge(lines, on=["file_path", "dataset"])
    assert (m["line_count_x"] == m["line_count_y"]).all()
    assert ((m["match_count"] == 1) == m["layout"].notna()).all()


def test_revisions_latest_and_side_by_side(spark, sf01, accepted):
    dated = accepted[accepted["obs_date"].notna()]
    last = dated.sort_values("line_no").groupby(["dataset", "station", "layout", "obs_date", "file_path"]).tail(1)
    last = last.sort_values(["received_at", "file_path"])
    rows = []
    for key, g in last.groupby(["dataset", "station", "layout", "obs_date"]):
        recs = list(g.itertuples(index=False))
        cols = [c for c in series.dataset(spark, sf01, key[0]).reading_columns]
        for old, new in zip(recs, recs[1:]):
            for i, c in enumerate(cols):
                if old.readings[i] != new.readings[i]:
                    rows.append((*key, c, old.readings[i], new.readings[i], old.file_path, new.file_path))
    ref = pd.DataFrame(rows, columns=["dataset", "station", "layout", "obs_date", "column_name", "old_value", "new_value", "old_file", "new_file"])
    _same(daily.delivery_revisions(spark, sf01).toPandas(), ref)

    got = daily.latest_observation_per_station(spark, sf01).toPandas()
    for name in DATASETS:
        merged = _dates(series.merged(spark, sf01, name).toPandas())
        ref_last = merged.loc[merged.groupby("station")["obs_date"].idxmax()]
        mine = _dates(got[got["dataset"] == name].copy())
        assert sorted(zip(mine["station"], mine["obs_date"])) == sorted(zip(ref_last["station"], ref_last["obs_date"]))


def test_export_round_trip(spark, sf001, scratch):
    got = exports.export_canonical_text(spark, sf001, out_root=scratch + "/export").toPandas()
    for name in DATASETS:
        ds = series.dataset(spark, sf001, name)
        merged = _dates(series.merged(spark, sf001, name).toPandas())
        lines = merged.apply(lambda r: " ".join([r["obs_date"].strftime("%Y-%m-%d"), *[r[c] for c in ds.reading_columns]]), axis=1)
        ref = pd.DataFrame({"station": merged["station"], "obs_date": merged["obs_date"], "line": lines, "dataset": name})
        _same(got[got["dataset"] == name].copy(), ref, ["dataset", "station", "obs_date", "line"])
