"""Merged-cell fills on the export lines against a plain pandas forward fill per sheet."""

import pandas as pd

from claimlens.operators.lines import CELLS
from claimlens.plans import exports


def _data_lines(spark, sf):
    lines = spark.read.parquet(f"{sf}/export_lines.parquet").toPandas()
    specs = spark.read.parquet(f"{sf}/feed_specs.parquet").toPandas().set_index("feed")
    out = []
    for (f, s), g in lines.groupby(["src_file", lines["src_sheet"].fillna("\0")]):
        feed = g["feed"].iloc[0]
        marker = specs.loc[feed, "header_marker"]
        g = g.sort_values("src_row")
        hits = g[g[CELLS].eq(marker).any(axis=1)]
        if hits.empty:
            continue
        header = list(hits.iloc[0][CELLS])
        data = g[g["src_row"] > hits.iloc[0]["src_row"]]
        out.append((feed, header, data, specs.loc[feed]))
    return out


def _label_positions(header):
    seen = {}
    for i, h in enumerate(header):
        if h is not None and not (isinstance(h, float) and pd.isna(h)) and h not in seen:
            seen[h] = i
    return seen


def test_forward_fill_matches_pandas(spark, sf):
    got = {(r.src_file, r.src_sheet, r.src_row): dict(r.filled) for r in exports.forward_fill_query(spark, sf).collect()}
    checked = 0
    for feed, header, data, spec in _data_lines(spark, sf):
        fill = list(spec["fill_columns"]) if spec["fill_columns"] is not None else []
        if not fill or spec["fill_key"] is not None:
            continue
        pos = _label_positions(header)
        filled = data[CELLS].ffill()
        for idx, row in data.iterrows():
            key = (row["src_file"], row["src_sheet"], row["src_row"])
            expected = {h: filled.loc[idx, CELLS[pos[h]]] for h in fill if h in pos}
            expected = {k: (None if pd.isna(v) else v) for k, v in expected.items()}
            assert got[key] == expected, key
            checked += 1
    assert checked > 0


def test_grouped_fill_matches_pandas(spark, sf):
    got = {(r.src_file, r.src_sheet, r.src_row): dict(r.record) for r in exports.grouped_forward_fill_query(spark, sf).collect()}
    checked = 0
    for feed, header, data, spec in _data_lines(spark, sf):
        if spec["fill_key"] is None:
            continue
        pos = _label_positions(header)
        key_col = CELLS[pos[spec["fill_key"]]]
        d = data.copy()
        d["_key"] = d[key_col].ffill()
        d["_run"] = (d["_key"] != d["_key"].shift()).cumsum()
        others = [CELLS[i] for h, i in pos.items()]
        filled = d.groupby("_run", sort=False)[others].ffill()
        for idx, row in d.iterrows():
            key = (row["src_file"], row["src_sheet"], row["src_row"])
            expected = {}
            for h, i in pos.items():
                v = row["_key"] if CELLS[i] == key_col else filled.loc[idx, CELLS[i]]
                expected[h] = None if pd.isna(v) else v
            assert got[key] == expected, key
            checked += 1
    assert checked > 0


def test_rollup_matches_pandas(spark, sf):
    from decimal import Decimal

    from claimlens.functions.amounts import parse_amount
    from pyspark.sql import functions as F

    got = {(r.src_file, tuple(r.group_values)): (r.claimed, r.assessed, r.paid, r.lines) for r in exports.rollup_claims_query(spark, sf).collect()}
    t = exports.ExportTables(spark, sf)
    filled = {}
    for r in exports.grouped_filled(t).collect():
        seen, rec = set(), []
        for h, c in zip(r.header_cells, CELLS):
            if h is not None and h not in seen:
                seen.add(h)
                rec.append((h, r[c]))
        filled[(r.src_file, r.src_sheet, r.src_row)] = rec
    cols = spark.read.parquet(f"{sf}/feed_columns.parquet").toPandas()
    amount_dest = {
        (r.feed, r.source_header): r.dest_column
        for r in cols.itertuples()
        if r.dest_column in ("amount_claimed", "amount_assessed", "amount_paid")
    }
    lines = {(r.src_file, r.src_sheet, r.src_row): r for r in spark.read.parquet(f"{sf}/export_lines.parquet").collect()}
    dropped = {
        (r.src_file, r.src_sheet, r.src_row)
        for r in exports.drop_furniture_rows_query(spark, sf).select("src_file", "src_sheet", "src_row").collect()
    }
    texts = sorted({v for rec in filled.values() for _, v in rec if v is not None})
    parsed = {
        r.t: r.a
        for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_amount(F.col("t")).alias("a")).collect()
    }
    groups = {}
    for key, rec in filled.items():
        line = lines[key]
        if key not in dropped or all(line[c] is None for c in CELLS):
            continue
        feed = line["feed"]
        keys = tuple(v for h, v in rec if (feed, h) not in amount_dest)
        sums = groups.setdefault((key[0], keys), [None, None, None, 0])
        for h, v in rec:
            dest = amount_dest.get((feed, h))
            if dest and v is not None and parsed.get(v) is not None:
                i = ["amount_claimed", "amount_assessed", "amount_paid"].index(dest)
                sums[i] = (sums[i] or Decimal(0)) + parsed[v]
        sums[3] += 1
    assert {k: tuple(v) for k, v in groups.items()} == got
