"""Imports, store round trips, clustering, classification, summaries and streams."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from comparison import duck
from pyspark.sql import functions as F

from strewn.functions.points import parse_location
from strewn.operators import approx, kmeans, naive_bayes
from strewn.plans import classify, clustering, imports, reports, store_jobs
from strewn.sources import lines as L
from strewn.sources import store, tables
from strewn.streaming import counts_stream, import_stream


# ---------------------------------------------------------------------------
# Import validation
# ---------------------------------------------------------------------------
def test_import_line_rules(spark):
    # Made-up import lines, one per accepted or rejected case.
    good = "Alpha 1;Valid;L6;12.50;Found;05/01/1880 12:00:00 AM;7;10.500000;20.250000;10.500000, 20.250000"
    cases = {
        1: (good, None),
        2: (good + ";extra", None),
        3: (good + "\r", None),
        4: ('"Quoted";Valid;Iron, IIAB;1.00;Fell;01/01/1990 12:00:00 AM;8;1.0;2.0;1.0,2.0', None),
        5: (";".join(good.split(";")[:9]), L.REASON_TOO_FEW_FIELDS),
        6: (";".join(good.split(";")[:9]) + ";", L.REASON_EMPTY_LAST_FIELD),
        7: (good.replace("12.50", "n/a"), L.REASON_BAD_NUMBER),
        8: (good.replace("12.50", "12,5"), L.REASON_BAD_NUMBER),
        9: (good.replace("12.50", ""), L.REASON_BAD_NUMBER),
        10: (good.replace("05/01/1880 12:00:00 AM", "1/1/1880"), L.REASON_BAD_DATE),
        11: (good.replace(";7;", ";7x;"), L.REASON_BAD_ID),
        12: ("", L.REASON_TOO_FEW_FIELDS),
        13: ("name;nametype;recclass;mass;fall;year;id;reclat;reclong;GeoLocation", L.REASON_BAD_NUMBER),
        14: (good.replace("10.500000;", "NaN;"), L.REASON_BAD_NUMBER),
    }
    df = spark.createDataFrame([("f", k, v) for k, (v, _) in cases.items()], "file_name string, line_no bigint, value string")
    got = {r.line_no: r.reason for r in L.validate_lines(df).collect()}
    assert got == {k: reason for k, (_, reason) in cases.items()}
    rec = L.accepted_records(L.validate_lines(df)).where("line_no = 1").first()
    assert (rec.id, rec.name, rec.recclass, rec.mass, rec.year, rec.lat, rec.lon) == (7, "Alpha 1", "L6", 12.5, 1880, 10.5, 20.25)
    named = L.read_named_fields(df.where("line_no in (3, 12)")).orderBy("line_no").collect()
    assert named[0].location.endswith("\r") and named[1].name == "" and named[1].nametype is None


def test_location_parsing(spark):
    # Made-up location texts: spacing variants, blanks, junk and out-of-range values.
    texts = ["1.5,2", "1.5, 2", "1.5 ,2", " 1.5 , 2 ", "", "3.5", "NaN,1", "91,0", "1,2,3", None, "-90.000000,180.000000"]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    got = [r.p for r in df.select(parse_location("location").alias("p")).collect()]
    pts = [None if p is None else (p.lat, p.lon) for p in got]
    assert pts == [(1.5, 2.0)] * 4 + [None] * 6 + [(-90.0, 180.0)]


def test_export_text_round_trips_through_import(spark, sf001):
    lnd = tables.landings(spark, sf001)
    lines = store.export_text_lines(lnd)
    out = lines.select(L.F.lit("x").alias("file_name"), L.F.col("id").alias("line_no"), "value")
    back = L.accepted_records(L.validate_lines(out))
    complete = lnd.where(
        " AND ".join(f"{c} IS NOT NULL" for c in tables.RECORD_COLUMNS)
        + " AND location <> '' AND NOT isnan(mass) AND NOT isnan(lat) AND NOT isnan(lon)"
        + " AND NOT (name LIKE '%;%' OR location LIKE '%;%' OR recclass LIKE '%;%')"
    )
    a = complete.selectExpr("id", "name", "nametype", "recclass", "round(mass, 2) m", "fall", "year", "round(lat, 6) la",
                            "round(lon, 6) lo", "location")
    b = back.selectExpr("id", "name", "nametype", "recclass", "mass m", "fall", "year", "lat la", "lon lo", "location")
    assert a.exceptAll(b).count() == 0


def test_store_partitioned_by_century_prunes(spark, sf001):
    path = tempfile.mkdtemp(prefix="strewn-century-") + "/store"
    store.write_partitioned_by_century(tables.landings(spark, sf001), path)
    back = store.read_partitioned_by_century(spark, path)
    assert back.drop("century").exceptAll(tables.landings(spark, sf001)).count() == 0
    assert back.count() == tables.landings(spark, sf001).count()
    scan = store.year_range_scan(spark, path, 1800, 1899)
    assert {file.split("century=")[1].split("/")[0] for file in scan.inputFiles()} == {"18"}
    assert store.year_range_scan(spark, path, 5000, 5100).count() == 0
    assert scan.count() == tables.landings(spark, sf001).where("year between 1800 and 1899").count()


def test_conformed_store_types(spark, sf001):
    df = store_jobs.store_conform_write(spark, sf001)
    assert dict(df.dtypes)["year"] == "date"
    assert dict(df.dtypes)["location"] == "struct<lat:double,lon:double>"


def test_preview_and_page(spark, sf001):
    prev = store_jobs.location_preview(spark, sf001).collect()
    ids = sorted(pd.read_parquet(f"{sf001}/landings.parquet").id)[:400]
    assert sorted(r.id for r in prev) == ids and all(r.line.startswith("location: ") for r in prev)
    page = store_jobs.search_page(spark, sf001).collect()
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM landings WHERE year BETWEEN 1800 AND 2000").fetchone()[0]
    first = [r[0] for r in con.execute(
        "SELECT id FROM landings WHERE year BETWEEN 1800 AND 2000 ORDER BY id, imported_at LIMIT 50").fetchall()]
    assert [r.id for r in page] == first and all(r.total == total for r in page)


def test_schema_report(spark, sf001):
    rows = store_jobs.schema_report(spark, sf001).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows][:2] == [(1, "id", "bigint"), (2, "name", "string")]
    assert rows[-1].data_type == "timestamp"


# ---------------------------------------------------------------------------
# Clustering
# ---------------------------------------------------------------------------
def test_kmeans_recovers_separated_blobs(spark):
    # Made-up blobs: three groups far apart, membership known by construction.
    rng = np.random.default_rng(3)
    centres = [(40.0, -100.0), (45.0, 15.0), (-25.0, 135.0)]
    rows = []
    for g, (la, lo) in enumerate(centres):
        for _ in range(300):
            rows.append((float(la + rng.uniform(-5, 5)), float(lo + rng.uniform(-5, 5)), g))
    pdf = pd.DataFrame(rows, columns=["lat", "lon", "g"])
    pts = spark.createDataFrame(pdf[["lat", "lon"]].assign(w=1.0))
    found = kmeans.fit_centres(pts, 3)
    truth = pdf.groupby("g")[["lat", "lon"]].mean().values
    for (la, lo), t in zip(found, truth):
        assert abs(la - t[0]) < 1e-6 and abs(lo - t[1]) < 1e-6
    summary = kmeans.cluster_summary(pts, found).orderBy("cluster").collect()
    assert [r.n for r in summary] == [300, 300, 300]
    cost = sum(((pdf[pdf.g == g][["lat", "lon"]] - truth[g]) ** 2).values.sum() for g in range(3))
    assert abs(summary[0].cost - cost) < 1e-6


def test_kmeans_jobs_are_consistent(spark, sf001):
    centres = clustering.kmeans_centers(spark, sf001).orderBy("cluster").collect()
    lons = [r.center_lon for r in centres]
    assert lons == sorted(lons)
    assign = clustering.kmeans_assign(spark, sf001).toPandas()
    has = assign.point_lat.notna()
    assert assign.cluster[~has].isna().all() and assign.cluster[has].notna().all()
    c = np.array([[r.center_lat, r.center_lon] for r in centres])
    p = assign[has][["point_lat", "point_lon"]].values
    d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == assign.cluster[has].values).all()
    assert sum(r.n for r in centres) == int(has.sum())
    members = clustering.cluster_member_lists(spark, sf001).orderBy("cluster").collect()
    for m in members:
        pts = assign[assign.cluster == m.cluster].sort_values(["point_lat", "point_lon"])
        flat = [x for pair in pts[["point_lat", "point_lon"]].values[:1000] for x in pair]
        assert m.n == len(pts) and list(m.points) == flat


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------
def test_naive_bayes_predictions_match_closed_form(spark, sf001):
    con = duck(sf001)
    model = pd.DataFrame(con.execute(classify.NB_MODEL_SQL).fetchall(), columns=["label", "bucket", "lp", "ll"])
    labels = sorted(model.label.unique())
    prior = model.groupby("label").lp.first().reindex(labels).values
    theta = model.pivot(index="label", columns="bucket", values="ll").reindex(labels).values
    pred = classify.naive_bayes_predict(spark, sf001).toPandas()
    hashed = spark.read.parquet(f"{sf001}/landings.parquet")
    lab = naive_bayes.labeled_records(hashed, tables.class_types(spark, sf001))
    feats = lab.select("id", naive_bayes.term_buckets().alias("f")).toPandas()
    by_id = {}
    for r in feats.itertuples():
        x = np.zeros(500)
        for b in r.f:
            x[b] += 1
        scores = np.round(prior + theta @ x, 9)
        by_id.setdefault(r.id, set()).add(labels[int(np.argmax(scores))])
    assert all(p.prediction in by_id[p.id] for p in pred.itertuples())


def test_naive_bayes_uses_labels_not_indexes(spark):
    # Made-up training rows with labels 5, 7 and 31 on separate buckets.
    rows = [(5, [0], [3.0]), (7, [1], [3.0]), (31, [2], [3.0])]
    df = spark.createDataFrame(rows, "label int, buckets array<int>, weights array<double>")
    model = naive_bayes.fit(df, num_buckets=3)
    got = [r.prediction for r in naive_bayes.predict(model, df, num_buckets=3).collect()]
    assert got == [5, 7, 31]


def test_naive_bayes_scores_many_labels_in_blocks():
    # Made-up model of 600 labels, more than one block; labels 300 and 599 tie.
    random = np.random.default_rng(1)
    labels, priors, theta = np.arange(600) * 2, random.normal(size=600), random.normal(size=(20, 600))
    priors[599], theta[:, 599] = priors[300], theta[:, 300]
    rows = [random.integers(0, 20, n) for n in (0, 1, 5, 9, 0)]
    got, scores = naive_bayes.best_labels(rows, None, labels, priors, theta)
    want = [labels[np.round(priors + theta[row].sum(axis=0), 9).argmax()] for row in rows]
    assert got.tolist() == want
    assert scores.tolist() == [np.round(priors + theta[row].sum(axis=0), 9).max() for row in rows]


@pytest.mark.parametrize("weighted", [False, True])
def test_naive_bayes_large_models_go_out_in_parts(spark, monkeypatch, weighted):
    # Made-up training rows; labels 8 and 9 have the same rows, so they tie.
    random = np.random.default_rng(6)
    train = [(label, random.integers(0, 12, 5).tolist(), random.uniform(1, 3, 5).tolist()) for label in range(9) for _ in range(4)]
    train += [(9, *row[1:]) for row in train if row[0] == 8]
    frame = spark.createDataFrame(train, "label int, buckets array<int>, weights array<double>")
    frame = frame if weighted else frame.drop("weights")
    model = naive_bayes.fit(frame, num_buckets=12).checkpoint()
    whole = naive_bayes.predict(model, frame, num_buckets=12)
    monkeypatch.setattr(naive_bayes, "MODEL_LABELS", 3)
    assert [part.select("label").distinct().count() for part in naive_bayes.model_parts(model)] == [3, 3, 3, 1]
    parted = naive_bayes.predict(model, frame, num_buckets=12)
    assert parted.schema == whole.schema and parted.columns == ["label", "prediction"]
    assert sorted(parted.collect()) == sorted(whole.collect())
    assert parted.where("prediction = 9").count() == 0 < parted.where("prediction = 8").count()
    assert naive_bayes.predict(model.limit(0), frame, num_buckets=12).where("prediction is null").count() == len(train)


def test_class_classifier_counts(spark, sf001):
    report = classify.class_classifier(spark, sf001).first()
    parts = {r.id: r.part for r in classify.train_test_split(spark, sf001).collect()}
    landings = pd.read_parquet(f"{sf001}/landings.parquet", columns=["id", "recclass"])
    types = pd.read_parquet(f"{sf001}/class_types.parquet")
    part = landings.merge(types, left_on="recclass", right_on="type").id.map(parts).value_counts()
    assert (report.trained, report.tested) == (part["train"], part["test"])
    scored = classify.naive_bayes_predict(spark, sf001)
    assert report.correct == scored.where("label = prediction").count()


def test_import_by_id_twice_into_one_store(spark, sf001, tmp_path):
    lines = tables.landing_lines(spark, sf001)
    old = imports.import_by_id(lines.where("line_no % 2 = 0"), None, f"{tmp_path}/v1", f"{tmp_path}/bad1")
    both = imports.import_by_id(lines, f"{tmp_path}/v1", f"{tmp_path}/v2", f"{tmp_path}/bad2")
    again = imports.import_by_id(lines, f"{tmp_path}/v2", f"{tmp_path}/v3", f"{tmp_path}/bad3")
    fresh = imports.landings_idempotent_import(spark, sf001)
    assert 0 < old.count() < both.count()
    for table in (both, again):
        assert table.exceptAll(fresh).isEmpty() and fresh.exceptAll(table).isEmpty()


def test_region_classifier_is_degenerate(spark, sf001):
    rows = classify.region_classifier(spark, sf001).collect()
    assert {r.prediction for r in rows} == {1.0}
    share = sum(r.label == 1.0 for r in rows) / len(rows)
    assert all(abs(r.accuracy - share) < 1e-12 for r in rows)


def test_class_classifier_leak(spark, sf001):
    plain = classify.class_classifier(spark, sf001).first()
    leak = classify.class_classifier_all_columns(spark, sf001).first()
    assert plain.tested == leak.tested and plain.trained == leak.trained
    assert leak.accuracy > 0.9 and leak.accuracy >= plain.accuracy


# ---------------------------------------------------------------------------
# Approximate summaries
# ---------------------------------------------------------------------------
def test_frequent_points_with_full_sketches(spark):
    # Made-up records: 40,000 places once each, more than a sketch tracks, and two shared ones, one written with -0.0.
    once = spark.range(40_000).select(F.concat_ws(",", F.col("id") / 1000, F.col("id") / 500).alias("location"))
    shared = spark.range(300).select(F.when(F.col("id") % 3 == 0, "-0.0, 7").when(F.col("id") % 3 == 1, "0,7.0").otherwise("-5,5").alias("location"))
    got = {(r.lat, r.lon): r.n for r in approx.approx_frequent_points(once.unionByName(shared), tracked=20_000).collect()}
    assert got.keys() == {(0.0, 7.0), (-5.0, 5.0)}
    assert 200 <= got[0.0, 7.0] <= 205 and 100 <= got[-5.0, 5.0] <= 105
    assert approx.approx_frequent_points(once.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_approximations_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    lnd = tables.landings(spark, d)
    exact = reports.point_frequencies(spark, d).toPandas()
    m = exact.n.sum()
    heavy = approx.approx_frequent_points(lnd).toPandas()
    must = exact[exact.n >= 0.001 * m]
    got = set(zip(heavy.lat, heavy.lon))
    assert set(zip(must.lat, must.lon)) <= got
    allowed = exact[exact.n >= 0.0009 * m]
    assert got <= set(zip(allowed.lat, allowed.lon))
    counted = heavy.merge(exact, on=["lat", "lon"])
    assert len(counted) == len(heavy) and (counted.n_x - counted.n_y).between(0, 0.0001 * m).all()
    ex_distinct = {
        r[0]: r[1]
        for r in duck(d).execute(
            f"SELECT year, count(DISTINCT (point_lat, point_lon)) FROM ({reports.counts.PARSED_POINT_SQL}) "
            "WHERE point_lat IS NOT NULL AND year BETWEEN 1700 AND 2050 GROUP BY 1"
        ).fetchall()
    }
    for r in approx.approx_distinct_points(lnd).collect():
        assert abs(r.distinct_points - ex_distinct[r.year]) <= 0.05 * ex_distinct[r.year]
    q = approx.approx_year_quantiles(lnd).toPandas()
    years = pd.read_parquet(f"{d}/landings.parquet", columns=["recclass", "year"]).dropna(subset=["year"])
    years["recclass"] = years.recclass.fillna("")
    for r in q.itertuples():
        ys = np.sort(years[years.recclass == r.recclass].year.values)
        n = len(ys)
        for val, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo, hi = np.searchsorted(ys, val, "left"), np.searchsorted(ys, val, "right")
            assert lo <= math.ceil(p * n + 0.01 * n) and hi >= math.floor(p * n - 0.01 * n)


# ---------------------------------------------------------------------------
# Streams: restart safety and batching
# ---------------------------------------------------------------------------
def _split_table(spark, src: str, name: str, parts: int, order: str) -> str:
    """Copy a table into ``parts`` files in ``order`` so a stream sees several batches.

    Files get increasing modification times, so the file source reads them in
    that order when it takes one or a few per batch.
    """
    out = tempfile.mkdtemp(prefix=f"strewn-{name}-")
    table = pq.read_table(src).sort_by(order)
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        path = f"{out}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def test_import_stream_survives_restart(spark, sf001):
    src = _split_table(spark, f"{sf001}/landing_lines.parquet", "lines", 6, "line_no")
    work = tempfile.mkdtemp(prefix="strewn-import-stream-")
    args = (spark, src, f"{work}/store", f"{work}/quarantine", f"{work}/ckpt")
    first = import_stream.start_import(*args, max_files_per_trigger=2, available_now=True)
    for q in first:
        q.processAllAvailable()
        q.stop()
    import_stream.import_available(*args, max_files_per_trigger=1)
    import_stream.import_available(*args, max_files_per_trigger=3)
    got = import_stream.read_store(spark, f"{work}/store")
    want = imports.landings_import(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined == imports.import_quarantine(spark, sf001).count()


def test_counts_stream_batches_and_restart(spark, sf001):
    src = _split_table(spark, f"{sf001}/landings.parquet", "landings", 5, "imported_at")
    work = tempfile.mkdtemp(prefix="strewn-count-stream-")
    for mf in (2, 1, 5):
        q = counts_stream.start_year_counts(spark, src, f"{work}/years", f"{work}/ck-years", max_files_per_trigger=mf)
        q.awaitTermination()
        q = counts_stream.start_region_counts(spark, src, f"{work}/regions", f"{work}/ck-regions", max_files_per_trigger=mf)
        q.awaitTermination()
    got = sorted(tuple(r) for r in counts_stream.read_year_counts(spark, f"{work}/years").collect())
    assert got == sorted(tuple(r) for r in reports.counts_by_year(spark, sf001).collect())
    got = sorted(tuple(r) for r in counts_stream.read_region_counts(spark, f"{work}/regions").collect())
    assert got == sorted(tuple(r) for r in reports.counts_by_region(spark, sf001).collect())


def test_import_modes(spark):
    # Made-up lines: one good, one with a bad mass.
    good = "Alpha 1;Valid;L6;12.50;Found;05/01/1880 12:00:00 AM;7;10.500000;20.250000;10.500000, 20.250000"
    df = spark.createDataFrame([("f", 1, good), ("f", 2, good.replace("12.50", "n/a"))], "file_name string, line_no bigint, value string")
    work = tempfile.mkdtemp(prefix="strewn-modes-")
    with pytest.raises(ValueError, match="bad number"):
        imports.import_lines(df, f"{work}/strict", None, mode="strict")
    res = imports.import_lines(df, f"{work}/drop", None, mode="drop")
    assert res.accepted == 1 and not os.path.exists(f"{work}/strict")
    res = imports.import_lines(df, f"{work}/q", f"{work}/quarantine")
    assert res.accepted == 1 and spark.read.parquet(f"{work}/quarantine").count() == 1
    assert res.preview.count() == 1 and res.schema.count() == 12


def test_small_helpers(spark):
    from strewn.functions.text import field_or_default, token_explode
    from strewn.operators.geo import filtered_search

    df = spark.createDataFrame([("a;b;;",), ("",), (";;",), (None,)], "t string")
    toks = [r.x for r in df.select(token_explode("t", ";").alias("x")).collect()]
    assert toks == ["a", "b", ""]
    m = spark.createDataFrame([({"name": "x"},)], "m map<string,string>")
    r = m.select(field_or_default("m", "name").alias("a"), field_or_default("m", "mass").alias("b")).first()
    assert (r.a, r.b) == ("x", "")
    assert filtered_search(df).count() == 4 and filtered_search(df, df.t == "").count() == 1


def test_record_terms_and_buckets(spark):
    # A made-up record: its term texts and their md5 buckets.
    from strewn.functions.hashing import md5_bucket

    row = (7, "Alpha 1", "Valid", "L6", 12.345, "Found", 1880, 10.1234565, -20.25, "10.123457, -20.250000")
    df = spark.createDataFrame([row], "id bigint, name string, nametype string, recclass string, mass double, "
                                      "fall string, year int, lat double, lon double, location string")
    terms = df.select(naive_bayes.term_texts().alias("t")).first().t
    assert terms == ["Alpha 1", "Valid", "12.35", "Found", "1880", "7", "10.123457", "-20.250000", "10.123457, -20.250000"]
    assert spark.range(1).select(md5_bucket(L.F.lit("L6")).alias("b")).first().b == 360
    nulls = df.select(L.F.lit(None).cast("string").alias("name"), "nametype", L.F.lit(float("nan")).alias("mass"), "fall",
                      "year", "id", "lat", "lon", "location")
    assert len(nulls.select(naive_bayes.term_texts().alias("t")).first().t) == 7


def test_field_maps_read_back(spark, sf001):
    lnd = tables.landings(spark, sf001)
    maps = store_jobs.store_export_maps(spark, sf001)
    back = maps.select(
        "id",
        *[L.F.col("fields")[c].alias(c) for c in ("name", "nametype", "recclass", "fall", "location")],
        *[L.F.col("fields")[c].cast("double").alias(c) for c in ("mass", "lat", "lon")],
        L.F.col("fields")["year"].cast("int").alias("year"),
    )
    cols = ["id", "name", "nametype", "recclass", "fall", "location", "mass", "lat", "lon", "year"]
    assert back.select(*cols).exceptAll(lnd.select(*cols)).count() == 0
    assert maps.where(L.F.exists(L.F.map_values("fields"), lambda v: v.isNull())).count() == 0


def test_landing_clusters_summary(spark, sf001):
    summary = clustering.landing_clusters(spark, sf001).orderBy("cluster").collect()
    pts = reports.point_frequencies(spark, sf001).toPandas()
    c = np.array([[r.center_lat, r.center_lon] for r in summary])
    d = ((pts[["lat", "lon"]].values[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert [r.cluster for r in summary] == [0, 1, 2]
    assert sum(r.n for r in summary) == pts.n.sum()
    assert abs(summary[0].cost - float((d.min(1) * pts.n.values).sum())) < 1e-6 * max(1.0, summary[0].cost)


def test_cluster_settings_scale_with_input():
    from strewn.session import cluster_settings

    small = cluster_settings(10 * 1024**2, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_location_point_accepts_text_and_points(spark, sf001):
    from strewn.functions.points import location_point

    lnd = tables.landings(spark, sf001)
    conformed = store.conform_records(lnd)
    a = lnd.select("id", location_point(lnd).alias("p"))
    b = conformed.select("id", location_point(conformed).alias("p"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_rows(spark):
    # Made-up keys 0..999, split 70/30 by key and without one.
    df = spark.range(1000).withColumnRenamed("id", "k")
    train, test = naive_bayes.split_rows(df, "k")
    a, b = {r.k for r in train.collect()}, {r.k for r in test.collect()}
    assert not (a & b) and len(a | b) == 1000 and 600 < len(a) < 800
    assert naive_bayes.split_rows(df, "k", 0.7)[0].count() == train.count()
    t2, s2 = naive_bayes.split_rows(df)
    assert t2.count() + s2.count() == 1000


def test_store_formats_round_trip(spark, sf001):
    lnd = tables.landings(spark, sf001)
    path = tempfile.mkdtemp(prefix="strewn-orc-") + "/store"
    store.write_records(lnd, path, fmt="orc")
    back = store.read_records(spark, path, fmt="orc")
    assert back.exceptAll(lnd).count() == 0 and back.count() == lnd.count()


def test_reports_land_in_their_nearest_cluster(spark, sf001):
    out = clustering.report_cluster_assign(spark, sf001).toPandas()
    reports_pdf = pd.read_parquet(f"{sf001}/landing_reports.parquet", columns=["report_id", "location"])
    assert len(out) == len(reports_pdf)
    centres = out.dropna(subset=["cluster"]).drop_duplicates("cluster").sort_values("cluster")
    c = centres[["center_lat", "center_lon"]].to_numpy()
    located = out.merge(reports_pdf.drop_duplicates("report_id"), on="report_id")
    parsed = spark.createDataFrame(located[["report_id", "location"]]).select(
        "report_id", parse_location("location").alias("p")
    ).toPandas()
    pts = {r.report_id: r.p for r in parsed.itertuples()}
    for r in located.itertuples():
        p = pts[r.report_id]
        if p is None:
            assert pd.isna(r.cluster)
        else:
            d = ((c - np.array([p["lat"], p["lon"]])) ** 2).sum(1)
            assert int(r.cluster) == int(centres.cluster.iloc[int(np.argmin(d))])


def test_k_sweep_shapes(spark, sf001):
    rows = clustering.kmeans_k_sweep(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 9))
    for r in rows:
        assert len(r.center_lats) == r.k == len(r.center_lons) and r.cost >= 0
        assert list(r.center_lons) == sorted(r.center_lons)
