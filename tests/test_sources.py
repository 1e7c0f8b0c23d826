"""File sources and the streaming ingest, on small folders written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import random
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import types as T

from quarry.operators import ingest as ing
from quarry.operators import tidy
from quarry.operators.versions import latest_version
from quarry.sources import delimited, files
from quarry.streaming.requests import run_ingest_stream


def _folder() -> str:
    return tempfile.mkdtemp(prefix="quarry-src-")


def test_csv_round_trip_keeps_quotes_commas_line_breaks_and_nulls(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("at", T.TimestampNTZType())])
    # Made-up rows with the awkward cases a CSV writer must quote.
    rows = [(1, 'say "hi", then\nleave', dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, None, None), (3, "", dt.datetime(2024, 2, 29)), (3, "", dt.datetime(2024, 2, 29))]
    df = spark.createDataFrame(rows, schema)
    out = f"{_folder()}/csv"
    delimited.write_csv(df.repartition(2), out)
    back = delimited.read_csv(spark, out, schema)
    assert tidy.tables_equivalent(back, df).first()["equivalent"]


@pytest.mark.parametrize("part_bytes", [7, 64, 1_000, 1 << 27])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_csv_file_is_read_by_many_tasks(spark, part_bytes, line_end):
    rng = random.Random(part_bytes)
    # Made-up fields with the awkward cases: quotes, separators and line breaks, some longer than a part of the file.
    rows = [(i, rng.choice([None, "", "plain", 'a "b"', "x,y", "two\nlines", '"', '\n"\n', "long\n" * 40, " é "]),
             rng.choice([None, "end", 'q"'])) for i in range(60)]
    folder = _folder()
    with open(os.path.join(folder, "all.csv"), "w", newline="", encoding="utf-8") as fh:
        fh.write(f"id,a,b{line_end}")
        for i, *values in rows:
            fields = ["" if v is None else '""' if v == "" else '"' + v.replace('"', '""') + '"'
                      if set(v) & set('",\n') else v for v in values]
            fh.write(",".join([str(i), *fields]) + line_end + (line_end if i % 20 == 3 else ""))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        got = delimited.read_csv(spark, folder, schema)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == rows
        assert part_bytes > 1_000 or got.rdd.getNumPartitions() > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_whitespace_table_splits_on_runs_of_space(spark):
    folder = _folder()
    with open(os.path.join(folder, "points.txt"), "w") as fh:
        fh.write("  1.5\t2.0   1\n\n3  \t -4e-1 0\nNA 7 1\n")
    got = delimited.read_whitespace_table(spark, folder, [("a", "double"), ("b", "double"), ("label", "int")])
    want = [(1.5, 2.0, 1), (3.0, -0.4, 0), (None, 7.0, 1)]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_text_files_are_read_whole(spark):
    folder = _folder()
    texts = {"a.txt": "first line\nsecond line\n", "b.txt": "Ünïcode — text", "c.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {r["file_name"]: r["text"] for r in files.read_text_files(spark, folder).collect()}
    assert got == texts


def test_empty_and_compressed_files_are_read_by_pattern(spark):
    folder = _folder()
    for name, data in {"a+b c.txt": b"one\r\n", "no.txt": b"", "no.md": b"", ".no.txt": b"", "z.txt.gz": gzip.compress(b"two"),
                       "é.md": b"three"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    os.mkdir(os.path.join(folder, "sub.txt"))
    for pattern, want in {"*": {"a+b c.txt": "one\r\n", "no.txt": "", "no.md": "", "z.txt.gz": "two", "é.md": "three"},
                          "*.{txt,gz}": {"a+b c.txt": "one\r\n", "no.txt": "", "z.txt.gz": "two"},
                          "?.md": {"é.md": "three"}}.items():
        assert dict(map(tuple, files.read_text_files(spark, folder, pattern).collect())) == want


def test_listing_a_folder_takes_no_call_for_each_file(spark, monkeypatch):
    folder, calls = _folder(), []
    for i in range(300):
        with open(os.path.join(folder, f"{i}.txt"), "w") as fh:
            fh.write("x" * (i % 2))
    client = type(spark.sparkContext._gateway._gateway_client)
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *a, **k: calls.append(1) or send(self, *a, **k))
    assert sum(size == 0 for _, size in files._listing(spark, folder)) == 150
    assert len(calls) < 100


def test_rows_become_files_all_at_once(spark):
    rows = [("a.txt", "one\ntwo"), ("b c.txt", "é"), ("empty.txt", "")]
    table = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in rows], "file_name string, content binary")
    folder = f"{_folder()}/out"
    files.write_files(table, folder)
    assert sorted(os.listdir(folder)) == [n for n, _ in rows]
    assert sorted(map(tuple, files.read_text_files(spark, folder).collect())) == rows
    with pytest.raises(FileExistsError):
        files.write_files(table, folder)
    for name in ("a.txt", "up/down"):
        with pytest.raises(ValueError, match=name):
            files.write_files(table.union(spark.createDataFrame([(name, bytearray())], table.schema)), folder + "2")
    assert not os.path.exists(folder + "2")


def _bmp(pixels: np.ndarray) -> bytes:
    """An uncompressed 24-bit BMP: bottom row first, blue-green-red, rows padded to 4 bytes."""
    h, w, _ = pixels.shape
    stride = (w * 3 + 3) // 4 * 4
    body = b"".join(pixels[r, :, ::-1].astype(np.uint8).tobytes() + b"\0" * (stride - w * 3)
                    for r in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body


def test_images_become_pixel_rows_top_row_first(spark):
    folder = _folder()
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(3, 5, 3))
    with open(os.path.join(folder, "7.bmp"), "wb") as fh:
        fh.write(_bmp(img))
    got = {(r["row"], r["col"]): (r["r"], r["g"], r["b"]) for r in files.read_image_pixels(spark, folder).collect()}
    assert len(got) == 15
    assert all(got[(i, j)] == tuple(int(v) for v in img[i, j]) for i in range(3) for j in range(5))


def test_checksum_audit_reports_every_status(spark):
    folder = _folder()
    payloads = {"ok.html": b"<p>same</p>", "bad.html": b"<p>changed</p>", "new.html": b"<p>unlisted</p>",
                "empty.html": b""}
    for name, data in payloads.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    digest = {n: hashlib.md5(d).hexdigest() for n, d in payloads.items()}
    manifest = spark.createDataFrame([("ok.html", digest["ok.html"].upper()), ("empty.html", digest["empty.html"]),
                                      ("bad.html", "0" * 32),
                                      ("gone.html", "1" * 32)], "file_name string, md5 string")
    got = {r["file_name"]: (r["status"], r["actual"]) for r in files.audit_checksums(spark, folder, manifest).collect()}
    assert got == {"ok.html": ("ok", digest["ok.html"]), "bad.html": ("mismatch", digest["bad.html"]),
                   "new.html": ("unlisted", digest["new.html"]), "gone.html": ("missing", None),
                   "empty.html": ("ok", digest["empty.html"])}


def test_csv_export_fails_when_the_copy_differs(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    assert delimited.verified_csv_export(rows, f"{_folder()}/good").count() == 2
    write = delimited.write_csv
    monkeypatch.setattr(delimited, "write_csv", lambda df, out: write(df.where("id = 1"), out))
    with pytest.raises(ValueError, match="differs"):
        delimited.verified_csv_export(rows, f"{_folder()}/damaged")


def test_stream_takes_late_rows_and_corrected_copies(spark):
    base, t0 = _folder(), dt.datetime(2024, 3, 1)
    # Made-up log rows: request 1 arrives again corrected, request 2 two months late.
    files_in_order = [[(1, "2024-03-01 08:00:00.000", "A", "Noise", None, "X", t0)],
                      [(1, "2024-03-02 08:00:00.000", "A", "Heat", None, "X", t0 + dt.timedelta(days=1)),
                       (2, "2023-12-20 09:30:00.500", "C", "Noise", None, "Y", t0 - dt.timedelta(days=60))]]
    for rows in files_in_order:
        spark.createDataFrame(rows, ing.RAW_COMPLAINT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        final = run_ingest_stream(spark, f"{base}/in", ing.RAW_COMPLAINT_SCHEMA, f"{base}/out")
    assert {r["complaint_id"]: r["complaint_type"] for r in final.collect()} == {1: "Heat", 2: "Noise"}


def test_merges_take_only_new_arrivals_and_keep_whole_versions(spark):
    base, t0 = _folder(), dt.datetime(2024, 3, 1)
    # Made-up log rows, one new request in each run and none in the third.
    for run, rows in enumerate([[(1, "2024-03-01 08:00:00.000", "A", "Noise", None, "X", t0)],
                                [(2, "2024-03-02 08:00:00.000", "A", "Heat", None, "X", t0)], []]):
        if rows:
            spark.createDataFrame(rows, ing.RAW_COMPLAINT_SCHEMA).write.mode("append").parquet(f"{base}/in")
        found = run_ingest_stream(spark, f"{base}/in", ing.RAW_COMPLAINT_SCHEMA, f"{base}/out")
        assert {r["complaint_id"] for r in found.collect()} == set(range(1, min(run, 1) + 2))
    assert len(os.listdir(f"{base}/out/clean")) == 2
    unfinished = f"{base}/out/clean/{10 ** 19}-stopped"
    os.makedirs(unfinished)
    assert latest_version(spark, f"{base}/out/clean")[0] != unfinished


def test_stream_drops_copies_across_batches_and_resumes(spark):
    base = _folder()
    landing, out = f"{base}/landing", f"{base}/out"
    t0 = dt.datetime(2024, 1, 1)
    # Made-up log rows; request 2 is re-sent in the second file, request 4 has a bad date.
    first = [(1, "2024-01-01 08:00:00.000", "A", "Noise", None, "X", t0),
             (2, "2024-01-01 00:00:00.000", "B", "Heat", "d", None, t0 + dt.timedelta(hours=1)),
             (4, "not a date", "B", "Heat", None, None, t0 + dt.timedelta(hours=2))]
    second = [(2, "2024-01-01 00:00:00.000", "B", "Heat", "d", None, t0 + dt.timedelta(hours=1)),
              (3, "2023-12-20 09:30:00.500", "C", "Noise", None, "Y", t0 + dt.timedelta(days=3))]
    spark.createDataFrame(first, ing.RAW_COMPLAINT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    once = run_ingest_stream(spark, landing, ing.RAW_COMPLAINT_SCHEMA, out, max_files_per_trigger=1)
    assert sorted(r["complaint_id"] for r in once.collect()) == [1, 2]
    spark.createDataFrame(second, ing.RAW_COMPLAINT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    final = run_ingest_stream(spark, landing, ing.RAW_COMPLAINT_SCHEMA, out, max_files_per_trigger=1)
    batch = ing.clean_requests(spark.createDataFrame(first + second, ing.RAW_COMPLAINT_SCHEMA))
    assert tidy.tables_equivalent(final, batch).first()["equivalent"]
    again = run_ingest_stream(spark, landing, ing.RAW_COMPLAINT_SCHEMA, out, max_files_per_trigger=1)
    assert again.count() == 3
    rejected = spark.read.parquet(f"{out}/quarantine").select("complaint_id", "reason").collect()
    assert [tuple(r) for r in rejected] == [(4, "bad_date")]
