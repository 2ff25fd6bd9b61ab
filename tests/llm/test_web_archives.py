"""Pages written to WARC files and read back, on pages made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from busflow.llm.web_archives import archived_pages, read_archives, write_archives
from busflow.session import run_dir
from tests.conftest import sf_dir

PAGES = "page_id long, url string, html string, range string"


def _pages():
    rnd = random.Random(1)
    rows = [(i, f"https://example.org/{i}", "<p>" + "".join(rnd.choices("abc é🙂\r\n", k=rnd.randint(0, 900))), "x") for i in range(300)]
    rows += [(i, f"https://example.org/copy?{i} ü", rows[i % 7][2], "x") for i in range(300, 500)]  # large groups of copies
    rows += [(-5, None, None, None), (600, "", "", "x"), (None, "a b\r\nWARC-Type: x", rows[3][2], "x"), (601, "x", "big" * 500_000, "x")]
    return rows + [rows[10]] * 3 + [(20, "other address", "same id", "x")]


def _want(rows, least=0):
    """Id, size, digest, kind and the page referred to, for each row."""
    digests = [hashlib.sha1((html or "").encode()) for *_, html, _ in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    first, out = {}, []
    for i in order:
        size, key = len((rows[i][2] or "").encode()), digests[i].digest()
        seen = key in first and size >= least
        out.append((rows[i][0], size, base64.b32encode(key).decode(), "revisit" if seen else "response", first[key] if seen else None))
        first.setdefault(key, rows[i][0])
    return Counter(out)


def _got(df):
    return Counter(tuple(r) for r in df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())


@pytest.mark.parametrize("least", [0, 200])
def test_archives_hold_every_page(spark, least):
    rows = _pages()
    folder = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, PAGES), folder, file_bytes=20_000, range_bytes=50_000, least_bytes=least)
    back = read_archives(spark, folder)
    assert _got(back) == _want(rows, least)
    texts = {(p, (h or "").encode()) for p, _, h, _ in rows}
    records = back.collect()
    assert all((r.page_id, bytes(r.payload)) in texts for r in records if r.record_type == "response")
    assert len({r.record_id for r in records}) == len(rows)
    files = sorted(Path(folder).glob("*.warc.gz"))
    assert len(files) > 5 and not list(Path(folder, "temporary").glob("*.warc.gz*"))


def test_same_pages_give_the_same_files(spark):
    df = spark.createDataFrame(_pages(), PAGES)
    files = []
    for rows in (df, df.repartition(7)):
        folder = run_dir(spark, "test-archives")
        write_archives(rows, folder, file_bytes=20_000, range_bytes=50_000)
        files.append({p.name: p.read_bytes() for p in Path(folder).glob("*.warc.gz")})
    assert files[0] == files[1]


def test_files_outside_the_manifest_and_damage(spark):
    folder = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(_pages()[:20], PAGES), folder)
    Path(folder, "pages-99999-00000.warc.gz").write_bytes(b"left by a lost task")
    assert read_archives(spark, folder).count() == 20
    empty = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], PAGES), empty)
    assert read_archives(spark, empty).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_pages_table_comes_back(spark, data):
    rows = spark.read.parquet(f"{sf_dir(data)}/pages.parquet").select("page_id", "url", "html", "url").collect()
    assert _got(archived_pages(spark, sf_dir(data))) == _want(rows)
