"""Raw-file jobs on the stored downloaded files, against a plain Python reading of each file."""

import csv
import gzip
import hashlib
import io
import os

import pytest

from pricemart import jobs
from pricemart.schemas import DEPARTMENT_HEADER_CANDIDATES
from pricemart.sources import tables


def _brute(content: bytes):
    """(dep column index or None, header, records) or None for an empty file."""
    if not content:
        return None
    text = gzip.decompress(content).decode("utf-8", errors="replace")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if not rows:
        return None
    header = rows[0]
    idx = next((header.index(c) for c in DEPARTMENT_HEADER_CANDIDATES if c in header), None)
    return idx, header, rows[1:]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder missing")
    return path


def test_manifests_and_records(spark, folder):
    files = {r.file_id: r for r in tables.raw_files(spark, folder).collect()}
    manifests = {(r.file_id, r.dep): r for r in jobs.raw_to_bronze(spark, folder).collect()}
    records = {}
    for r in jobs.raw_csv_records(spark, folder).collect():
        records[(r.file_id, r.record_no)] = r
    want_manifests = {}
    want_records = 0
    for fid, f in files.items():
        parsed = _brute(bytes(f.content))
        if parsed is None or parsed[0] is None:
            continue
        idx, header, rows = parsed
        want_records += len(rows)
        for row in rows:
            if idx < len(row) and row[idx].strip():
                key = (fid, row[idx].strip())
                want_manifests[key] = want_manifests.get(key, 0) + 1
        for i, row in enumerate(rows, start=1):
            got = records[(fid, i)]
            assert got.n_fields == len(row)
            assert got.code_departement == (row[idx] if idx < len(row) else None)
    assert {k: m.kept_rows for k, m in manifests.items()} == want_manifests
    assert len(records) == want_records
    for (fid, _), m in manifests.items():
        content = bytes(files[fid].content)
        assert m.raw_size_bytes == len(content) and m.raw_sha256 == hashlib.sha256(content).hexdigest()
        assert m.total_rows_scanned == len(_brute(content)[2])


def test_stream_ingest_equals_batch(spark, folder):
    batch = sorted(map(tuple, jobs.raw_to_bronze(spark, folder).collect()))
    stream = sorted(map(tuple, jobs.streaming_file_ingest(spark, folder).collect()))
    assert stream == batch


def test_manifest_check_all_true(spark, folder):
    assert all(r.size_ok and r.hash_ok and r.rows_ok for r in jobs.bronze_manifest_check(spark, folder).collect())


def test_audit_matches_plain_reading(spark, folder):
    files = {r.file_id: bytes(r.content) for r in tables.raw_files(spark, folder).collect()}
    got = {r.file_id: r for r in jobs.raw_file_audit(spark, folder).collect()}
    assert set(got) == set(files)
    for fid, content in files.items():
        r = got[fid]
        parsed = _brute(content)
        if not content or parsed is None:
            assert r.status == "empty_file" and r.n_columns == 0
            continue
        idx, header, rows = parsed
        assert r.n_columns == len(header)
        if idx is None:
            assert r.status == "no_department_column" and r.dep_column is None
        elif not rows:
            assert r.status == "header_only" and r.n_records == 0
        else:
            assert r.status == "ok" and r.dep_column == next(c for c in DEPARTMENT_HEADER_CANDIDATES if c in header)
            assert r.n_records == len(rows)
            assert r.short_records == sum(1 for row in rows if len(row) < len(header))
