"""Tests for the replica audit on small, deliberately corrupted synthetic WARC files."""

import gzip
import random
from pathlib import Path

import pytest

from fareword.llm import warc_audit
from fareword.llm.common.workspace import workspace
from fareword.llm.kernels.warc import WarcFile
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, settings


def make_warc_record(record_id: int, payload: bytes | None = None) -> bytes:
    payload = random.Random(record_id).randbytes(3000) if payload is None else payload
    header = f"WARC/1.1\r\nWARC-Record-ID: r{record_id}\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def zipped(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)


def corrupt_byte(data: bytes, index: int = -100) -> bytes:
    corrupted = bytearray(data)
    corrupted[index] ^= 1
    return bytes(corrupted)


def write(root: Path, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, files in replicas.items():
        (root / replica).mkdir()
        for name, records in files.items():
            (root / replica / name).parent.mkdir(exist_ok=True)
            (root / replica / name).write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


# An empty record, a duplicate record, a record with a nested archive, and a very large record.
EDGE_CASE_RECORDS = [
    make_warc_record(0, b""),
    make_warc_record(1),
    make_warc_record(1),
    make_warc_record(2, make_warc_record(90) * 9),
]
EDGE_CASE_RECORDS += [make_warc_record(3, bytes(5 << 20))]


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_extents_cover_entire_file_for_any_corrupted_byte(pack):
    records = [pack(make_warc_record(n, b"payload")) for n in range(3)]
    for index in range(len(records[1])):
        data = records[0] + corrupt_byte(records[1], index) + records[2]
        file = WarcFile(
            lambda size, offset: data[offset : offset + size], len(data), pack is zipped
        )
        assert [extent.length for extent in file.extents(0, len(data))] == list(
            map(len, records)
        )


@pytest.mark.parametrize("split_bytes", [warc_audit.SPLIT_BYTES, 20_000])
def test_locates_each_corruption_type_by_majority_vote(spark, tmp_path, split_bytes):
    uncompressed = [make_warc_record(n) for n in range(10, 15)]
    compressed = [zipped(make_warc_record(n)) for n in range(20, 40)]
    intact_files = {
        "a.warc": uncompressed,
        "sub +é/b.warc.gz": compressed,
        "c.warc": EDGE_CASE_RECORDS,
        "d.warc": uncompressed[:1],
    }
    first_replica = intact_files | {
        "a.warc": [*uncompressed[:2], *uncompressed[3:]],
        "c.warc": [
            *EDGE_CASE_RECORDS[:3],
            corrupt_byte(EDGE_CASE_RECORDS[3]),
            EDGE_CASE_RECORDS[4],
        ],
        "empty.warc": [],
    }
    second_replica = intact_files | {
        "sub +é/b.warc.gz": [
            *compressed[:7],
            corrupt_byte(compressed[7]),
            *compressed[8:19],
            compressed[19][:50],
        ],
        "d.warc": [],
        "e.warc": [make_warc_record(50)],
    }
    replicas = write(
        tmp_path, first=first_replica, second=second_replica, third=intact_files
    )
    findings = warc_audit.audit_replicas(spark, replicas, split_bytes).collect()
    assert_same_rows(
        [(row.replica, row.file, row.problem, row.record_id) for row in findings],
        [
            ("first", "a.warc", "missing", "r12"),
            ("first", "a.warc", "moved", "r13"),
            ("first", "a.warc", "moved", "r14"),
            ("first", "c.warc", "altered", "r2"),
            ("second", "sub +é/b.warc.gz", "altered", "r27"),
            ("second", "sub +é/b.warc.gz", "altered", "r39"),
            ("second", "d.warc", "missing", "r10"),
            ("second", "e.warc", "unexpected", "r50"),
        ],
    )
    for row in findings:
        if row.problem != "unexpected":
            source = (tmp_path / row.repair_from / row.file).read_bytes()
            assert (
                source[row.offset : row.offset + row.length] in intact_files[row.file]
            )


def test_reports_large_missing_file_with_broadcast_disabled(spark, tmp_path):
    large = [make_warc_record(n, b"payload") for n in range(600)]
    small = [make_warc_record(700), make_warc_record(701)]
    files = {"large.warc": large, "small.warc": small}
    replicas = write(tmp_path, whole=files, harmed={"small.warc": small[1:]})
    with settings(spark, LARGE_SCALE_SETTINGS):
        findings = warc_audit.audit_replicas(spark, replicas).select(
            "replica", "problem", "record_id"
        )
    missing = [("harmed", "missing", f"r{n}") for n in (*range(600), 700)]
    assert_same_rows(findings, [*missing, ("harmed", "moved", "r701")])


def test_merkle_traversal_visits_only_corrupted_range(spark, tmp_path):
    records = [make_warc_record(n) for n in range(2000)]
    corrupted = [*records[:1500], corrupt_byte(records[1500]), *records[1501:]]
    files = {"a.warc": records, "b.warc": records}
    replicas = write(tmp_path, one=files, other=files | {"b.warc": corrupted})
    with workspace(spark, "test") as store:
        levels = warc_audit.build_merkle_trees(
            warc_audit.read_extents(spark, replicas, store), store
        )
        visited = warc_audit.find_mismatched_extents(levels, 2, store).collect()
    assert {row.file for row in visited} == {"b.warc"} and len(visited) < 200
    assert "r1500" in {row.record_id for row in visited}


def test_root_hashes_match_for_identical_replicas_and_depend_on_record_order(
    spark, tmp_path
):
    files = {"a.warc": [make_warc_record(1), make_warc_record(2)]}
    swapped = {"a.warc": [make_warc_record(2), make_warc_record(1)]}
    roots = warc_audit.compute_root_hashes(
        spark, write(tmp_path, a=files, b=files, c=swapped, d={})
    )
    assert roots["a"] == roots["b"] != roots["c"] and roots["d"] is None


def test_empty_replicas_are_equal(spark, tmp_path):
    assert (
        warc_audit.audit_replicas(spark, write(tmp_path, one={}, other={})).count() == 0
    )
