"""Tests for WARC archive integrity checks. All data corruption here is simulated."""

import gzip
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from churnmill.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    compare_merkle_trees,
    find_differing_nodes,
)
from churnmill.llm.tables import SCHEMAS
from churnmill.llm.warc import read_extents, write_archives
from tests.helpers import make_df, collect_records, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

FETCHED_AT = datetime(2025, 12, 31, tzinfo=UTC)


def make_warc_record(record_id, body):
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Target-URI: <http://{record_id}/>\r\nContent-Length: {len(body)}"
    return f"{header}\r\n\r\n{body}\r\n\r\n".encode()


def write_replicas(base_dir, **content_by_replica):
    for replica, content in content_by_replica.items():
        (base_dir / replica / "2025").mkdir(parents=True)
        if content is not None:
            (base_dir / replica / "2025" / "crawl 1.warc").write_bytes(content)
    return {replica: str(base_dir / replica) for replica in content_by_replica}


def test_index_offsets_match_written_records(spark, tmp_path):
    rows = [
        *(
            (i, f"http://a.example/{i}\r\nX: y", text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(None, None, "a")] * 2,
    ]
    pages_df = with_clashing_columns(
        make_df(spark, SCHEMAS["pages"], rows), "offset", "archive"
    ).coalesce(2)
    index = collect_records(
        write_archives(pages_df, str(tmp_path), FETCHED_AT, archive_bytes=600)
    )
    assert len({entry["record_id"] for entry in index}) == len(rows)
    assert {entry["archive"] for entry in index} == {
        path.name for path in tmp_path.iterdir()
    }
    for entry in index:
        content = (tmp_path / entry["archive"]).read_bytes()
        header, _, body = gzip.decompress(
            content[entry["offset"] :][: entry["length"]]
        ).partition(b"\r\n\r\n")
        expected_text = (
            "a" if entry["page_id"] is None else EDGE_CASE_TEXTS[entry["page_id"]] or ""
        )
        assert body == expected_text.encode() + b"\r\n\r\n" and b"\nX: y" not in header
        extents = read_extents(pa.BufferReader(content), compressed=True)
        assert (entry["offset"], entry["record_id"]) in [
            (extent.offset, extent.record_id) for extent in extents
        ]
    assert (
        write_archives(pages_df.limit(0), str(tmp_path / "none"), FETCHED_AT).count()
        == 0
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_corrupting_any_record_byte_leaves_adjacent_records_readable(compressed):
    records = [
        make_warc_record(record_id, "WARC/1.0 within a body") for record_id in "abc"
    ]
    records = [gzip.compress(record) for record in records] if compressed else records
    intact = list(read_extents(pa.BufferReader(b"".join(records)), compressed))
    assert [(extent.record_id, extent.url) for extent in intact] == [
        (record_id, f"http://{record_id}/") for record_id in "abc"
    ]
    for offset in range(len(records[0]), len(records[0]) + len(records[1])):
        content = bytearray(b"".join(records))
        content[offset] ^= 0x55
        first, corrupted, last = read_extents(pa.BufferReader(content), compressed)
        assert (first, corrupted[:2], last) == (
            intact[0],
            intact[1][:2],
            intact[2],
        ) and corrupted.digest != intact[1].digest


@pytest.mark.parametrize("compressed", [False, True])
def test_split_reads_of_corrupted_file_match_full_read(compressed):
    records = [make_warc_record(i, generate_text(i, 5 * i)) for i in range(6)]
    a, b, c, d, e, f = (
        [gzip.compress(record) for record in records] if compressed else records
    )
    content = b"junk" + a + b + c[:-9] + d[3:] + e + f[:50]
    all_extents = list(read_extents(pa.BufferReader(content), compressed))
    assert [extent.record_id for extent in all_extents] == [
        None,
        "0",
        "1",
        None,
        "4",
        None,
    ]
    for split_size in (1, 7, 100, len(a) + 4, 400):
        starts = range(0, len(content) + 1, split_size)
        assert [
            extent
            for start in starts
            for extent in read_extents(
                pa.BufferReader(content), compressed, start, start + split_size
            )
        ] == all_extents


def test_merkle_comparison_traverses_only_the_corrupted_branch(
    spark, tmp_path, either_plan
):
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(i, f"http://a.example/{i}", generate_text(i, 300)) for i in range(800)],
    )
    index = collect_records(
        write_archives(pages_df.repartition(2), str(tmp_path / "a"), FETCHED_AT)
    )
    replica_dirs = {
        "b": str(shutil.copytree(tmp_path / "a", tmp_path / "b")),
        "a": str(tmp_path / "a"),
    }
    corrupted_entry = index[300]
    content = bytearray((tmp_path / "b" / corrupted_entry["archive"]).read_bytes())
    content[corrupted_entry["offset"] + 100] ^= 1
    (tmp_path / "b" / corrupted_entry["archive"]).write_bytes(content)

    nodes_df = build_merkle_trees(spark, replica_dirs, split_bytes=50_000)
    assert nodes_df.filter("level = 1").count() > 16
    assert [
        diff_df.count() for diff_df in find_differing_nodes(nodes_df, 2).values()
    ] == [2, 2, 2, 2]
    location = corrupted_entry["offset"], corrupted_entry["length"]
    assert collect_tuples(compare_merkle_trees(nodes_df, list(replica_dirs))) == [
        (
            "b",
            corrupted_entry["archive"],
            "missing",
            *location,
            corrupted_entry["record_id"],
            corrupted_entry["url"],
            "a",
        ),
        ("b", corrupted_entry["archive"], "unreadable", *location, None, None, None),
    ]


def test_majority_vote_identifies_faulty_replicas(spark, tmp_path):
    x, y, z = (make_warc_record(record_id, "body") for record_id in "xyz")
    intact = x + y + z
    tampered = x + make_warc_record("y", "forged") + z
    replica_dirs = write_replicas(
        tmp_path, a=tampered, b=intact, c=intact[:-9], d=intact + b"junk", e=None
    )
    assert collect_tuples(
        audit_replicas(spark, replica_dirs),
        "replica",
        "problem",
        "record_id",
        "sound_in",
        "archive",
    ) == [
        (*fault, "2025/crawl 1.warc")
        for fault in [
            ("a", "altered", "y", "b"),
            ("a", "moved", "z", "b"),
            ("c", "missing", "z", "b"),
            ("c", "unreadable", None, None),
            ("d", "unreadable", None, None),
            ("e", "missing", "x", "a"),
            ("e", "missing", "y", "b"),
            ("e", "missing", "z", "b"),
        ]
    ]


@pytest.mark.parametrize("content", [None, make_warc_record("x", "") * 2])
def test_identical_replicas_have_no_faults(spark, tmp_path, content):
    assert (
        audit_replicas(spark, write_replicas(tmp_path, a=content, b=content)).count()
        == 0
    )
