"""Tests for WARC fixity checks, using synthetic records and deliberately corrupted replicas."""

import gzip
import hashlib
import shutil
from pathlib import Path

import pytest

from tallyard.llm.fixity import (
    MerkleTrees,
    TreeShape,
    audit_replica,
    build_trees,
    find_differing_leaves,
)
from tallyard.llm.warc import scan_warc, write_warc
from tallyard.operators.frames import create_small_df
from tests.llm.texts import make_random_text

PAGES_SCHEMA = "page_id bigint, url string, html string, file string"
TREE_SHAPE = TreeShape(leaf_bytes=500, fan_out=4, height=3)


def record(record_id: int, body: str | None = None) -> bytes:
    body = body or make_random_text(record_id, 30)
    return f"WARC/1.0\r\nWARC-Record-ID: <r{record_id}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


def write_archive(folder: Path, files: dict[str, list[bytes]]) -> str:
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return str(folder)


def test_writes_each_page_as_independently_readable_record(spark, tmp_path):
    long_text = make_random_text(1, 300_000)
    rows = [
        (1, "http://a/é \r\nX: y", "<p>é\r\n\r\nWARC/1.1", ""),
        (None, None, None, None),
        (3, "http://c", long_text, ""),
    ]
    rows += [(2, "http://b", "twice", "")] * 2
    folder = tmp_path / "an archive"
    files_df = write_warc(
        create_small_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(folder),
        "2025-01-01T00:00:00Z",
        file_bytes=500,
    )
    assert sorted(row.n_records for row in files_df.collect()) == [1, 2, 2]

    spans = scan_warc(spark, str(folder)).collect()
    pages = []
    for span in spans:
        record_bytes = (folder / span.file).read_bytes()[
            span.offset : span.offset + span.length
        ]
        assert hashlib.sha256(record_bytes).hexdigest() == span.sha256
        pages.append(
            (
                span.url,
                gzip.decompress(record_bytes).decode().partition("\r\n\r\n")[2][:-4],
            )
        )
    expected = [
        ("about:blank", ""),
        ("http://a/é%20%0D%0AX:%20y", rows[0][2]),
        *[("http://b", "twice")] * 2,
    ]
    assert sorted(pages) == [*expected, ("http://c", long_text)]
    assert len({span.record_id for span in spans}) == 5
    with pytest.raises(FileExistsError):
        write_warc(
            create_small_df(spark, rows, PAGES_SCHEMA),
            str(folder),
            "2025-01-01T00:00:00Z",
        )


def test_audit_locates_each_corruption_type(spark, tmp_path):
    plain = [record(n) for n in range(4)]
    gzipped = [gzip.compress(record(n)) for n in range(10, 14)]
    corrupted = gzipped[1][:40] + bytes([gzipped[1][40] ^ 4]) + gzipped[1][41:]
    original = {
        "same.warc": plain,
        "edited.warc": plain,
        "cut.warc": plain,
        "sub/rot.warc.gz": gzipped,
    }
    original |= {
        "shifted.warc": plain[:3],
        "gone.warc": plain[:1],
        "twice.warc": plain[:1] * 2,
    }
    replica = {
        "same.warc": plain,
        "edited.warc": [
            plain[0],
            record(1, make_random_text(1, 30).upper()),
            *plain[2:],
        ],
    }
    replica |= {
        "cut.warc": [*plain[:3], plain[3][:-9]],
        "sub/rot.warc.gz": [gzipped[0], corrupted, *gzipped[2:]],
    }
    replica |= {
        "shifted.warc": [plain[0], plain[2]],
        "new.warc": [record(7)],
        "twice.warc": plain[:1],
    }

    folders = write_archive(tmp_path / "original", original), write_archive(
        tmp_path / "replica", replica
    )
    trees = [build_trees(spark, folder, shape=TREE_SHAPE) for folder in folders]
    findings = (
        audit_replica(*trees)
        .select("file", "finding", "record_id", "offset", "replica_offset")
        .collect()
    )
    offsets = [sum(map(len, plain[:n])) for n in range(4)]
    assert sorted(map(tuple, findings)) == [
        ("cut.warc", "missing", "<r3>", offsets[3], None),
        ("cut.warc", "unreadable", None, None, offsets[3]),
        ("edited.warc", "altered", "<r1>", offsets[1], offsets[1]),
        ("gone.warc", "missing", "<r0>", 0, None),
        ("new.warc", "unexpected", "<r7>", None, 0),
        ("shifted.warc", "missing", "<r1>", offsets[1], None),
        ("shifted.warc", "moved", "<r2>", offsets[2], offsets[1]),
        ("sub/rot.warc.gz", "missing", "<r11>", len(gzipped[0]), None),
        ("sub/rot.warc.gz", "unreadable", None, None, len(gzipped[0])),
        ("twice.warc", "missing", "<r0>", offsets[1], None),
    ]


def test_exact_copy_matches_and_single_byte_change_affects_one_leaf(spark, tmp_path):
    records = [record(n) for n in range(300)]
    build_trees(
        spark,
        write_archive(tmp_path / "a", {"x.warc": records}),
        str(tmp_path / "trees"),
        TREE_SHAPE,
    )
    stored_trees = MerkleTrees.open(spark, str(tmp_path / "trees"))
    copy_trees = build_trees(
        spark, str(shutil.copytree(tmp_path / "a", tmp_path / "b")), shape=TREE_SHAPE
    )
    assert (
        copy_trees.roots().collect() == stored_trees.roots().collect()
        and audit_replica(stored_trees, copy_trees).collect() == []
    )

    records[200] = records[200].replace(b" w", b" v", 1)
    modified_trees = build_trees(
        spark, write_archive(tmp_path / "c", {"x.warc": records}), shape=TREE_SHAPE
    )
    leaves_df, _ = find_differing_leaves(stored_trees, modified_trees)
    assert leaves_df.collect() == [
        ("x.warc", sum(map(len, records[:200])) // TREE_SHAPE.leaf_bytes)
    ]


def test_empty_archive_has_no_findings(spark, tmp_path):
    assert (
        write_warc(
            create_small_df(spark, [], PAGES_SCHEMA),
            str(tmp_path / "a"),
            "2025-01-01T00:00:00Z",
        ).collect()
        == []
    )
    trees = build_trees(spark, str(tmp_path / "a"))
    assert audit_replica(trees, trees).collect() == []
