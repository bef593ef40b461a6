"""Readers and writers: reports, line offsets and sequence-file archives."""

from __future__ import annotations

import glob
import os

import pytest

from weblex.sources.reports import read_counts, write_bucketed_counts, write_counts
from weblex.sources.sequence_files import (
    read_sequence_file,
    sequence_file_to_text,
    text_to_sequence_file,
)
from weblex.sources.text_files import read_lines, read_lines_with_offsets


def report_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_report_is_byte_sorted_and_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("Z", 2), ("10.0.0.10", 3), ("10.0.0.2", 4), ("é", 5)],
                               "word string, cnt bigint")
    out = os.path.join(scratch, "r")
    write_counts(df.repartition(3), out, "word")
    assert report_lines(out) == ["10.0.0.10\t3", "10.0.0.2\t4", "Z\t2", "a\t1", "é\t5"]
    with pytest.raises(Exception):
        write_counts(df, out, "word")
    back = {r.word: r.cnt for r in read_counts(spark, out, "word").collect()}
    assert back == {"a": 1, "Z": 2, "10.0.0.10": 3, "10.0.0.2": 4, "é": 5}


def test_bucketed_report_one_sorted_folder_per_bucket(spark, scratch):
    rows = [(m, ip, n) for m in (1, 7, 12) for n, ip in enumerate(["b", "a", "c\td"])]
    df = spark.createDataFrame(rows, "month int, ip string, cnt bigint")
    out = os.path.join(scratch, "b")
    write_bucketed_counts(df, out, "month")
    assert sorted(d for d in os.listdir(out) if d.startswith("month=")) == \
        ["month=1", "month=12", "month=7"]
    assert report_lines(os.path.join(out, "month=7")) == ["a\t1", "b\t0", "c\td\t2"]
    back = {(r.month, r.ip): r.cnt for r in read_counts(spark, out, "ip").collect()}
    assert back[(12, "c\td")] == 2


def write_bytes(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_line_offsets_with_mixed_line_ends(spark, scratch):
    src = os.path.join(scratch, "txt")
    write_bytes(src, "a.txt", "alpha\r\ncafé\n\na\tb\rlast".encode("utf-8"))
    write_bytes(src, "b.txt", b"x\ny\n")
    got = sorted((r.offset, r.line) for r in read_lines_with_offsets(spark, src).collect())
    assert got == sorted([(0, "alpha"), (7, "café"), (13, ""), (14, "a\tb"), (18, "last"),
                          (0, "x"), (2, "y")])
    assert read_lines(spark, src).count() == 7


@pytest.mark.parametrize("codec,flags", [(None, b"\x00\x00"), ("snappy", b"\x01\x01")])
def test_sequence_file_header_and_round_trip(spark, scratch, codec, flags):
    src = os.path.join(scratch, "txt")
    write_bytes(src, "a.txt", "alpha\r\ncafé\n\na\tb\rlast".encode("utf-8"))
    dst = os.path.join(scratch, "seq")
    text_to_sequence_file(spark, src, dst, codec=codec)
    part = sorted(glob.glob(os.path.join(dst, "part-*")))[0]
    with open(part, "rb") as fh:
        head = fh.read(200)
    assert head.startswith(b"SEQ\x06")
    assert b"org.apache.hadoop.io.LongWritable" in head and b"org.apache.hadoop.io.Text" in head
    after = head.index(b"org.apache.hadoop.io.Text") + len(b"org.apache.hadoop.io.Text")
    assert head[after:after + 2] == flags
    if codec:
        assert b"SnappyCodec" in head
    got = sorted((r.offset, r.line) for r in read_sequence_file(spark, dst).collect())
    assert got == [(0, "alpha"), (7, "café"), (13, ""), (14, "a\tb"), (18, "last")]
    with pytest.raises(Exception):
        text_to_sequence_file(spark, src, dst, codec=codec)


def test_sequence_export_is_unquoted_and_untrimmed(spark, scratch):
    src = os.path.join(scratch, "txt")
    write_bytes(src, "a.txt", ' a "q"\tb \n\n'.encode("utf-8"))
    seq = os.path.join(scratch, "seq")
    text_to_sequence_file(spark, src, seq)
    out = os.path.join(scratch, "out")
    sequence_file_to_text(spark, seq, out)
    assert sorted(report_lines(out)) == sorted(['0\t a "q"\tb ', "10\t"])


def test_archive_is_read_back_by_way_of_compressed_copies(spark, scratch):
    """What is written only to be read again takes less room than the text itself."""
    src, dst = os.path.join(scratch, "t.txt"), os.path.join(scratch, "seq")
    lines = [f"line {n} é" for n in range(20_000)]
    with open(src, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    text_to_sequence_file(spark, src, dst)
    back = read_sequence_file(spark, dst)
    assert [r.line for r in back.orderBy("offset").collect()] == lines
    copies = [f.removeprefix("file://") for f in back.inputFiles()]
    assert sum(map(os.path.getsize, copies)) < os.path.getsize(src)
