"""The classic file-to-file jobs over text files written by the test."""

from __future__ import annotations

import glob
import os

from weblex.plans import file_jobs
from weblex.sources.document_store import JsonCollectionStore
from weblex.operators.documents import REQUEST_FIELDS

CORPUS = ["The king, the KING!", "don't stop_me 1234", "café 한글", "", "\tKing ", "stop_me now"]
VOCAB = [" KING\t", "king", "", "the", "don't", "stop_me now", "absent"]
LOG = [
    '10.0.0.1 - - [15/Jul/2009:14:58:59 -0700] "GET /index.html HTTP/1.1" 200 512',
    '10.0.0.1 - - [01/Jul/2010:14:00:00 -0700] "GET /a.JPG HTTP/1.1" 200 10',
    '10.0.0.2 - - [31/Dec/2009:23:59:59 -0700] "GET /b.gif HTTP/1.1" 304 -',
    'host.example - - [02/Feb/2010:05:00:00 +0000] "GET /d.png HTTP/1.1" 200 9',
    "10.0.0.5 - - [05/May",
    "",
]


def write_text(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(end.join(lines) + end)
    return folder


def lines_of(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_word_count_over_a_folder_of_files(spark, scratch):
    src = write_text(os.path.join(scratch, "in"), "a.txt", CORPUS[:3])
    write_text(src, "b.txt", CORPUS[3:], end="\r\n")
    out = os.path.join(scratch, "out")
    file_jobs.word_count(spark, src, out, single_file=True)
    assert lines_of(out) == ["1234\t1", "KING\t1", "King\t1", "The\t1", "caf\t1", "don\t1",
                             "king\t1", "now\t1", "stop_me\t2", "t\t1", "the\t1"]


def test_vocabulary_jobs(spark, scratch):
    src = write_text(os.path.join(scratch, "in"), "a.txt", CORPUS)
    voc = write_text(os.path.join(scratch, "voc"), "v.txt", VOCAB)
    got = file_jobs.vocabulary_word_count(spark, src, os.path.join(scratch, "o1"), voc)
    assert {r.word: r.cnt for r in got.collect()} == {"king": 3, "the": 2}
    own = file_jobs.vocabulary_word_count(spark, src, os.path.join(scratch, "o2"))
    assert {r.word: r.cnt for r in own.collect()} == {"king": 3}
    long = file_jobs.long_word_count(spark, src, os.path.join(scratch, "o3"))
    assert {r.word: r.cnt for r in long.collect()} == {"king": 3, "stop_me": 2, "1234": 1}


def test_log_jobs_over_text(spark, scratch):
    src = write_text(os.path.join(scratch, "log"), "access_log", LOG)
    ips = file_jobs.ip_count(spark, src, os.path.join(scratch, "ip"), single_file=True)
    assert lines_of(os.path.join(scratch, "ip")) == ["10.0.0.1\t2", "10.0.0.2\t1", "10.0.0.5\t1"]
    assert ips.count() == 3
    st = file_jobs.status_count(spark, src, os.path.join(scratch, "st"), "200")
    assert [(r.status, r.cnt) for r in st.collect()] == [("200", 3)]
    rejected = spark.read.parquet(os.path.join(scratch, "st", "_rejected"))
    assert rejected.count() == 1
    months = file_jobs.month_log(spark, src, os.path.join(scratch, "m"))
    assert sorted((r.month, r.ip, r.cnt) for r in months.collect()) == [
        (2, "host.example", 1), (5, "10.0.0.5", 1), (7, "10.0.0.1", 2), (12, "10.0.0.2", 1)]
    images = {r.category: r.cnt for r in file_jobs.image_count(spark, src).collect()}
    assert images == {"jpg": 1, "gif": 1, "other": 2}


def test_loads_over_text(spark, scratch):
    src = write_text(os.path.join(scratch, "log"), "access_log", LOG)
    root = os.path.join(scratch, "store")
    run = file_jobs.month_log_load(spark, src, root, batch_size=2)
    store = JsonCollectionStore(spark, root, REQUEST_FIELDS)
    assert len(store.collections()) == 12
    got = sorted((r.collection, r.ip) for r in store.read(run).collect())
    assert got == [("LOG_02", "host.example"), ("LOG_07", "10.0.0.1"), ("LOG_07", "10.0.0.1"),
                   ("LOG_12", "10.0.0.2")]
    run2 = file_jobs.access_log_load(spark, src, root)
    assert store.read(run2).filter("collection = 'ACCESS_LOG'").count() == 4


def test_command_line(spark, scratch):
    from weblex.__main__ import JOBS

    src = write_text(os.path.join(scratch, "in"), "a.txt", ["b a", "a"])
    out = os.path.join(scratch, "out")
    JOBS["word-count"](spark, [src, out])
    assert sorted(lines_of(out)) == ["a\t2", "b\t1"]
