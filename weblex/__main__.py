"""Command line: ``python -m weblex JOB INPUT OUTPUT [ARGUMENT]``.

Jobs: word-count, long-word-count, vocabulary-word-count (ARGUMENT: vocabulary
files, default the input itself), ip-count, status-count (ARGUMENTS: code,
default 200, and ``field`` for the status after the quoted request instead of
the classic rule), all-reports (ARGUMENT ``strict``: fail on malformed lines),
image-count (no OUTPUT), month-log, time-log, sequence-file,
compressed-sequence-file, sequence-file-to-text, access-log-load,
month-log-load (OUTPUT: store folder).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from weblex.plans import file_jobs

JOBS = {
    "word-count": lambda s, a: file_jobs.word_count(s, a[0], a[1]),
    "long-word-count": lambda s, a: file_jobs.long_word_count(s, a[0], a[1]),
    "vocabulary-word-count": lambda s, a: file_jobs.vocabulary_word_count(
        s, a[0], a[1], a[2] if len(a) > 2 else None),
    "ip-count": lambda s, a: file_jobs.ip_count(s, a[0], a[1]),
    "status-count": lambda s, a: file_jobs.status_count(
        s, a[0], a[1], a[2] if len(a) > 2 else "200", mode=a[3] if len(a) > 3 else "token"),
    "all-reports": lambda s, a: file_jobs.all_reports(s, a[0], a[1], strict=a[2:] == ["strict"]),
    "image-count": lambda s, a: file_jobs.image_count(s, a[0]).show(),
    "month-log": lambda s, a: file_jobs.month_log(s, a[0], a[1]),
    "time-log": lambda s, a: file_jobs.time_log(s, a[0], a[1]),
    "sequence-file": lambda s, a: file_jobs.create_sequence_file(s, a[0], a[1]),
    "compressed-sequence-file": lambda s, a: file_jobs.create_sequence_file(
        s, a[0], a[1], codec="snappy"),
    "sequence-file-to-text": lambda s, a: file_jobs.read_sequence_file_as_text(s, a[0], a[1]),
    "access-log-load": lambda s, a: print(file_jobs.access_log_load(s, a[0], a[1])),
    "month-log-load": lambda s, a: print(file_jobs.month_log_load(s, a[0], a[1])),
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"weblex {argv[0]}").getOrCreate()
    try:
        JOBS[argv[0]](spark, argv[1:])
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
