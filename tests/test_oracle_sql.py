"""Each query with a SQL statement of what it returns agrees with DuckDB at sf0.01."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.conftest import data_dir, duck_rows, rows_of
from weblex.plans import document_jobs, log_jobs, text_jobs
from weblex.streaming import log_streams, word_streams

SQL_FILES = sorted([*(Path(text_jobs.__file__).parent / "sql").glob("*.sql"),
                    *(Path(log_streams.__file__).parent / "sql").glob("*.sql")])
JOB_MODULES = (text_jobs, log_jobs, document_jobs, log_streams, word_streams)


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, duck, sql_file):
    df = job(sql_file.stem)(spark, data_dir("sf0.01"))
    got = rows_of(df)
    want = duck_rows(duck, sql_file.read_text())
    assert len(got) == len(want)
    assert got == want
