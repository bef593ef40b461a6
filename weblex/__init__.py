"""weblex: text and web access-log analytics as composable Spark jobs.

The package is organised by role:

* ``functions``  column expressions (Java-style splitting and trimming,
  tokenising, log-line field extraction) shared by every job;
* ``operators``  DataFrame -> DataFrame transforms (counts, joins, ranks,
  sketches, models);
* ``sources``    readers and writers (tables, text files, sorted reports,
  sequence-file archives, document collections);
* ``plans``      whole jobs: read tables, run operators, write outputs and
  hand back the written result;
* ``streaming``  the same jobs kept current over a stream with restartable
  progress.
"""

__version__ = "0.1.0"
