"""Jobs kept current over a stream of table rows, with restartable progress.

Each job is a Structured Streaming query whose progress and operator
state live in a checkpoint folder; a stop and restart at any point
resumes after the last committed micro-batch, so no row is lost or
counted twice.  Aggregations write their changed rows per micro-batch to
a running-counts table (see :mod:`weblex.streaming.sinks`); row-level
outputs use Spark's exactly-once file sink.
"""
