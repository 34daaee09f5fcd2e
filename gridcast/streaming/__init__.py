"""Structured Streaming jobs that keep stored tables current as feed files arrive.

Every stream reads landed Parquet files with an explicit schema and merges
each micro-batch, in ``foreachBatch``, into a
:class:`gridcast.sources.latest_table.LatestRowTable`.  Precedence comes from
the rows (chunk, publication time, ...) or from the micro-batch sequence, so
a micro-batch replayed after a failure, a stop and restart from the
checkpoint, or late rows of any age all leave the stored table equal to the
batch result over everything received.
"""
