"""Structured Streaming jobs that keep stored tables up to date as files arrive.

Each job ingests the files that have arrived since its last run with the same `output_dir`, at most
`files_per_batch` per micro-batch, then stops and returns its table. Schedule it as often as needed.

Duplicates are dropped and late rows are counted no matter how late they arrive, so no watermark
could ever evict an id from the state of `dropDuplicates`, which also shuffles all duplicates of a
row to one task. The jobs therefore deduplicate each micro-batch against a persisted log of earlier
rows; see `sinks.AppendOnlyLog`.
"""
