"""Write and read web pages as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, which allows random access by offset. A dictionary
trained on sample records compensates for the poor compression of small frames, and is stored in a
skippable frame at the start of each file.

Each task attempt writes to unique file names and returns index rows. Spark commits the index, and
only indexed files are read, so an executor failure neither loses nor duplicates records.
"""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs
from sitebook.llm import warc_records
from sitebook.llm.tables import materialize
from sitebook.llm.warc_records import DamagedArchive, Page
from sitebook.llm.workers import (
    BATCH_BYTES,
    Chunks,
    file_system,
    map_batches,
    map_partitions,
)
from sitebook.operators.joins import lookup_join
from sitebook.sources.files import Folder
from sitebook.sources.steps import load_finished_step, write_step

INDEX_SCHEMA = "page_id long, file string, offset long, length long"

# The dictionary is trained on the leading bytes of this many records, sampled across the table.
# The sample affects only the compression ratio.
SAMPLE_RECORDS, SAMPLE_BYTES = 1024, 16 << 10
DICTIONARY_BYTES = 110 << 10
_MIN_DICTIONARY_SAMPLES = 16
_COMPRESSION_LEVEL = 3

_PAGE_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records. Files roll over once they
    reach `file_bytes`. The folder must be on a file system accessible to both Spark and Arrow. To
    retry an interrupted write, call again with the same folder.

    Null html is stored as an empty payload, and payloads are never truncated. A null or empty URL
    becomes about:blank; spaces, control and non-ASCII characters in a URL are percent-encoded.
    Duplicate rows each get a record. A page with a null id is stored, but is never the target of a
    revisit. Empty input yields an empty index. Other columns are ignored.
    """
    output_dir = Folder(pages_df.sparkSession, folder)
    output_dir.claim("_archives.json", {"job": "write_archives"})
    if load_finished_step(output_dir / "index"):
        raise FileExistsError(f"{output_dir.path} already holds finished archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.selectExpr(
        "BIGINT(page_id)", "STRING(url)", "BINARY(coalesce(html, '')) AS body"
    )
    dictionary = _train_dictionary(payloads_df, date)
    write_partition = partial(
        _write_files, output_dir.create().path, dictionary, date, file_bytes
    )
    index_df = map_partitions(
        _mark_revisits(payloads_df, min_revisit_bytes), write_partition, INDEX_SCHEMA
    )
    return write_step(output_dir / "index", index_df).read()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's `page_id` and `file`, and the `offset` and `length` of its frame."""
    index_step = load_finished_step(Folder(spark, folder) / "index")
    if index_step is None:
        raise FileNotFoundError(f"{folder} holds no finished archives")
    return index_step.read()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record as stored in the archives. Corrupt archives raise an error.

    `payload_bytes` and `payload_digest` (SHA-1) describe the full payload. When `record_type` is
    revisit, `payload` is null and `refers_to` identifies the page that stores it.
    """
    files_df = read_index(spark, folder).groupBy("file").count()
    return _load_records(
        files_df.repartition(_num_read_partitions(spark)), folder, _read_files
    )


def fetch_records(page_ids_df: DataFrame, folder: str) -> DataFrame:
    """Look up records by `page_id` through the index, returning the same rows as `read_archives`.

    Only the matching frames and their files' dictionaries are read. Ids are deduplicated, and null
    or unknown ids return no rows. Other columns are ignored.
    """
    spark = page_ids_df.sparkSession
    distinct_ids_df = page_ids_df.selectExpr("BIGINT(page_id) AS page_id").distinct()
    frames_df = lookup_join(
        read_index(spark, folder), distinct_ids_df, "page_id", "left_semi"
    ).drop("page_id")
    sorted_df = frames_df.repartition(
        _num_read_partitions(spark), "file"
    ).sortWithinPartitions("file", "offset")
    return _load_records(sorted_df, folder, _read_frames)


def _num_read_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count, as AQE would coalesce the tiny rows that list large files."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _load_records(
    locations_df: DataFrame,
    folder: str,
    read_fn: Callable[[str, pa.RecordBatch], Iterator[Page]],
) -> DataFrame:
    """Load the pages at the given locations with `read_fn`, emitting them in size-bounded chunks."""
    path = Folder(locations_df.sparkSession, folder).path

    def read_in_chunks(batch: pa.RecordBatch) -> Chunks:
        pages, chunk_bytes = [], 0
        for page in read_fn(path, batch):
            pages.append(page)
            chunk_bytes += page.payload_bytes + len(page.url)
            if chunk_bytes >= BATCH_BYTES:
                yield list(zip(*pages))
                pages, chunk_bytes = [], 0
        if pages:
            yield list(zip(*pages))

    records_df = map_batches(locations_df, read_in_chunks, _PAGE_SCHEMA)
    return records_df.selectExpr(
        "*", "IF(payload IS NULL, 'revisit', 'response') AS record_type"
    )


def _mark_revisits(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads and return the `Page` fields. Uses SHA-256, as SHA-1 has known collisions."""
    df = df.selectExpr("*", "unhex(sha2(body, 256)) AS content")
    originals_df = materialize(
        df.where(f"length(body) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*exprs("max(struct(page_id, url)) AS original", "count(*) AS copies"))
        .where("copies > 1 AND original.page_id IS NOT NULL")
        .drop("copies")
    )
    is_original = "original IS NULL OR original.page_id <=> page_id"
    return lookup_join(df, originals_df, "content").selectExpr(
        "page_id",
        "url",
        f"IF({is_original}, body, NULL) AS payload",
        "length(body) AS payload_bytes",
        "sha1(body) AS payload_digest",
        "original.page_id AS original_id",
        "original.url AS original_url",
    )


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    sample_modulus = df.count() // SAMPLE_RECORDS + 1
    sample_df = df.where(
        f"pmod(xxhash64(page_id, url), {sample_modulus}) = 0"
    ).selectExpr(
        "page_id",
        "left(url, 1024)",
        f"left(body, {SAMPLE_BYTES})",
        "length(body)",
        "sha1(body)",
    )
    pages = [
        Page(*row, None, None) for row in sample_df.limit(SAMPLE_RECORDS).collect()
    ]
    # Pad to the minimum sample count for training. Empty records still contribute their headers.
    pages += [
        Page(n, None, b"", 0, "", None, None)
        for n in range(len(pages), _MIN_DICTIONARY_SAMPLES)
    ]
    records = sorted(warc_records.format_record(page, date) for page in pages)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=1024, d=8, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Chunks:
    fs, root = file_system(folder)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    pages = (
        Page(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.zst"
        index_entries = []
        with fs.open_output_stream(f"{root}/{file_name}", None, 1 << 20) as archive:
            offset = archive.write(warc_records.build_dictionary_frame(dictionary))
            for page in chain([first_page], pages):
                length = archive.write(
                    compressor.compress(warc_records.format_record(page, date))
                )
                index_entries.append((page.page_id, file_name, offset, length))
                offset += length
                if offset >= file_bytes:
                    break
        yield list(zip(*index_entries))


def _read_files(folder: str, files: pa.RecordBatch) -> Iterator[Page]:
    fs, root = file_system(folder)
    for file_name, expected_count in zip(*files.to_pydict().values()):
        count = 0
        with fs.open_input_stream(f"{root}/{file_name}", None) as archive:
            for count, page in enumerate(warc_records.read_pages(archive), start=1):
                yield page
        if count != expected_count:
            raise DamagedArchive(
                f"{file_name} has {count} records, and its index {expected_count}"
            )


def _read_frames(folder: str, frames: pa.RecordBatch) -> Iterator[Page]:
    fs, root = file_system(folder)
    for file_name, index_entries in groupby(
        zip(*frames.to_pydict().values()), itemgetter(0)
    ):
        with fs.open_input_file(f"{root}/{file_name}") as archive:
            yield from warc_records.read_frames(
                archive, (entry[1:] for entry in index_entries)
            )
