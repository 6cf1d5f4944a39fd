"""Read and write WARC files on any file system that Spark supports."""

import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, transform

from tillroll.llm.warc.messages import ARROW_HEADERS_TYPE, HEADERS_TYPE, parse_headers

_RECORD_SEPARATOR = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_BATCH_BYTES = 4 * 1024**2

_RECORD_SCHEMA = f"file string, headers {HEADERS_TYPE}, block binary, damage string"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "file": pa.string(),
        "headers": ARROW_HEADERS_TYPE,
        "block": pa.binary(),
        "damage": pa.string(),
    }
)


class _ChunkStream(io.RawIOBase):
    """A readable binary stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_record(stream: io.BufferedReader) -> tuple[list, bytes, str | None]:
    headers = parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    content_length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not _CONTENT_LENGTH_PATTERN.fullmatch(content_length):
        return headers, b"", "no_length"
    block = bytearray()
    while chunk := stream.read(min(int(content_length) - len(block), _BATCH_BYTES)):
        block += chunk
    if len(block) < int(content_length):
        return headers, bytes(block), "truncated"
    return (
        headers,
        bytes(block),
        None if stream.peek(1)[:1] in b"\r\n" else "wrong_length",
    )


def _read_records(chunks: Iterable[bytes]) -> Iterator[tuple[list, bytes, str | None]]:
    stream = io.BufferedReader(_ChunkStream(chunks))
    skipping = False
    while line := stream.readline(_BATCH_BYTES):
        if _VERSION_LINE.fullmatch(line):
            headers, block, damage = _read_record(stream)
            skipping = damage is not None
            yield headers, block, damage
        elif line.strip() and not skipping:
            skipping = True
            yield [], line, "not_a_record"


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def restore_separators(chunks: Iterable[tuple[str, bytes]]) -> Iterator[bytes]:
        for index, (_, chunk) in enumerate(chunks):
            yield _RECORD_SEPARATOR + chunk if index else chunk

    chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["part"].to_pylist())
    )
    buffered_rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for headers, block, damage in _read_records(restore_separators(file_chunks)):
            buffered_rows.append((file, headers, block, damage))
            buffered_bytes += (
                len(block)
                + len(file)
                + sum(len(name) + len(value) for name, value in headers)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffered_rows, _RECORD_ARROW_TYPE)
                )
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, _RECORD_ARROW_TYPE))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at `path` as `file`, `headers`, `block` and `damage`. Each file is read by a single task.

    Files ending in .gz are streamed, so only a few records are in memory regardless of file size. Other files are
    loaded in full. Records are delimited by Content-Length, so a block may contain any bytes, including other archives.

    `damage` is null, 'no_length', 'wrong_length', 'truncated' or 'not_a_record'. After a corrupt record, parsing
    resumes at the next one.
    """
    file = col("_metadata.file_path").alias("file")
    is_compressed = col("_metadata.file_name").endswith(".gz")
    gzip_chunks = spark.read.text(path, lineSep=_RECORD_SEPARATOR.decode()).filter(
        is_compressed
    )
    gzip_chunks = gzip_chunks.select(file, col("value").cast("binary"))
    uncompressed_files = (
        spark.read.load(path, "binaryFile")
        .filter(~is_compressed)
        .select(file, "content")
    )
    return (
        gzip_chunks.union(uncompressed_files)
        .toDF("file", "part")
        .mapInArrow(_parse_warc_batches, _RECORD_SCHEMA)
    )


def write_warc(
    records: DataFrame, output_dir: str, compression: str = "gzip", fast: bool = False
) -> None:
    """Write rows of `headers` and `block` as WARC 1.1 files, one per partition, to the new directory `output_dir`.

    Spark's text writer commits the files, so a failed task leaves no partial output. They are named part-*.txt.gz and
    compressed per file, which supports sequential reads but not seeking to a record. `compression` may also be 'none'.
    `fast` trades compression ratio for speed and is intended for temporary files.
    """
    header_lines = transform(
        "headers", lambda field: concat(field["name"], lit(": "), field["value"])
    )
    record_header = concat_ws("\r\n", lit("WARC/1.1"), header_lines).cast("binary")
    # Casting to string preserves the raw bytes, even if they are not valid UTF-8.
    serialized = concat(
        record_header, lit(_RECORD_SEPARATOR), coalesce("block", lit(b""))
    ).cast("string")
    writer = records.select(serialized).write.options(
        **{"zlib.compress.level": "BEST_SPEED"} if fast else {}
    )
    writer.text(output_dir, compression=compression, lineSep=_RECORD_SEPARATOR.decode())
