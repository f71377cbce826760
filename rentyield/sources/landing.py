"""Landing folders for incoming CSV files, either uncompressed or compressed with gzip or bzip2.

A file name may start with an arrival timestamp and end with a file ID, as in
``2019-07-09T01.12.32_42.csv.gz``. Otherwise ``file_id`` is null and the modification time is used as the arrival time.
"""

import gzip
import re
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from rentyield.sources.filesystem import make_folder, open_storage
from rentyield.sources.workspace import materialize

# By default, the file stream source ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"

_CSV_GLOB_OPTIONS = {"pathGlobFilter": "*.{csv,csv.gz,csv.bz2}"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ID_IN_NAME = r"regexp_extract(path, r'_(-?[0-9]+)\.csv(?:\.gz|\.bz2)?\z')"
_TIME_IN_NAME = r"regexp_replace(path, r'^.*/([0-9-]+T[0-9]+)\.([0-9]+)\.([0-9.]+)_[^/]*\z', '$1:$2:$3')"
_FILE_COLUMNS = (
    "path",
    "_metadata.file_path AS uri",
    f"try_cast({_ID_IN_NAME} AS BIGINT) AS file_id",
    f"coalesce(try_cast({_TIME_IN_NAME} AS TIMESTAMP_NTZ), CAST(modificationTime AS TIMESTAMP_NTZ)) AS landed_at",
    "modificationTime AS modified_at",
    "length",
)


class CsvFiles(NamedTuple):
    """A metadata-only ``listing`` of files, plus the ``locations`` and reader ``options`` needed to load them.

    The listing has ``path``, ``uri``, ``file_id``, ``landed_at``, ``modified_at`` and ``length``. Unlisted files
    at the same locations are ignored.
    """

    listing: DataFrame
    locations: list[str]
    options: Mapping[str, str] = _CSV_GLOB_OPTIONS

    def fingerprint(self) -> str:
        """Return a hash of the listing that changes when a file is added, removed or rewritten."""
        hash_expr = (
            "hex(xxhash64(count(*), bit_xor(xxhash64(uri, modified_at, length))))"
        )
        return self.listing.selectExpr(hash_expr).first()[0]


def read_files(spark: SparkSession, folder: str) -> CsvFiles:
    """List the CSV files in a folder."""
    return CsvFiles(
        spark.read.load(folder, "binaryFile", **_CSV_GLOB_OPTIONS).selectExpr(
            *_FILE_COLUMNS
        ),
        [folder],
    )


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Return a folder's CSV file listing as a streaming DataFrame."""
    options = {
        **_CSV_GLOB_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.load(
        folder, "binaryFile", _FILE_SCHEMA, **options
    ).selectExpr(*_FILE_COLUMNS)


def files_of_batch(listing: DataFrame) -> CsvFiles:
    """Collect the files in one ``watch_files`` micro-batch, whose size is bounded by ``maxFilesPerTrigger``."""
    return CsvFiles(
        listing,
        [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file.path) for file in listing.collect()],
    )


def unpack_archive(archive: DataFrame, folder: str, compress: bool = False) -> CsvFiles:
    """Write each archive row (``file_id``, ``body`` and optionally ``landed_at``) to a file in ``folder``.

    Executors write each file atomically. File names include a content hash, so a retry or rerun
    writes only new or corrected files. Returns only the files currently in the archive.
    """
    prefix_expr = (
        "translate(string(landed_at), ' :', 'T.')"
        if "landed_at" in archive.columns
        else "'file'"
    )
    name_expr = f"concat_ws('_', {prefix_expr}, hex(xxhash64(body)), file_id) || '.csv{'.gz' if compress else ''}'"
    write_files = partial(_write_files, uri=make_folder(archive.sparkSession, folder))
    file_names = materialize(
        archive.selectExpr(f"{name_expr} AS name", "body").mapInArrow(
            write_files, "name string"
        )
    )
    landed_files = read_files(archive.sparkSession, folder)
    named_files = landed_files.listing.selectExpr(
        "*", "substring_index(path, '/', -1) AS name"
    )
    return landed_files._replace(
        listing=named_files.join(file_names, "name", "left_semi").drop("name")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = open_storage(uri)
    for batch in batches:
        for name, body in zip(batch["name"].to_pylist(), batch["body"], strict=True):
            if filesystem.get_file_info(f"{folder}/{name}").type != FileType.NotFound:
                continue
            # Spark skips zero-byte files, so write a newline to ensure an empty file is still reported.
            content = body.as_buffer() or b"\n"
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(
                    gzip.compress(content, compresslevel=1, mtime=0)
                    if name.endswith(".gz")
                    else content
                )
            filesystem.move(temp_path, f"{folder}/{name}")
        yield batch.select(["name"])
