"""Read directories of text files line by line, preserving line order."""

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.storage.folders import Folder

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the finished files in the subdirectories of `path` as `file_path`, `line_no` (1-based) and `line_text`.

    `file_path` has the form `<subdirectory>/<file name>`. LF is the only line separator. Spark treats names
    starting with a dot or an underscore as hidden, so this reader skips them; see `read_unfinished_lines`.
    """
    root = Folder(spark, path)
    if not (folders := [f"{root.path}/{name}" for name in root.names()]):
        return spark.range(0).selectExpr(
            "'' AS file_path", "id AS line_no", "'' AS line_text"
        )
    lines = spark.read.text(folders, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B')) AS file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        "value",
    )
    line_order_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "place"
    )
    line_no = F.row_number().over(line_order_window).cast("bigint")
    # Spark strips a leading byte order mark (BOM). Detect this by comparing the bytes read with the file size.
    file_window = line_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bom_stripped = (line_no == 1) & (
        F.sum(F.octet_length("value") + 1).over(file_window) < F.col("file_size")
    )
    text = F.when(bom_stripped, F.concat(F.lit(_BYTE_ORDER_MARK), "value")).otherwise(
        F.col("value")
    )
    return lines.select("file_path", line_no.alias("line_no"), text.alias("line_text"))


def read_unfinished_lines(
    spark: SparkSession, path: str, block_bytes: int = 8 << 20
) -> DataFrame:
    """Read in-progress (dot-prefixed) files with the same schema as `read_lines`.

    Spark's readers skip these files, so tasks open them through Arrow and read about `block_bytes` at a time.
    Raw bytes are preserved, even if the last line is truncated mid-character. Checksum files and hidden
    subdirectories are excluded.
    """
    files = [
        file
        for file in Folder(spark, path).files("[!_.]*/.*")
        if not file.endswith(".crc")
    ]

    def read_file_batches(file: str) -> Iterator[pa.RecordBatch]:
        scheme, _, rest = file.partition(":")
        fs, fs_path = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        )
        name = "/".join(file.split("/")[-2:])
        first_line_no = 1
        with io.BufferedReader(
            fs.open_input_stream(fs_path, compression=None), block_bytes
        ) as stream:
            while lines := [
                line.removesuffix(b"\n") for line in stream.readlines(block_bytes)
            ]:
                line_numbers = range(first_line_no, first_line_no + len(lines))
                yield pa.record_batch(
                    {
                        "file_path": [name] * len(lines),
                        "line_no": line_numbers,
                        "line_text": lines,
                    }
                )
                first_line_no = line_numbers.stop

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index in batch["id"].to_pylist():
                yield from read_file_batches(files[file_index])

    lines = spark.range(len(files)).mapInArrow(
        read_partition, "file_path STRING, line_no BIGINT, line_text BINARY"
    )
    return lines.withColumn("line_text", F.col("line_text").cast("string"))


def read_all_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of both finished and in-progress files.

    In-progress files are listed first, so if one is finalized concurrently, the read fails instead of missing it.
    """
    return read_unfinished_lines(spark, path).unionByName(read_lines(spark, path))
