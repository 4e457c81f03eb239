"""An hourly partitioned archive that compacts each hour's lines into a few large text files."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.operators.ordered import RangeSlices, running_count, running_sum
from streamgauge.sources.text_files import read_lines
from streamgauge.storage.folders import Folder

NO_HOUR_FOLDER = "no_hour_folder"
LINE_BREAK = "line_break"

_HOUR_BUCKET_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}--[0-9]{2}\z"


def extract_hour_bucket() -> Column:
    """Return the top-level folder of `file_path`."""
    return F.substring_index("file_path", "/", 1)


def get_rejection_reason() -> Column:
    """Return why a line can't be archived, or null if valid. An embedded line break would split it on read."""
    return F.when(
        ~extract_hour_bucket().rlike(_HOUR_BUCKET_PATTERN), NO_HOUR_FOLDER
    ).when(F.col("line_text").rlike(r"[\r\n]"), LINE_BREAK)


class LineArchive:
    """Text files of about `file_bytes` under `<path>/<yyyy-MM-dd--HH>/`, each named by its first line's position.

    Reading an hour's files in name order yields its lines in order. Each hour is written to a hidden staging
    folder and published atomically, so readers never see a partial hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_bytes: int = 128 << 20,
        move_threads: int = 32,
    ):
        self.folder = Folder(spark, path)
        self.file_bytes = file_bytes
        self.movers = move_threads

    def replace_hours(self, lines_df: DataFrame) -> None:
        """Overwrite only the hours present in `lines_df`, ordering their lines by `file_path` and `line_no`.

        `get_rejection_reason` must be null for every line. Replaced files are kept in the hidden `_replaced` folder.
        An interrupted run can leave an hour missing, but never a mix of old and new files; rerunning restores it.
        """
        staging_dir = (self.folder / "_staged").create_for_this_run("lines")
        written_dir = staging_dir / "written"
        ready_dir = staging_dir / "ready"
        backup_dir = self.folder / "_replaced" / uuid.uuid4().hex
        self._in_files(lines_df).write.partitionBy("bucket", "first_line").text(
            written_dir.path
        )

        def plan_moves(hour: str) -> list[tuple[Folder, Folder]]:
            source = written_dir / f"bucket={hour}"
            target = (ready_dir / hour).create()
            return [
                (
                    source / name,
                    target / f"lines-{_parse_partition_value(name):0>15}.txt",
                )
                for name in source.names()
            ]

        def move_part_file(source: Folder, target: Folder) -> None:
            (part_file,) = source.names()
            (source / part_file).move_to(target)

        def publish_hour(hour: str) -> None:
            if (self.folder / hour).exists():
                (self.folder / hour).move_to(backup_dir.create() / hour)
            (ready_dir / hour).move_to(self.folder / hour)

        hours = list(map(_parse_partition_value, written_dir.names()))
        with ThreadPoolExecutor(self.movers) as pool:
            moves = [
                move
                for hour_moves in pool.map(plan_moves, hours)
                for move in hour_moves
            ]
            list(pool.map(move_part_file, *zip(*moves)))
            list(pool.map(publish_hour, hours))
        staging_dir.remove()

    def read(self) -> DataFrame:
        """Read every line with its `bucket`, its 1-based `line_position` in that bucket, and its `file_name`."""
        file_name = F.substring_index("file_path", "/", -1)
        position = (
            F.regexp_substr(file_name, F.lit("[0-9]+")).cast("bigint")
            + F.col("line_no")
            - 1
        )
        return read_lines(self.folder.spark, self.folder.path).select(
            extract_hour_bucket().alias("bucket"),
            position.alias("line_position"),
            "line_text",
            file_name.alias("file_name"),
        )

    def _in_files(self, lines_df: DataFrame) -> DataFrame:
        """Assign lines to output files by starting byte offset, with each file's lines sorted in one partition.

        The running byte total is computed over range slices, so a skewed hour is still spread across tasks.
        """
        order_cols = ["file_path", "line_no"]
        line_bytes = F.octet_length("line_text").cast("bigint") + 1
        sized_df = lines_df.select(
            extract_hour_bucket().alias("bucket"),
            *order_cols,
            "line_text",
            line_bytes.alias("size"),
        )
        offsets_df = RangeSlices(sized_df, ["bucket"], order_cols).scan(
            sized_df, position=running_count(), end=running_sum("size")
        )
        assigned_df = offsets_df.selectExpr(
            "bucket",
            "position",
            "line_text",
            f"(`end` - size) DIV {self.file_bytes} AS file",
        )
        first_line = F.min("position").over(Window.partitionBy("bucket", "file"))
        return (
            assigned_df.withColumn("first_line", first_line)
            .sortWithinPartitions("bucket", "first_line", "position")
            .select("bucket", "first_line", "line_text")
        )


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.partition("=")[2]
