"""Tests for compacting small text files into an archive. Lines are synthetic, and some are deliberately malformed."""

import math
import random
from pathlib import Path

import pytest

from streamgauge import batch, cli
from streamgauge.line_archive import LINE_BREAK, NO_HOUR_FOLDER, LineArchive
from streamgauge.session import default_settings
from streamgauge.sources.text_files import (
    read_all_lines,
    read_lines,
    read_unfinished_lines,
)
from streamgauge.storage.folders import Folder
from streamgauge.storage.tables import SnapshotTable
from tests.building import FILE_LINES_ARROW_SCHEMA, collect_sorted_rows, table

EARLY, LATE = "2020-09-13--12", "0000-99-99--99"


def on_disk(folder: Path) -> dict[str, list[bytes]]:
    """Read the file contents of each hourly partition without Spark, ordered by file name."""
    return {
        hour.name: [file.read_bytes() for file in sorted(hour.glob("[!.]*"))]
        for hour in folder.glob("[!_.]*")
    }


def run_compaction(spark, folder: Path, rows: list[tuple], **settings: int):
    lines_df = spark.createDataFrame(
        table(FILE_LINES_ARROW_SCHEMA, random.Random(0).sample(rows, len(rows)))
    ).repartition(5)
    return batch.compact_rollup_files(
        lines_df, LineArchive(spark, f"{folder}/archive", **settings), f"{folder}/aside"
    )


def test_large_partition_compacts_into_evenly_sized_files_preserving_order(
    spark, tmp_path
):
    names = [".unfinished", "Z", "a", "a/b", "￮", "😀"]
    rows = [
        (f"{EARLY}/{name}", line_no * 3, f"{name} {line_no % 900}" * (line_no % 4))
        for name in names
        for line_no in range(1, 2_000)
    ]
    texts = [text for _, _, text in rows]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        archived_rows = collect_sorted_rows(
            run_compaction(
                spark, tmp_path, [*rows, (LATE, 1, "alone")], file_bytes=30_000
            )
        )

    files = on_disk(tmp_path / "archive")
    assert b"".join(files[EARLY]) == "".join(
        f"{text}\n" for text in texts
    ).encode() and files[LATE] == [b"alone\n"]
    assert len(files[EARLY]) == math.ceil(sum(map(len, files[EARLY])) / 30_000) > 3
    assert max(map(len, files[EARLY])) < 30_100
    assert [row[:3] for row in archived_rows] == [
        (LATE, 1, "alone"),
        *((EARLY, *pair) for pair in enumerate(texts, 1)),
    ]


def test_preserves_edge_case_lines_and_quarantines_invalid_rows(spark, tmp_path):
    valid_lines = [
        "\ufeffmarked",
        "",
        " ",
        "twice",
        "twice",
        "a\tb\x00 \x85",
        "\ufeff",
        "",
    ]
    invalid_rows = [(f"{EARLY}/b", 1, "a\nb"), (f"{EARLY}/b", 2, "a\r")]
    invalid_rows += [
        (path, 1, "x")
        for path in (
            "loose",
            f"/{EARLY}/a",
            f"{EARLY}\n/a",
            "٢٠٢٠-09-13--12/a",
            "../up",
        )
    ]
    archived_df = run_compaction(
        spark,
        tmp_path,
        [
            *(
                (f"{EARLY}/a", line_no, text)
                for line_no, text in enumerate(valid_lines)
            ),
            *invalid_rows,
        ],
    )
    assert collect_sorted_rows(archived_df, "line_position", "line_text") == list(
        enumerate(valid_lines, 1)
    )
    expected = [
        (*row, NO_HOUR_FOLDER if row[2] == "x" else LINE_BREAK) for row in invalid_rows
    ]
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{tmp_path}/aside").read()
    ) == sorted(expected)


def test_rerun_overwrites_affected_partitions_even_after_failure(
    spark, tmp_path, monkeypatch
):
    assert collect_sorted_rows(run_compaction(spark, tmp_path, [])) == []
    run_compaction(
        spark,
        tmp_path,
        [(f"{EARLY}/a", 1, "old"), (f"{EARLY}/a", 2, "old"), (LATE, 1, "other")],
        file_bytes=4,
    )
    original_files = on_disk(tmp_path / "archive")
    original_move_to = Folder.move_to

    def fail_at_second_file(source: Folder, target: Folder) -> Folder:
        if target.path.endswith("2.txt"):
            raise OSError("made-up outage")
        return original_move_to(source, target)

    new_rows = [(f"{EARLY}/a", 1, "new"), (f"{EARLY}/b", 1, "new")]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Folder, "move_to", fail_at_second_file)
        run_compaction(spark, tmp_path, new_rows, file_bytes=4)
    assert (
        on_disk(tmp_path / "archive")
        == original_files
        == {EARLY: [b"old\n", b"old\n"], LATE: [b"other\n"]}
    )

    for _ in range(2):
        run_compaction(spark, tmp_path, new_rows)
        assert on_disk(tmp_path / "archive") == {
            EARLY: [b"new\nnew\n"],
            LATE: [b"other\n"],
        }
    assert {EARLY: original_files[EARLY]} in map(
        on_disk, (tmp_path / "archive/_replaced").iterdir()
    )


def test_numbers_lines_when_file_name_has_special_characters(spark, tmp_path):
    (tmp_path / "hour").mkdir()
    (tmp_path / "hour/a b+%41").write_bytes(b"one\r\n\nno end")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("hour/a b+%41", line_no, text)
        for line_no, text in enumerate(["one\r", "", "no end"], 1)
    ]


def test_unfinished_and_finished_files_yield_same_lines(spark, tmp_path):
    assert collect_sorted_rows(read_all_lines(spark, f"{tmp_path}/absent")) == []
    contents = {
        "a b+%41é": "\ufeffone\r\n\nno end",
        "empty": "",
        "long": "".join(f"{'x' * n}\n" for n in range(300)),
    }
    for folder in ("hour", "_staged", ".hidden"):
        (tmp_path / folder).mkdir()
        for name, content in contents.items():
            for prefix in ("", "."):
                (tmp_path / folder / f"{prefix}{name}").write_bytes(content.encode())
    finished = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    unfinished = collect_sorted_rows(
        read_unfinished_lines(spark, str(tmp_path), block_bytes=100)
    )
    assert len(finished) == 303 and unfinished == [
        (path.replace("/", "/."), *line) for path, *line in finished
    ]


def test_compacts_files_from_interrupted_writer_byte_for_byte(
    spark, tmp_path, monkeypatch
):
    (hour_dir := tmp_path / "files" / EARLY).mkdir(parents=True)
    (hour_dir / "part-0").write_bytes(b"finished\n")
    (hour_dir / ".part-1.inprogress").write_bytes(b"whole\ncut in \xc3")
    (hour_dir / ".gone.crc").write_bytes(b"crc")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    folders = {"--files": "files", "--quarantine": "aside", "--output": "archive"}
    cli.main(
        [
            "compact-files",
            *(f"{option}={tmp_path / name}" for option, name in folders.items()),
        ]
    )
    assert on_disk(tmp_path / "archive") == {EARLY: [b"whole\ncut in \xc3\nfinished\n"]}
