import os

from lakeloom.sources.inbox import Inbox
from lakeloom.sources.landed_files import LandedFiles
from lakeloom.sources.text_files import read_lines
from tests.support import collect_rows, settings, collect_values, write_text


def has_content(spark, directory):
    return LandedFiles.below(spark, directory).has_content()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    write_text(tmp_path / "deep/long file+1.txt", *lines)
    write_text(tmp_path / "empty.txt")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3KB"}):
        lines_df = read_lines(LandedFiles.below(spark, str(tmp_path)))
    actual = collect_rows(lines_df, "file_path", "line_no", "line_text")
    expected_lines = [
        ("deep/long file+1.txt", *line) for line in enumerate(lines, start=1)
    ]
    assert actual == [*expected_lines, ("empty.txt", 1, None)]


def test_has_content_requires_a_non_empty_file(spark, tmp_path):
    assert not has_content(spark, f"{tmp_path}/absent")
    write_text(tmp_path / "empty.csv")
    assert not has_content(spark, str(tmp_path))
    write_text(tmp_path / "deep/filled.csv", "id")
    assert has_content(spark, str(tmp_path))


def test_inbox_batch_stays_pending_until_marked_processed(spark, tmp_path):
    def read_pending_batch():
        batch = inbox.pending()
        return batch.batch_id, collect_values(read_lines(batch.files), "line_text")

    inbox = Inbox(spark, f"{tmp_path}/in", f"{tmp_path}/ledger", "*.csv")
    write_text(tmp_path / "in/a.csv", "first")
    write_text(tmp_path / "in/empty.csv")
    write_text(tmp_path / "in/a.csv.tmp", "unfinished")
    assert read_pending_batch() == read_pending_batch() == (0, [None, "first"])

    batch = inbox.pending()
    write_text(tmp_path / "in/b.csv", "restored")
    os.utime(tmp_path / "in/b.csv", (1000, 1000))
    inbox.retire(batch)
    assert (
        read_pending_batch() == (1, ["restored"]) and (tmp_path / "in/a.csv").exists()
    )

    write_text(tmp_path / "in/a.csv", "again")
    assert read_pending_batch() == (1, ["again", "restored"])
    inbox.retire(inbox.pending())
    assert read_pending_batch() == (2, [])
