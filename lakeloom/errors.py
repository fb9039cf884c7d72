"""Exceptions raised when a job's input is invalid. The CLI logs them without a traceback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class InvalidInput(ValueError):
    """Raised when a job's input files or paths are invalid. The job has made no changes."""


class MissingColumns(InvalidInput):
    """Raised when files lack required columns; ``by_file`` lists the missing columns per file."""

    def __init__(self, folder: str, by_file: Mapping[str, Sequence[str]]):
        self.by_file = dict(by_file)
        first_file = min(by_file)
        super().__init__(
            f"{len(by_file)} file(s) in {folder} lack required columns; "
            f"{first_file} lacks {', '.join(by_file[first_file])}"
        )


class MissingCheckpoint(InvalidInput):
    """Raised when a stream's output exists but its matching checkpoint is missing."""

    def __init__(self, checkpoint: str, output: str):
        super().__init__(
            f"{output} was written by a stream whose checkpoint is not in {checkpoint}. "
            "Name that checkpoint, or start with a new output."
        )


class OutOfOrder(InvalidInput):
    """Raised when a record arrives after records with higher sequence numbers were applied."""

    def __init__(self, sequence_no: int, last_applied_sequence_no: int):
        super().__init__(
            f"Record {sequence_no} has arrived after record {last_applied_sequence_no} was applied. "
            "To include it, run the job with a new output and checkpoint."
        )
