"""Small JSON state markers that can be updated atomically on any file system."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from lakeloom.sources.filesystem import Location


@dataclass(frozen=True)
class Marker:
    """A versioned JSON object.

    Writes alternate between two files, so a torn write leaves the previous version intact.
    """

    folder: Location
    name: str

    def read(self) -> dict[str, Any] | None:
        """Return the latest fully written content with its 1-based ``version``, or ``None``."""
        versions = []
        for file in filter(Location.exists, map(self._file, (0, 1))):
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(file.read_text()))
        return max(versions, key=lambda content: content["version"], default=None)

    def write(self, content: Mapping[str, Any]) -> None:
        version = (self.read() or {"version": 0})["version"] + 1
        self._file(version).write_text(json.dumps({**content, "version": version}))

    def _file(self, version: int) -> Location:
        return self.folder / f"{self.name}-{version % 2}.json"
