"""An atomically updated JSON manifest that lists the files of a dataset."""

import json
from dataclasses import dataclass
from typing import Any

from lingomart.sources.folders import Folder

_MANIFEST_FILE = "manifest.json"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Manifest:
    """A manifest stored as numbered revisions, each committed by an empty marker file.

    A job writes its data to new folders and then publishes their paths. If it fails before
    publishing, readers still see the previous revision.
    """

    folder: Folder

    def read(self) -> dict[str, Any] | None:
        """Return the content of the latest published revision, if any."""
        for revision_number in sorted(self._numbers(), reverse=True):
            revision = self.folder.partition("revision", revision_number)
            if (revision / _PUBLISHED).exists():
                return json.loads(revision.read_note(_MANIFEST_FILE))
        return None

    def publish(self, content: dict[str, Any]) -> None:
        revision = self.folder.partition(
            "revision", max(self._numbers(), default=0) + 1
        )
        revision.write_note(_MANIFEST_FILE, json.dumps(content))
        revision.write_note(_PUBLISHED)

    def _numbers(self) -> list[int]:
        return [int(value) for value in self.folder.partition_values("revision")]
