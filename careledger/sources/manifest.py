"""The manifest that records which run is writing an output folder and whether that run has completed."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from careledger.sources.files import SharedPath

MANIFEST_FILE = "_manifest.json"


class UnfinishedOutputError(RuntimeError):
    """Raised when an output folder is still being written or its run was interrupted."""


@dataclass(frozen=True)
class Manifest:
    """Run metadata. ``request`` is a digest of the job, its parameters and inputs; ``run`` persists across restarts."""

    job: str = ""
    request: str = ""
    run: str = ""
    complete: bool = False

    @classmethod
    def read(cls, folder: SharedPath) -> Manifest | None:
        """Return the folder's manifest, or None if it has none. A truncated manifest counts as an incomplete run."""
        path = folder / MANIFEST_FILE
        if not path.exists():
            return None
        try:
            return cls(**json.loads(path.read_text()))
        except json.JSONDecodeError:
            return cls()

    def write(self, folder: SharedPath) -> None:
        """Create or overwrite the folder's manifest."""
        (folder / MANIFEST_FILE).write_text(json.dumps(asdict(self)))
