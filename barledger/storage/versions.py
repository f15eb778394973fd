"""Atomic commits: write to a new folder, then record the current folders in a version file.

Spark's file sources cannot overwrite their own input, and an interrupted overwrite loses data.
This module never modifies or deletes existing files. A write becomes visible only once its
small version file is created, so a failed job leaves the previous version intact.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from barledger.storage.files import HadoopFolder


@dataclass(frozen=True)
class Version:
    """A snapshot's data folders and the metadata (`notes`) committed with them."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionLog:
    """A commit log of version files in `path/versions` that reference folders in `path/data`.

    An instance sees the version it first read, plus its own commits. If another job has
    committed since, `publish` raises rather than overwrite that job's changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.data_path = f"{path}/data"
        self._levels = [f"{name}=*" for name in partition_columns]

    @cached_property
    def current(self) -> Version:
        """The latest version, numbered 0 if nothing has been committed."""
        names = self._folder.glob("*.json")
        return (
            self.numbered(int(names[-1].removesuffix(".json"))) if names else Version()
        )

    def numbered(self, number: int) -> Version:
        """Load a version. Its data files are guaranteed to exist only while current or pinned."""
        return Version(**json.loads(self._folder.read_text(f"{number:08d}.json")))

    def new_folder(self) -> str:
        """Generate a unique folder name for the next version's files."""
        return f"write={self.current.number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def folders_in(self, write_dir: str) -> list[str]:
        """List the partition folders of a write, or its own folder if it is unpartitioned."""
        return HadoopFolder(self.spark, self.data_path).glob(
            "/".join([write_dir, *self._levels])
        )

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted writes, for a retention job to delete.

        Versions listed under the `pinned` metadata key are still in use.
        """
        in_use = [
            self.current,
            *map(self.numbered, self.current.notes.get("pinned", [])),
        ]
        unused = set(self.folders_in("write=*")).difference(
            *(version.folders for version in in_use)
        )
        return [f"{self.data_path}/{folder}" for folder in sorted(unused)]

    def publish(self, folders: list[str], **notes) -> None:
        """Commit `folders` as the current version, merging `notes` into the existing metadata."""
        version = Version(self.current.number + 1, folders, self.current.notes | notes)
        self._folder.create_text(
            f"{version.number:08d}.json", json.dumps(asdict(version))
        )
        self.current = version

    @cached_property
    def _folder(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/versions")
