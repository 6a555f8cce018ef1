"""Publish output directories on any file system that Spark can write to.

Output is written to a hidden staging directory and then renamed, so it becomes visible atomically.
Published output is never overwritten or deleted: a job either publishes the next numbered version,
or swaps in new subdirectories and moves the old ones to a hidden directory.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_STAGING = "_staging"
_PENDING = "_pending"
_RETIRED = "_retired"
_VISIBLE_GLOB = "[!_.]*"
_VERSION_DIGITS = 6
_UNCHANGED = -1


@dataclass(frozen=True)
class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers other than Spark."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> "Folder":
        """Create the directory and its parents if the path does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            fs.mkdirs(path)
        return self

    def children(self, pattern: str = _VISIBLE_GLOB) -> list["Folder"]:
        """List entries matching a glob, sorted by name. Defaults to all non-hidden entries."""
        fs, path = (self / pattern)._locate()
        names = sorted(
            status.getPath().getName() for status in fs.globStatus(path) or ()
        )
        return [self / name for name in names]

    def move_to(self, target: "Folder") -> None:
        """Rename staged output to ``target``, which must not already exist."""
        fs, source = self._locate()
        _, destination = target._locate()
        if fs.exists(destination):
            raise FileExistsError(f"another writer has published {target.path}")
        if not fs.exists(destination.getParent()):
            fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def merge_into(self, target: "Folder") -> None:
        """Move uniquely named staged files into ``target``, in a single rename if it is new."""
        if not target.exists():
            return self.move_to(target)
        fs, glob_path = (self / _VISIBLE_GLOB)._locate()
        _, destination = target._locate()
        for status in fs.globStatus(glob_path):
            if not fs.rename(status.getPath(), destination):
                raise OSError(f"could not move {status.getPath()} to {target.path}")

    def date_in_name_order(self) -> None:
        """Touch the files in name order, 1 ms apart, since file streams read the oldest first."""
        for file in self.children():
            fs, path = file._locate()
            fs.setTimes(path, time.time_ns() // 1_000_000, _UNCHANGED)
            time.sleep(0.001)

    def stage(self, write_fn: Callable[[str], None]) -> "Folder":
        """Call ``write_fn`` with a new hidden staging subdirectory and return that directory."""
        staging_dir = self / _STAGING / uuid.uuid4().hex
        write_fn(staging_dir.path)
        return staging_dir

    @contextmanager
    def temporary(self, name: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory and delete it recursively on exit."""
        temp_dir = (self / f"{name}-{uuid.uuid4().hex}").create()
        try:
            yield temp_dir
        finally:
            fs, path = temp_dir._locate()
            fs.delete(path, True)

    def swap(self, staging_dir: "Folder") -> None:
        """Replace subdirectories with staged ones of the same name; empty ones act as deletes.

        A single rename commits the swap. If the job stops after that, ``entries`` already reflects
        the result, and the next run completes the swap.
        """
        self.finish_swap()
        staging_dir.move_to(self / _PENDING)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete any pending swap. Writers call this before inspecting the directory."""
        pending_dir = self / _PENDING
        retired_dir = self / _RETIRED / uuid.uuid4().hex
        if pending_dir.exists():
            for new_dir in pending_dir.children():
                if (live_dir := self / new_dir.name).exists() and new_dir.exists():
                    live_dir.move_to(retired_dir / new_dir.name)
                if new_dir.children():
                    new_dir.move_to(live_dir)
            pending_dir.move_to(retired_dir / _PENDING)

    def entries(self, pattern: str = _VISIBLE_GLOB) -> dict["Folder", list["Folder"]]:
        """List children as if any pending swap had completed, grouped by their current parent."""
        pending = (self / _PENDING).children(pattern)
        replaced_names = {entry.name for entry in pending}
        unchanged = [
            entry
            for entry in self.children(pattern)
            if entry.name not in replaced_names
        ]
        return {self: unchanged, self / _PENDING: pending}

    def is_swapping(self, name: str = "") -> bool:
        """Return whether a swap is committed but incomplete, optionally for one subdirectory."""
        return (self / _PENDING / name).exists()

    def versions(self) -> list["Folder"]:
        """List the published versions, oldest first."""
        return self.children("v" + "[0-9]" * _VERSION_DIGITS)

    def current(self) -> "Folder":
        """Return the latest version, or this directory if it has no versions."""
        return (self.versions() or [self])[-1]

    def next_version(self) -> "Folder":
        """Return the path for the next version."""
        versions = self.versions()
        version_no = parse_version_number(versions[-1]) + 1 if versions else 1
        return self / f"v{version_no:0{_VERSION_DIGITS}d}"

    def replace(self, write_fn: Callable[[str], None]) -> "Folder":
        """Publish the output of ``write_fn`` as the next version and return its directory."""
        version_dir = self.next_version()
        self.stage(write_fn).move_to(version_dir)
        return version_dir

    def superseded(self) -> list["Folder"]:
        """List paths replaced by swaps or newer versions. New readers will not open them."""
        latest = self.versions()[-1:]
        older = (
            [entry for entry in self.children() if entry not in latest]
            if latest
            else []
        )
        return older + (self / _RETIRED).children()


def parse_version_number(version_dir: Folder) -> int:
    """Parse the 1-based version number from a version directory's name."""
    return int(version_dir.name.removeprefix("v"))


def new_commit_id(prefix: str) -> str:
    """Generate a unique commit ID for a batch job's write."""
    return f"{prefix}-{uuid.uuid4().hex}"
