"""A crash-safe commit protocol for plain Spark output folders.

``mode("overwrite")`` deletes before it writes, and ``mode("append")`` can fail partway through its commit.
Here Spark first writes the new files to a hidden staging folder. A small manifest then records the pending commit.
This library completes any interrupted commit before using the folder again, so it sees every change as atomic.

External readers see a commit partition by partition. New files are added before old ones are removed, so no
partition goes missing, but both versions may be visible for the few being swapped or left mid-swap by a crash.

Replaced files are kept under ``_changes/<label>`` for rollback. Only one job may use a folder at a time.
"""

import json
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from carimbo.sources.filesystem import FileSystem

Writer = Callable[[str], None]

PARALLEL_RENAMES = 16

# A table may be read while a stream writes to it from another thread, and only one thread may apply the commit.
_SWAP_LOCKS = [threading.Lock() for _ in range(64)]


class OutputFolder:
    """An output folder that is updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._changes = f"{self.path}/_changes"
        self._pending = f"{self._changes}/PENDING"

    def names(self) -> list[str]:
        """List the top-level files and partition folders."""
        self.finish_pending()
        return sorted(self._files.names(self.path))

    def is_empty(self) -> bool:
        self.finish_pending()
        return not any(self._files.names(self.path))

    def has_change(self, label: str | None) -> bool:
        """Return whether a change with this label has been committed."""
        self.finish_pending()
        return label is not None and self._files.exists(f"{self._changes}/{label}/DONE")

    def publish(
        self, write_fn: Writer, replacing: Iterable[str] = (), label: str | None = None
    ) -> None:
        """Call ``write_fn`` with a staging path and commit its output in place of the relative paths ``replacing``.

        ``label`` is an idempotency key: publishing again with the same label is a no-op.
        """
        if not self.has_change(label):
            with self.staging() as staging_path:
                write_fn(staging_path)
                self.swap_in(staging_path, replacing, label)

    def replace_all(self, write_fn: Writer) -> None:
        """Overwrite the folder's contents with the output of ``write_fn``."""
        self.publish(write_fn, replacing=self.names())

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new hidden staging path and delete it on exit, unless an interrupted commit still needs it."""
        self.finish_pending()
        staging_path = f"{self._changes}/staged-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            if not self._files.exists(self._pending):
                self._files.remove(staging_path)

    def swap_in(
        self, staging_path: str, replacing: Iterable[str] = (), label: str | None = None
    ) -> None:
        """Commit the files written to a path returned by ``staging``."""
        manifest = {
            "label": label or uuid.uuid4().hex,
            "staged": posixpath.basename(staging_path),
            "replacing": list(replacing),
        }
        self._files.write_text(self._pending, json.dumps(manifest))
        self.finish_pending()

    def finish_pending(self) -> None:
        """Complete the pending commit, if any."""
        with _SWAP_LOCKS[hash(self.path) % len(_SWAP_LOCKS)]:
            if self._files.exists(self._pending):
                self._swap(json.loads(self._files.read_text(self._pending)))

    def _swap(self, manifest: dict) -> None:
        commit_path = f"{self._changes}/{manifest['label']}"
        staging_path = f"{self._changes}/{manifest['staged']}"
        self._files.make_folder(commit_path)
        staged_parts = set(self._files.names(staging_path))
        replaced_by_part = defaultdict(list)
        for name in manifest["replacing"]:
            replaced_by_part[name.partition("/")[0]].append(name)

        def swap_part(part: str) -> None:
            old_paths = replaced_by_part.get(part, [])
            if part in staged_parts:
                old_paths = (
                    self._old_files(part, commit_path)
                    if part in old_paths
                    else old_paths
                )
                self._move_in(f"{staging_path}/{part}", f"{self.path}/{part}")
            self._set_aside(old_paths, f"{commit_path}/replaced")

        with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
            for parts in (staged_parts, replaced_by_part.keys() - staged_parts):
                list(pool.map(swap_part, parts))
        self._files.rename(self._pending, f"{commit_path}/DONE")

    def _old_files(self, partition: str, commit_path: str) -> list[str]:
        """List a partition's pre-commit files. The listing is persisted, as a retry would also see the new files."""
        listing_path = f"{commit_path}/before/{partition}"
        if not self._files.exists(listing_path):
            self._files.write_text(
                listing_path,
                json.dumps(list(self._files.names(f"{self.path}/{partition}"))),
            )
        return [
            f"{partition}/{name}"
            for name in json.loads(self._files.read_text(listing_path))
        ]

    def _set_aside(self, names: list[str], archive_path: str) -> None:
        for parent in {posixpath.dirname(name) for name in names}:
            self._files.make_folder(f"{archive_path}/{parent}")
        for name in names:
            if self._files.exists(f"{self.path}/{name}"):
                self._files.rename(f"{self.path}/{name}", f"{archive_path}/{name}")

    def _move_in(self, source: str, target: str) -> None:
        if not self._files.exists(target):
            self._files.rename(source, target)
        elif self._files.is_folder(source):
            for name in self._files.names(source):
                self._move_in(f"{source}/{name}", f"{target}/{name}")
