"""Rotating table copies that keep a table readable while it is rewritten.

A table is split into buckets, each of which rotates through a fixed number of copy folders. A
manifest, written last, records the active copies. A rewrite therefore writes its rows once, commits
atomically, and leaves a reader's files intact until the rotation reuses their folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from tillhouse.sources.files import Folder

BUCKET, COPY = "key_bucket", "copy"


@dataclass(frozen=True)
class TableManifest:
    """A table version: each bucket's active copy, the non-empty buckets and the data's origin."""

    number: int = 0
    copies: Mapping[str, int] = field(default_factory=dict)
    filled: Sequence[str] = ()
    origin: str | None = None


class TableCopies:
    """A snapshot of the rotating copies of table ``name``, loaded from its latest manifest."""

    def __init__(self, folder: Folder, name: str, copies: int) -> None:
        self._folder = folder
        self._name = name
        self._copies = copies
        manifest_paths = folder.matches(f"{self._path('*', '*')}/_edition-*.json")
        latest_path = max(
            manifest_paths, key=lambda path: path.rpartition("/")[2], default=None
        )
        self.edition = (
            TableManifest(**json.loads(folder.read_text(latest_path)))
            if latest_path
            else TableManifest()
        )

    def current(self, buckets: Iterable[str] | None = None) -> list[str]:
        """Return the active folder of each non-empty bucket, optionally limited to ``buckets``."""
        requested_buckets = set(self.edition.filled if buckets is None else buckets)
        return [
            self._path(b, self.edition.copies[b])
            for b in self.edition.filled
            if b in requested_buckets
        ]

    @contextmanager
    def next_edition(
        self, buckets: Iterable[str], origin: str | None
    ) -> Iterator[dict[str, int]]:
        """Yield the copy to overwrite for each bucket, then commit a new manifest on success."""
        old_manifest, folder = self.edition, self._folder
        next_copies = {
            bucket: (old_manifest.copies.get(bucket, -1) + 1) % self._copies
            for bucket in buckets
        }
        target_paths = {
            bucket: self._path(bucket, copy) for bucket, copy in next_copies.items()
        }
        # An overwrite skips partitions with no new rows, so their stale marker stays in place.
        for path in self._unmarked() & set(target_paths.values()):
            folder.create_text(f"{path}/_stale", "")
        yield next_copies
        written_paths = self._unmarked()
        non_empty_buckets = {*old_manifest.filled} - {*next_copies} | {
            b for b, path in target_paths.items() if path in written_paths
        }
        new_manifest = TableManifest(
            old_manifest.number + 1,
            {**old_manifest.copies, **next_copies},
            sorted(non_empty_buckets),
            origin,
        )
        folder.create_text(
            f"{min(target_paths.values())}/_edition-{new_manifest.number:012d}.json",
            json.dumps(asdict(new_manifest)),
        )

    def _unmarked(self) -> set[str]:
        copy_pattern = self._path("*", "*")
        stale_paths = {
            path.rpartition("/")[0]
            for path in self._folder.matches(f"{copy_pattern}/_stale")
        }
        return set(self._folder.matches(copy_pattern)) - stale_paths

    def _path(self, bucket: str, copy: int | str) -> str:
        return f"{self._name}/{BUCKET}={bucket}/{COPY}={copy}"
