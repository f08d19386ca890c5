"""Atomic, versioned writes to a plain folder.

Each write goes to a new subfolder and is committed by creating an empty marker file. No file is
renamed, overwritten or deleted, so this is safe on object stores, readers never see partial
writes, and interrupted writes are ignored. Concurrent writers to one folder are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from arbortally.filesystem import Location


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    label: str
    """Idempotency key identifying the version's input, so the same input is not applied twice."""


class VersionStore:
    """Tracks the committed versions under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = Location(spark, folder)
        self._markers = self._root / "_versions"
        self._known: list[Version] = []

    def finished(self) -> list[Version]:
        """Return committed versions, oldest first. Markers are immutable, so they are cached."""
        while marker_names := self._markers.names(
            f"{self._next_prefix()}-*" if self._known else "*"
        ):
            for number, write_id, label in (
                name.split("-", 2) for name in marker_names
            ):
                path = f"{self._root.path}/{number}-{write_id}"
                self._known.append(Version(int(number), path, unquote(label)))
        return list(self._known)

    def has(self, label: str) -> bool:
        """Return whether a committed version has this label. An empty label never matches."""
        return bool(label) and any(
            version.label == label for version in self.finished()
        )

    def past_folders(self) -> list[str]:
        """List the folders of committed versions and the interrupted writes they superseded."""
        self.finished()
        folder_names = [
            name for name in self._root.names("[0-9]*-*") if name < self._next_prefix()
        ]
        return [f"{self._root.path}/{name}" for name in folder_names]

    @contextmanager
    def add(self, label: str = "") -> Iterator[Version]:
        """Yield the next version to write to, and commit it only if the block succeeds."""
        initial_versions = self.finished()
        number = self._next_prefix()
        folder_name = f"{number}-{uuid.uuid4().hex}"
        yield Version(int(number), f"{self._root.path}/{folder_name}", label)
        if self.finished() != initial_versions:
            raise RuntimeError(
                f"another job wrote to {self._root.path} meanwhile; run this again"
            )
        (self._markers / f"{folder_name}-{quote(label, safe='')}").create_empty()

    def _next_prefix(self) -> str:
        number = self._known[-1].number + 1 if self._known else 0
        return f"{number:010d}"
