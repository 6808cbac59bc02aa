"""Atomic, versioned publishing of tables and models.

Each write goes to a new numbered folder and is committed with an empty marker file. Readers use the
latest committed version, so they never see a partial write, a failed job leaves the previous
version intact, and a job can overwrite a table it is reading. Nothing is renamed or deleted, which
also suits object stores. Each table or model supports only one writer at a time.

A version can store metadata in ``notes``. A derived artifact records the version of its ``source``
there, so readers can detect when it is stale.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ranking import last_per_key
from reelmill.operators.skew import salted_join
from reelmill.sources.folders import Folder

MAX_PATCHES = 16
# Compact patches into the base table only once they reach this fraction of its size.
REWRITE_SHARE = 0.25
MAX_BROADCAST_PATCH_BYTES = 16 << 20

_MARKER = "_PUBLISHED"
_VERSION = re.compile(r"\d{10}-(whole|merged|patch)")
_NOTES = "_notes.json"

Validator = Callable[[DataFrame], None]


class VersionedArtifact:
    """A table or model stored as a sequence of versions."""

    def __init__(self, home: Folder):
        self.home = home

    def _version_names(self) -> list[str]:
        return [name for name in self.home.names() if _VERSION.fullmatch(name)]

    def live_versions(self) -> list[Folder]:
        """Return the latest full snapshot and the patches that still apply to it, oldest first."""
        live = []
        accepted_kinds = ("whole", "merged", "patch")
        for name in reversed(self._version_names()):
            if name.endswith(accepted_kinds) and (self.home / name / _MARKER).exists():
                live.insert(0, self.home / name)
                if name.endswith("whole"):
                    break
                if name.endswith("merged"):
                    accepted_kinds = ("whole",)
        return live

    def superseded_versions(self) -> list[Folder]:
        """Return the versions that no new reader will open, for a retention policy to expire."""
        live = self.live_versions()
        versions = [self.home / name for name in self._version_names()]
        return (
            [v for v in versions[: versions.index(live[-1])] if v not in live]
            if live
            else []
        )

    def exists(self) -> bool:
        return bool(self.live_versions())

    def current(self) -> Folder:
        """Return the folder of the latest committed version."""
        return self._require_live()[-1]

    def version(self) -> str | None:
        """Return the current version id, which changes on every write, or None if unpublished."""
        live = self.live_versions()
        return "/".join(live[-1].path.split("/")[-2:]) if live else None

    def notes(self) -> dict:
        """Return the metadata stored with the latest version."""
        live = self.live_versions()
        return (
            live[-1].read_json(_NOTES) if live and (live[-1] / _NOTES).exists() else {}
        )

    def stems_from(self, source: str | None) -> bool:
        """Return whether the artifact exists and was derived from the given source version."""
        return source is not None and self.notes().get("source") == source

    def _require_live(self) -> list[Folder]:
        live = self.live_versions()
        if not live:
            raise FileNotFoundError(f"Nothing has been published at {self.home.path}")
        return live

    @contextmanager
    def new_version(self, kind: str = "whole", **metadata) -> Iterator[Folder]:
        """Yield a new version folder and commit it if the block exits without an error."""
        version_numbers = [
            int(name.partition("-")[0]) for name in self._version_names()
        ]
        folder = self.home / f"{max(version_numbers, default=0) + 1:010d}-{kind}"
        yield folder
        if metadata:
            folder.write_json(_NOTES, metadata)
        folder.touch(_MARKER)


class VersionedTable(VersionedArtifact):
    """A versioned Parquet table that supports upserts when given a ``key``."""

    def __init__(self, home: Folder, key: str | None = None):
        super().__init__(home)
        self.key = key

    def read(self) -> DataFrame:
        base, *patches = self._require_live()
        base_df = base.read_rows("rows")
        if not patches:
            return base_df
        updates_df = self._merged(patches)
        keys_df = updates_df.select(self.key)
        if sum(patch.size() for patch in patches) <= MAX_BROADCAST_PATCH_BYTES:
            unchanged_df = base_df.join(F.broadcast(keys_df), self.key, "left_anti")
        else:
            # Salt against skew: before its first upsert, a table may have many duplicate/null keys.
            unchanged_df = salted_join(
                base_df, keys_df, [self.key], F.struct("*"), "left_anti"
            )
        return unchanged_df.unionByName(updates_df).select(*base_df.columns)

    def replace(
        self, df: DataFrame, validator: Validator | None = None, **metadata
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files.

        ``validator`` runs on the written data before the commit and can reject it by raising.
        """
        return self._write(df, "whole", metadata, validator)

    def upsert(self, df: DataFrame, **metadata) -> None:
        """Insert rows, replacing existing rows with the same key. Keys in ``df`` must be unique.

        Only the given rows are written. To limit merge-on-read cost, ``MAX_PATCHES`` patches are
        compacted into one, or into the base table if they are large relative to it.
        """
        if self.key is None:
            raise ValueError(f"{self.home.path} has no key to upsert by")
        self._write(df, "patch" if self.exists() else "whole", metadata)
        base, *patches = self.live_versions()
        if len(patches) < MAX_PATCHES:
            return
        if sum(patch.size() for patch in patches) >= REWRITE_SHARE * base.size():
            self._write(self.read(), "whole", metadata)
        else:
            self._write(self._merged(patches), "merged", metadata)

    def _merged(self, patches: list[Folder]) -> DataFrame:
        """Return the latest row for each key across the given patches."""
        patch_dfs = (patch.read_rows("rows") for patch in patches)
        indexed_dfs = (
            df.withColumn("patch", F.lit(index)) for index, df in enumerate(patch_dfs)
        )
        updates_df = reduce(DataFrame.unionByName, indexed_dfs)
        return last_per_key(updates_df, [self.key], ["patch"]).drop("patch")

    def _write(
        self,
        df: DataFrame,
        kind: str,
        metadata: dict,
        validator: Validator | None = None,
    ) -> DataFrame:
        with self.new_version(kind, **metadata) as folder:
            written_df = folder.write_rows("rows", df)
            if validator:
                validator(written_df)
        return written_df
