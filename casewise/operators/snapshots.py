"""Versioned table snapshots on plain files.

Parquet folders cannot be updated in place, and overwriting a folder that a plan
still reads deletes the data first. Each new state of a table is therefore written
to a fresh version folder and nothing is ever deleted; Spark's commit writes ``_SUCCESS`` last, and readers take
the highest version that has it. A failed write leaves an incomplete folder that
readers skip, so the previous state stays readable. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from casewise.sources import storage

_PREFIX = "v"


class SnapshotTable:
    """A table whose states are complete, numbered snapshots under ``root``.

    Snapshots are Parquet by default; ``fmt`` and ``options`` choose another file
    format (such as headerless CSV), and ``schema`` is then needed to read one back.
    ``read_options`` replace ``options`` for reading where the two differ.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None,
                 schema=None, read_options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.read_options = self.options if read_options is None else dict(read_options)
        self.schema = schema

    def _load(self, *folders: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.read_options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(list(folders) if len(folders) > 1 else folders[0])

    def _folders(self) -> list[tuple[int, str]]:
        """(version, folder name) of every version folder, complete or not, oldest first (one listing)."""
        found = []
        for name in storage.list_children(self.spark, self.root):
            number = name[len(_PREFIX):].split(".", 1)[0]
            if name.startswith(_PREFIX) and "." in name and number.isdigit():
                found.append((int(number), name))
        return sorted(found)

    def _is_complete(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def _complete_name(self, version: int | None) -> tuple[int, str] | None:
        """The newest complete folder (of ``version`` when given), checking folders newest first."""
        for number, name in reversed(self._folders()):
            if (version is None or number == version) and self._is_complete(name):
                return number, name
        return None

    def _complete(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for number, name in self._folders():
            if self._is_complete(name):
                found[number] = max(found.get(number, name), name)
        return found

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        return sorted(self._complete())

    def latest_version(self) -> int | None:
        found = self._complete_name(None)
        return found[0] if found else None

    def has_version(self, version: int) -> bool:
        return self._complete_name(version) is not None

    def folder(self, version: int | None = None) -> str:
        """The folder holding snapshot ``version`` (default: the newest complete one)."""
        found = self._complete_name(version)
        if found is None:
            which = "" if version is None else f" {version}"
            raise FileNotFoundError(f"no complete snapshot{which} under {self.root}")
        return f"{self.root}/{found[1]}"

    def read(self, version: int | None = None) -> DataFrame:
        """The snapshot ``version``, or the newest complete one."""
        return self._load(self.folder(version))

    def read_all(self) -> DataFrame:
        """Every complete snapshot together, for tables kept as one part per batch."""
        done = self._complete()
        if not done:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        return self._load(*[f"{self.root}/{done[v]}" for v in sorted(done)])

    def read_or(self, empty: DataFrame) -> DataFrame:
        """The newest snapshot, or ``empty`` when none is complete yet."""
        found = self._complete_name(None)
        return self._load(f"{self.root}/{found[1]}") if found else empty

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new complete snapshot and return it, read back from its files.

        With an explicit ``version`` that is already complete the write is skipped,
        which makes a replayed streaming batch harmless.
        """
        if version is None:
            version = max((number for number, _ in self._folders()), default=0) + 1
        else:
            found = self._complete_name(version)
            if found is not None:
                return self._load(f"{self.root}/{found[1]}")
        folder = f"{self.root}/{_PREFIX}{version:010d}.{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").format(self.fmt).options(**self.options).save(folder)
        return self._load(folder)
