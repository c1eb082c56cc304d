"""A table kept as numbered versions, of which only the newest few stay on disk.

A version is written to a new folder. One that only changes some partitions of the
version before it writes just those, and both share the folders of the others. A
small list says which versions exist; it is replaced as a whole after the new
version is complete, so readers never see half a version, and a run that stops
leaves the last one readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import write_parquet

LIST = "version int, label string, folders map<string, string>"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null


class VersionedTable:
    """The versions under ``path``; ``keep`` of them stay after each publication.

    Folders are deleted only if this object wrote them: expired versions, and what
    a failed publication left. Those of earlier processes leave the list but stay on
    disk, for whoever runs the storage to remove.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path, keep
        self._written: dict[str, set[str]] = {}  # folders that versions use, by the folder written

    def _lists(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{LIST}, revision int").parquet(f"{self.path}/versions")
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _published(self) -> list[tuple[int, str, dict[str, str] | None]]:
        """Number, label and folders of every version so far, oldest first; expired ones have no folders."""
        lists = self._lists()
        last = None if lists is None else lists.agg(F.max("revision")).first()[0]
        rows = [] if last is None else lists.filter(F.col("revision") == last).orderBy("version").collect()
        return [(r["version"], r["label"], r["folders"]) for r in rows]

    def versions(self) -> list[tuple[int, str, dict[str, str]]]:
        """Number, label and folders (by partition) of each version that exists, oldest first."""
        return [v for v in self._published() if v[2] is not None]

    def read(self, version: int | None = None) -> DataFrame:
        """One version of the table, the newest by default."""
        folders = {number: folders for number, _, folders in self.versions()}
        return self.spark.read.parquet(*folders[max(folders) if version is None else version].values())

    def publish(self, df: DataFrame, label: str, partition_by: str | None = None) -> bool:
        """Write ``df`` as the next version, unless one was published with this ``label`` before."""
        before = self._published()
        if any(known == label for _, known, _ in before):
            return False
        folder = self._new_folder()
        write_parquet(df, folder, partition_by)
        self._list(before, label, {"": folder})
        return True

    def publish_changes(self, added: DataFrame, replaced: DataFrame, label: str, partition_by: str) -> bool:
        """Publish the last version without the rows ``replaced`` and with those ``added``.

        ``replaced`` has the key columns of the rows to leave out and, as
        ``partition_by``, where they are. Earlier versions must come from this method too.
        """
        before = self._published()
        if any(known == label for _, known, _ in before):
            return False
        last = (before[-1][2] if before else None) or {}
        folder = self._new_folder()
        write_parquet(added.withColumn("part", F.col(partition_by)), folder, "part")
        changed = self._parts(folder) | {r[0] or NO_VALUE for r in replaced.select(partition_by).distinct().collect()}
        if old := [last[part] for part in changed if part in last]:
            gone = replaced.drop(partition_by)
            gone = gone.select([F.col(c).alias(f"_{c}") for c in gone.columns])
            rows = self.spark.read.parquet(*old)
            same = [F.col(c[1:]).eqNullSafe(F.col(c)) for c in gone.columns]
            rows.join(gone, same, "left_anti").withColumn("part", F.col(partition_by)).write.mode("append").partitionBy("part").parquet(folder)
        new = {part: f"{folder}/part={part}" for part in self._parts(folder)}
        self._written[folder] = set(new.values())
        self._list(before, label, {part: place for part, place in last.items() if part not in changed} | new)
        return True

    def _new_folder(self) -> str:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        self._written[folder] = {folder}
        return folder

    def _parts(self, folder: str) -> set[str]:
        return {r[0] or NO_VALUE for r in self.spark.read.schema("part string").parquet(folder).distinct().collect()}

    def _list(self, before: list, label: str, folders: dict[str, str]) -> None:
        """Make the version current and delete what no version uses any more."""
        number = before[-1][0] + 1 if before else 1
        rows = [*before, (number, label, folders)]
        left = [(n, name, None) for n, name, _ in rows[:-self.keep]] + rows[-self.keep:]
        current = f"{self.path}/versions/revision={number}"
        self.spark.createDataFrame(left, LIST).coalesce(1).write.mode("overwrite").parquet(current)
        self._remove_unused({current, *(place for _, _, places in left for place in (places or {}).values())})
        self._written[current] = {current}

    def _remove_unused(self, used: set[str]) -> None:
        from pyarrow import fs

        for folder, places in list(self._written.items()):
            left = places & used
            for unused in places - used if left else [folder]:
                store, place = fs.FileSystem.from_uri(unused)
                if store.get_file_info(place).type != fs.FileType.NotFound:
                    store.delete_dir(place)
            self._written[folder] = left
            if not left:
                del self._written[folder]
