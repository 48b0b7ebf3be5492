"""Atomically replace tables of a published star schema.

A table is initially stored in a folder named after it. To avoid affecting readers, a job writes its
tables to a staging folder instead, then publishes a small manifest that points to them.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tripmart.sources.locations import Location
from tripmart.sources.versioned import read_latest_manifest

STAGING_FOLDER = "_editions"
MANIFEST_FOLDER = "_manifests"


class Edition:
    """A point-in-time view of the table locations for the mart in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)
        self.number, self.homes = read_latest_manifest(self.root / MANIFEST_FOLDER)

    def path(self, table: str) -> str:
        """Return the path of a table in this snapshot."""
        return f"{self.root.path}/{self.homes.get(table, table)}"

    def draft(self, name: str | None = None) -> str:
        """Return a staging path whose tables are invisible to readers until published."""
        return f"{self.root.path}/{STAGING_FOLDER}/{name or uuid.uuid4().hex}"

    def publish(self, staging_path: str, tables: Iterable[str]) -> None:
        """Commit the staged ``tables`` as the next snapshot. Fails if another job commits first."""
        relative_path = staging_path.removeprefix(f"{self.root.path}/")
        table_paths = self.homes | {
            table: f"{relative_path}/{table}" for table in tables
        }
        if table_paths != self.homes:
            manifest = self.root / f"{MANIFEST_FOLDER}/{self.number + 1:012d}.json"
            manifest.publish_text(json.dumps(table_paths, indent=1, sort_keys=True))

    def expired_paths(self) -> list[str]:
        """List superseded and abandoned staged table paths. Call only while no job is writing."""
        staging_root = self.root / STAGING_FOLDER
        stored_paths = [name for name in self.root.folders() if name in self.homes] + [
            f"{STAGING_FOLDER}/{staging_name}/{table}"
            for staging_name in staging_root.folders()
            for table in (staging_root / staging_name).folders()
        ]
        return [
            f"{self.root.path}/{path}"
            for path in stored_paths
            if path not in self.homes.values()
        ]
