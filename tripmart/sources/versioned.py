"""Copy-on-write tables with atomic updates on plain Parquet.

Overwriting a partition deletes its files before the new ones exist, so a failure mid-write loses
rows. Instead, each commit writes the affected partitions to a new version directory, then publishes
a small manifest mapping each partition to its version. Readers never see a partial commit.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripmart.operators.dedup import get_new_records
from tripmart.sources.dated import (
    DateRowCounts,
    repartition_by_date,
    partition_folder,
    count_rows_by_date,
)
from tripmart.sources.locations import Location
from tripmart.sources.tables import read_folders, write_table
from tripmart.workspace import cached

PERIOD = "period"
DATA_FOLDER = "data"
MANIFEST_FOLDER = "manifests"
PENDING_FOLDER = "pending"


class VersionedTable:
    """A table with a unique ``key``, partitioned by the SQL date expression ``period``.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        period: str,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.period = expr(period)

    def pending_folder(self) -> Location:
        """Return the directory for changes waiting to be merged. Each table version has its own."""
        manifest_id, _ = read_latest_manifest(self.root / MANIFEST_FOLDER)
        return self.root / f"{PENDING_FOLDER}/{manifest_id:012d}"

    def read(self, periods: Iterable[date | None] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``periods``. Empty if never written."""
        manifest = read_latest_manifest(self.root / MANIFEST_FOLDER)[1]
        selected = (
            manifest.keys()
            if periods is None
            else manifest.keys() & _folder_names(periods)
        )
        data_path = f"{self.root.path}/{DATA_FOLDER}"
        folders = [f"{data_path}/{manifest[name]}/{name}" for name in sorted(selected)]
        return read_folders(self.spark, folders, self.schema)

    def replace(
        self, df: DataFrame, periods: Iterable[date | None] | None = None
    ) -> None:
        """Overwrite the given periods with ``df``, or the whole table if ``periods`` is None."""
        self._publish(df, count_rows_by_date(df, self.period), periods)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. The key must determine the period."""
        with cached(df.select(self.schema.names)) as updates_df:
            if row_counts := count_rows_by_date(updates_df, self.period):
                unchanged_df = get_new_records(
                    self.read(row_counts.keys()), updates_df, self.key
                )
                self._publish(
                    unchanged_df.union(updates_df), row_counts, row_counts.keys()
                )

    def _publish(
        self,
        df: DataFrame,
        row_counts: DateRowCounts,
        periods: Iterable[date | None] | None,
    ) -> None:
        manifest_id, manifest = read_latest_manifest(self.root / MANIFEST_FOLDER)
        version = uuid.uuid4().hex
        folder = self.root / f"{DATA_FOLDER}/{version}"
        output_df = df.select(*self.schema.names, self.period.alias(PERIOD))
        write_table(
            repartition_by_date(output_df, PERIOD, row_counts, self.key),
            folder.path,
            [PERIOD],
        )

        written = set(folder.folders())
        replaced = (
            written | manifest.keys() if periods is None else _folder_names(periods)
        )
        if written - replaced:
            raise ValueError(
                f"rows lie outside the replaced periods: {sorted(written - replaced)}"
            )
        retained = {
            name: version_id
            for name, version_id in manifest.items()
            if name not in replaced
        }
        manifest_json = json.dumps(
            retained | dict.fromkeys(written, version), indent=1, sort_keys=True
        )
        (self.root / f"{MANIFEST_FOLDER}/{manifest_id + 1:012d}.json").publish_text(
            manifest_json
        )


def expired_paths(spark: SparkSession, path: str) -> list[str]:
    """List the paths that the latest snapshot no longer needs, for a retention job to delete.

    Call this only between writes, as the output of an in-progress write would also be listed.
    """
    root = Location(spark, path)
    manifest_id, manifest = read_latest_manifest(root / MANIFEST_FOLDER)
    if not manifest_id:
        raise ValueError(f"no versioned table at {path}")
    data_dir = root / DATA_FOLDER
    manifest_dir = root / MANIFEST_FOLDER
    expired = [
        f"{data_dir.path}/{version}/{name}"
        for version in data_dir.folders()
        for name in (data_dir / version).folders()
        if manifest.get(name) != version
    ]
    pending = root / PENDING_FOLDER
    expired += [
        f"{pending.path}/{name}"
        for name in pending.folders()
        if int(name) != manifest_id
    ]
    return [
        *expired,
        *(f"{manifest_dir.path}/{name}" for name in manifest_dir.files()[:-1]),
    ]


def read_latest_manifest(manifest_dir: Location) -> tuple[int, dict[str, str]]:
    """Return the latest manifest's sequential ID and contents, or ``(0, {})`` if there is none."""
    filename = manifest_dir.last_match("*.json")
    if filename is None:
        return 0, {}
    return int(filename.removesuffix(".json")), json.loads(
        (manifest_dir / filename).read_text()
    )


def _folder_names(periods: Iterable[date | None]) -> set[str]:
    return {partition_folder(PERIOD, period) for period in periods}
