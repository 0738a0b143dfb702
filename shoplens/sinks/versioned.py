"""A table kept as numbered versions, for idempotent merges without a table format.

Each merge writes the whole new state as folder ``v=<n>`` and then a small
manifest ``v=<n>.json`` naming the batch keys it has absorbed. Readers take the
highest version whose manifest exists, so a merge stopped half way is
invisible, and a batch whose keys are already in the manifest is skipped, so a
rerun leaves the table unchanged. Older versions are left for the operator's
retention policy.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from shoplens.sinks.files import list_names, read_text_file, write_text_file

_MANIFEST = re.compile(r"^v=(\d+)\.json$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self, below: int | None = None) -> int | None:
        versions = [int(m.group(1)) for n in list_names(self.spark, self.root) if (m := _MANIFEST.match(n))]
        if below is not None:
            versions = [v for v in versions if v < below]
        return max(versions) if versions else None

    def applied(self, version: int | None = None) -> list[str]:
        v = self.latest_version() if version is None else version
        if v is None:
            return []
        text = read_text_file(self.spark, f"{self.root}/v={v}.json")
        return json.loads(text)["applied"] if text else []

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}/{part}")

    def commit(self, parts: dict[str, DataFrame], applied: list[str], version: int) -> None:
        """Writes every part of the new state, then the manifest that makes it visible.

        A version that is visible already is left as it is, so a replay can't disturb its readers.
        """
        if read_text_file(self.spark, f"{self.root}/v={version}.json") is not None:
            return
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self.root}/v={version}/{name}")
        write_text_file(self.spark, f"{self.root}/v={version}.json", json.dumps({"applied": sorted(applied)}))
