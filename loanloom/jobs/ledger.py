"""Persistent stage status tracking, so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import files

log = logging.getLogger(__name__)

PENDING = "pending"
RUNNING = "running"
DONE = "done"
FAILED = "failed"


@dataclass(frozen=True)
class StageStatusStore:
    """Store each stage's status and row count in its own JSON file under ``folder``."""

    spark: SparkSession
    folder: str

    def record(
        self,
        stage: str,
        status: str,
        n_rows: int | None = None,
        error: str | None = None,
    ) -> None:
        """Overwrite the status entry for ``stage``."""
        entry = {"stage": stage, "status": status, "n_rows": n_rows, "error": error}
        entry["recorded_at"] = datetime.now(UTC).isoformat()
        files.write_text(self.spark, self._file(stage), json.dumps(entry))

    def is_done(self, stage: str) -> bool:
        """Check whether the stage completed. A missing or partially written entry counts as incomplete."""
        try:
            return (
                json.loads(files.read_text(self.spark, self._file(stage), default=""))[
                    "status"
                ]
                == DONE
            )
        except json.JSONDecodeError:
            return False

    def run(self, stage: str, action: Callable[[], int]) -> None:
        """Run ``action``, which returns a row count, unless the stage has already completed."""
        if self.is_done(stage):
            log.info("Stage %s is done already", stage)
            return
        self.record(stage, RUNNING)
        try:
            self.record(stage, DONE, action())
        except Exception as error:
            self.record(stage, FAILED, error=f"{type(error).__name__}: {error}")
            raise

    def reset(self) -> None:
        """Mark every recorded stage as pending."""
        for path in files.glob(self.spark, self.folder, "*.json"):
            self.record(path.rpartition("/")[2].removesuffix(".json"), PENDING)

    def entries(self) -> DataFrame:
        """Return all entries as a DataFrame with one row per stage."""
        schema = "stage string, status string, n_rows bigint, error string, recorded_at timestamp"
        return self.spark.read.json(self.folder, schema)

    def _file(self, stage: str) -> str:
        return f"{self.folder}/{stage}.json"
