"""Report storage: one directory per report, overwritten by each run and committed with a receipt (manifest) file."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskline.sources.storage import StoragePath, escape_glob

# Output name for the invalid records that a job rejects.
QUARANTINE = "QUARANTINE"

_RECEIPT_FILE = "_receipt.json"
_RUNS_DIR = "_runs"
_REPORT_FILE_PREFIXES = ("part-", ".part-", "_", "._")

FORMAT_OPTIONS = {
    "parquet": {},
    # RFC 4180 with every value quoted. Spark's defaults would trim values and escape with backslashes.
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


class ReportNotReadyError(Exception):
    """Raised when a report is missing, partially written or from a different run."""


@dataclass(frozen=True)
class Receipt:
    """Manifest that marks a report as fully written and describes its contents."""

    report: str
    as_of: date | None
    n_rows: int
    schema: StructType
    file_format: str
    run_id: str | None = None

    @property
    def n_columns(self) -> int:
        return len(self.schema)

    def to_json(self) -> str:
        return json.dumps(
            {
                "report": self.report,
                "as_of": self.as_of and self.as_of.isoformat(),
                "run_id": self.run_id,
                "n_rows": self.n_rows,
                "n_columns": self.n_columns,
                "file_format": self.file_format,
                "schema": self.schema.jsonValue(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Receipt":
        payload = json.loads(text)
        as_of = payload["as_of"] and date.fromisoformat(payload["as_of"])
        schema = StructType.fromJson(payload["schema"])
        return cls(
            payload["report"],
            as_of,
            payload["n_rows"],
            schema,
            payload["file_format"],
            payload.get("run_id"),
        )


class ReportFolder:
    """A root directory that stores reports by name.

    Overwriting a report deletes its old receipt first and writes the new one last, so a reader that checks
    the receipt never mistakes a stale or partially written report for the current one.

    Related reports are grouped into a run, whose id is published before any of them is written. An instance
    scoped to a run records that id in each receipt and ignores reports that do not carry it.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self._spark = spark
        self._root = StoragePath(spark, root)
        self.run_id = run_id

    def start_run(self, as_of: date | None = None) -> "ReportFolder":
        """Start a new run. Reports from earlier runs are no longer returned as the latest."""
        last_run_id = (self._root / _RUNS_DIR).last_name("r")
        run_id = f"r{int(last_run_id[1:]) + 1 if last_run_id else 1:010d}"
        (self._root / _RUNS_DIR / run_id).publish_text(str(as_of))
        return ReportFolder(self._spark, str(self._root), run_id)

    def latest_run(self, as_of: date | None = None) -> "ReportFolder | None":
        """Return the most recently started run, complete or not; None if there is none or it does not match a given ``as_of``."""
        run_id = (self._root / _RUNS_DIR).last_name("r")
        if run_id is None or (
            as_of and (self._root / _RUNS_DIR / run_id).read_text() != str(as_of)
        ):
            return None
        return ReportFolder(self._spark, str(self._root), run_id)

    def read_run(
        self, names: Iterable[str], as_of: date | None = None
    ) -> dict[str, DataFrame]:
        """Read the named reports from the latest run. Raises ``ReportNotReadyError`` unless all are complete."""
        run = self.latest_run(as_of)
        if run is None:
            raise ReportNotReadyError(
                f"{self._root} holds no current run" + (f" of {as_of}" if as_of else "")
            )
        return {name: run.read(name) for name in names}

    def write(
        self,
        name: str,
        df: DataFrame,
        as_of: date | None = None,
        file_format: str = "parquet",
    ) -> Receipt:
        """Overwrite a report. Sort order is preserved when the part files are read in file name order."""
        folder = self._folder(name)
        n_unexpected = folder.count_entries() - folder.count_entries(
            _REPORT_FILE_PREFIXES
        )
        if n_unexpected:
            raise FileExistsError(
                f"{folder} holds {n_unexpected} entries that are not part of a report"
            )
        df.write.save(
            str(folder), file_format, "overwrite", **FORMAT_OPTIONS[file_format]
        )
        n_rows = self._load(name, df.schema, file_format).count()
        receipt = Receipt(name, as_of, n_rows, df.schema, file_format, self.run_id)
        (folder / _RECEIPT_FILE).publish_text(receipt.to_json())
        return receipt

    def receipt(self, name: str) -> Receipt | None:
        path = self._folder(name) / _RECEIPT_FILE
        receipt = Receipt.from_json(path.read_text()) if path.exists() else None
        return receipt if receipt and self.run_id in (None, receipt.run_id) else None

    def read(self, name: str, as_of: date | None = None) -> DataFrame:
        """Read a complete report. If ``as_of`` is given, the report's run date must match it."""
        receipt = self.receipt(name)
        if receipt is None:
            raise ReportNotReadyError(f"{self._root} holds no complete report {name!r}")
        if as_of and receipt.as_of != as_of:
            raise ReportNotReadyError(
                f"report {name!r} is of {receipt.as_of}, not of {as_of}"
            )
        return self._load(name, receipt.schema, receipt.file_format)

    def _folder(self, name: str) -> StoragePath:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} cannot name a report")
        return self._root / name

    def _load(self, name: str, schema: StructType, file_format: str) -> DataFrame:
        path = escape_glob(f"{self._root}/{name}")
        return self._spark.read.load(
            path, file_format, schema, mode="FAILFAST", **FORMAT_OPTIONS[file_format]
        )
