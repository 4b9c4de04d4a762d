"""Job configuration: the eleven job arguments, parsed and validated.

The job is driven by string arguments, as a scheduler passes them.  Parsing
rules: booleans are true only for the text ``true`` in any letter case;
paths lose a trailing ``/``; the output format is lower-cased and must be
one of the four supported formats; the partition list is split on commas,
trimmed and lower-cased, and is empty when partitioning is off.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re

# Output formats the writer supports.
OUTPUT_FORMATS = ("json", "parquet", "csv", "orc")

# Time parts that can be derived from the run instant.
TIME_PARTS = ("year", "month", "day", "hour", "minute")

# Bookmark modes: read only new input and advance; read everything;
# read new input without advancing.
BOOKMARK_MODES = ("enable", "disable", "pause")

# Names of the job arguments, in the order the job documents them.
ARGUMENT_NAMES = (
    "input_database",
    "input_table_prefix",
    "output_bucket",
    "output_path",
    "output_format",
    "enable_quality_checks",
    "quality_report_path",
    "bad_data_path",
    "filter_bad_data",
    "enable_partitioning",
    "partition_columns",
)


def parse_bool(text: str | bool | None) -> bool:
    """True only for the text 'true', in any letter case."""
    if isinstance(text, bool):
        return text
    return str(text or "").strip().lower() == "true"


def parse_partition_list(text: str | None, enabled: bool = True) -> tuple[str, ...]:
    """Split a comma list of partition names, trimming and lower-casing each."""
    if not enabled or text is None:
        return ()
    return tuple(part.strip().lower() for part in str(text).split(",") if part.strip())


def run_suffix(run_id: str) -> str:
    """Suffix of report names: the text after the first '_' of the run id."""
    return run_id.split("_", 1)[1] if "_" in run_id else run_id


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def default_run_id(at: dt.datetime | None = None) -> str:
    at = at or utc_now()
    return "manual_" + at.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


@dataclasses.dataclass(frozen=True)
class EtlConfig:
    """Everything one ETL run needs, already parsed."""

    input_database: str = "default"
    input_table_prefix: str = "raw_"
    output_root: str = ""
    output_path: str = "processed"
    output_format: str = "parquet"
    enable_quality_checks: bool = True
    quality_report_path: str = "quality-reports"
    bad_data_path: str = "bad-data"
    filter_bad_data: bool = True
    enable_partitioning: bool = True
    partition_columns: tuple[str, ...] = ("year", "month", "day")
    run_id: str = ""
    bookmark: str = "disable"

    def __post_init__(self) -> None:
        fmt = self.output_format.strip().lower()
        if fmt not in OUTPUT_FORMATS:
            raise ValueError(f"unsupported output format {self.output_format!r}; use one of {OUTPUT_FORMATS}")
        object.__setattr__(self, "output_format", fmt)
        if self.bookmark not in BOOKMARK_MODES:
            raise ValueError(f"unknown bookmark mode {self.bookmark!r}; use one of {BOOKMARK_MODES}")
        for name in ("output_root", "output_path", "quality_report_path", "bad_data_path"):
            object.__setattr__(self, name, getattr(self, name).rstrip("/"))
        parts = tuple(p.strip().lower() for p in self.partition_columns) if self.enable_partitioning else ()
        object.__setattr__(self, "partition_columns", parts)
        if not self.run_id:
            object.__setattr__(self, "run_id", default_run_id())

    @classmethod
    def from_arguments(cls, args: dict[str, str], run_id: str | None = None,
                       bookmark: str = "disable") -> "EtlConfig":
        """Build a config from the eleven string arguments of the job."""
        missing = [name for name in ARGUMENT_NAMES if name not in args]
        if missing:
            raise ValueError(f"missing job arguments: {missing}")
        fmt = str(args["output_format"]).strip().lower()
        if fmt not in OUTPUT_FORMATS:
            raise ValueError(f"unsupported output format {args['output_format']!r}; use one of {OUTPUT_FORMATS}")
        partitioning = parse_bool(args["enable_partitioning"])
        return cls(
            input_database=args["input_database"],
            input_table_prefix=args["input_table_prefix"],
            output_root=args["output_bucket"],
            output_path=args["output_path"],
            output_format=fmt,
            enable_quality_checks=parse_bool(args["enable_quality_checks"]),
            quality_report_path=args["quality_report_path"],
            bad_data_path=args["bad_data_path"],
            filter_bad_data=parse_bool(args["filter_bad_data"]),
            enable_partitioning=partitioning,
            partition_columns=parse_partition_list(args["partition_columns"], partitioning),
            run_id=run_id or default_run_id(),
            bookmark=bookmark,
        )

    @property
    def suffix(self) -> str:
        return run_suffix(self.run_id)

    def _under_root(self, sub: str) -> str:
        root = self.output_root.rstrip("/")
        return f"{root}/{sub}" if sub else root

    def output_dir(self, table: str) -> str:
        return f"{self._under_root(self.output_path)}/{table}"

    def quarantine_dir(self, table: str) -> str:
        return f"{self._under_root(self.bad_data_path)}/{table}"

    def report_dir(self, table: str) -> str:
        return f"{self._under_root(self.quality_report_path)}/{table}_{self.suffix}.json"

    def bookmark_dir(self, table: str) -> str:
        return f"{self._under_root('bookmarks')}/{table}"

    @property
    def outputs_root(self) -> str:
        return self._under_root(self.output_path)

    def replace(self, **changes) -> "EtlConfig":
        return dataclasses.replace(self, **changes)


_SAFE_NAME = re.compile(r"[^a-z0-9_]")


def table_name_for(source: str, prefix: str = "raw_") -> str:
    """Table name of a landed source: prefix plus the lower-cased name, other characters as '_'."""
    return prefix + _SAFE_NAME.sub("_", source.lower())
