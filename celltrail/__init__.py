"""Column-level change reports for versioned tables, on Spark."""

from celltrail.feed import Commit
from celltrail.operators.diff import (
    diff_feed,
    diff_net,
    diff_rows,
    diff_snapshots,
    diff_versions,
)
from celltrail.operators.layouts import (
    changed_only,
    in_reading_order,
    to_long,
    with_run_time,
)
from celltrail.operators.net import endpoints
from celltrail.operators.states import snapshot
from celltrail.plans.reports import (
    report_changes,
    report_snapshots,
    report_stored_version,
    report_table,
)
from celltrail.session import start_session
from celltrail.sources.feeds import Source, read_changes, read_changes_by_path
from celltrail.sources.ranges import RangeError, select_changes
from celltrail.spec import SpecError, TableSpec, load_spec, load_specs

__all__ = [
    "Commit",
    "RangeError",
    "Source",
    "SpecError",
    "TableSpec",
    "changed_only",
    "diff_feed",
    "diff_net",
    "diff_rows",
    "diff_snapshots",
    "diff_versions",
    "endpoints",
    "in_reading_order",
    "load_spec",
    "load_specs",
    "read_changes",
    "read_changes_by_path",
    "report_changes",
    "report_snapshots",
    "report_stored_version",
    "report_table",
    "select_changes",
    "snapshot",
    "start_session",
    "to_long",
    "with_run_time",
]
