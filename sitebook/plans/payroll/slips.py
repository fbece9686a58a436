"""Incremental payslip rewrites that leave unaffected months untouched."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sitebook.model import PAYSLIP
from sitebook.sources.database import uniqueness_marker
from sitebook.sources.rewrites import (
    RewriteResult,
    Transform,
    rewrite_affected_files,
    make_key_filter,
)
from sitebook.sources.run import Run


def rewrite_payslips(
    run: Run,
    keys: DataFrame,
    transform: Transform,
    metrics: Mapping[str, str] | None = None,
) -> RewriteResult:
    """Run `rewrite_affected_files` on the payslips matching `keys`, leaving one row per key.

    If the table is not known to be unique, as in a raw extract, it is deduplicated and rewritten
    in full once, keeping the row that sorts first for each key. After that, or after a load, only
    the files containing matching payslips are rewritten.
    """
    if run.db.is_unique(PAYSLIP.name):
        return rewrite_affected_files(
            run, PAYSLIP, make_key_filter(PAYSLIP, keys), transform, metrics
        )
    run.marks[uniqueness_marker(PAYSLIP.name)] = True
    return rewrite_affected_files(
        run, PAYSLIP, None, lambda _: transform(run.db.records(PAYSLIP.name)), metrics
    )
