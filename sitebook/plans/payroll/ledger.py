"""Ledger of all transfers sent to the bank.

The ledger consists of the `outcome=pay` partitions, one per payment run, registered as datasets.
Every job output inherits them from its input. A new extract has no ledger, so it must inherit one
explicitly from an earlier run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sitebook.operators.joins import no_rows
from sitebook.sources.database import Database
from sitebook.sources.run import Run

_LEDGER_PREFIX = "issued_transfers/"
_PAYSLIP_KEY_SCHEMA = "employee_id bigint, pay_month date"


def register_transfers(run: Run, path: str, schema: StructType) -> None:
    """Add a directory of transfers to the ledger, unless it is already registered."""
    if path not in (paths := _paths(run)):
        run.list_dataset(f"{_LEDGER_PREFIX}{len(paths) + 1}", path, schema)


def inherit_ledger(run: Run, source_db: Database) -> None:
    """Merge the ledger entries of `source_db` into this run's ledger."""
    for name, entry in source_db.datasets.items():
        if name.startswith(_LEDGER_PREFIX):
            register_transfers(run, entry["path"], StructType.fromJson(entry["schema"]))


def paid_payslip_keys(run: Run) -> DataFrame:
    """Return the distinct keys of the payslips in the ledger."""
    if not (paths := _paths(run)):
        return no_rows(run.spark, _PAYSLIP_KEY_SCHEMA)
    return (
        run.spark.read.schema(_PAYSLIP_KEY_SCHEMA)
        .parquet(*paths, recursiveFileLookup=True)
        .distinct()
    )


def _paths(run: Run) -> list[str]:
    return [
        entry["path"]
        for name, entry in run.datasets.items()
        if name.startswith(_LEDGER_PREFIX)
    ]
