"""Apply inserts from the edit feed. Rows are appended as new files; existing ones are not copied."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.model import CONTRACTOR, EMPLOYEE, MATERIAL
from sitebook.operators import counters
from sitebook.operators.edits import FEED_ORDER, INSERT
from sitebook.plans.changes import editing
from sitebook.schema import Table
from sitebook.sources.run import Run
from sitebook.sources.steps import ACCEPTED_PARTITION


def append_material(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new material purchases and return the outcome of each.

    Accepted purchases get consecutive ids in feed order. Rejected ones do not consume an id.
    """
    with Run(
        spark,
        data_dir,
        output_dir,
        "append_material",
        editing.required_tables(MATERIAL),
    ) as run:
        inserted, rejected = _apply_inserts(run, MATERIAL)
    output_columns = ("quantity", "price", "ordered_on", "violations")
    return inserted.selectExpr("change_id", "material_id", *output_columns).unionByName(
        rejected.selectExpr("change_id", *output_columns), allowMissingColumns=True
    )


def onboard_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new employees with generated ids and default payment symbols.

    An insert with company details also creates a contractor row with the same id. If only that row
    is invalid, it goes to "quarantine/contractor" and the employee is still inserted.
    """
    input_tables = [*editing.required_tables(EMPLOYEE), CONTRACTOR]
    with Run(spark, data_dir, output_dir, "onboard_employees", input_tables) as run:
        inserted, rejected = _apply_inserts(run, EMPLOYEE)
        contractors_step = run.write_judged(
            CONTRACTOR.name, editing.validate_contractors(inserted)
        )
        run.extend(CONTRACTOR, contractors_step.partition(ACCEPTED_PARTITION))
    contractor_violations = contractors_step.read().selectExpr(
        "change_id", "violations"
    )
    inserted_outcomes = (
        inserted.selectExpr("change_id", "employee_id", "payment_symbol")
        .join(contractor_violations, "change_id", "left")
        .selectExpr(
            "* EXCEPT (violations)",
            """CASE WHEN violations IS NULL THEN 'employee'
                    WHEN violations = '' THEN 'contractor'
                    ELSE 'contractor_refused'
               END AS outcome""",
            "coalesce(violations, '') AS violations",
        )
    )
    rejected_outcomes = rejected.selectExpr(
        "change_id", "'refused' AS outcome", "violations"
    )
    return inserted_outcomes.unionByName(rejected_outcomes, allowMissingColumns=True)


def _apply_inserts(run: Run, table: Table) -> tuple[DataFrame, DataFrame]:
    """Apply a table's pending inserts; return the inserted rows and the rejected inserts."""
    validated = editing.validate_pending_edits(run.db, table, [INSERT])
    edits = editing.record_edits(run, table, [INSERT], validated)

    def build_new_rows() -> DataFrame:
        supplied_columns = (field.name for field in editing.supplied_fields(table))
        keep_columns = dict.fromkeys([*table.columns, *supplied_columns, *FEED_ORDER])
        inserts = edits.where("accepted").selectExpr(
            *keep_columns, "change_kind", "named", "violations"
        )
        with_ids = counters.assign_ids(run.db, table, inserts, FEED_ORDER)
        with_defaults = editing.fill_defaults(run.db, table, with_ids)
        return with_defaults.selectExpr("*", *table.computed_columns)

    metrics = counters.counter_aggregates(table)
    layout = run.layout(table, appended=True)
    step = run.write(table.name, build_new_rows, measures=metrics, layout=layout)
    run.extend(table, step.data.path)
    counters.advance_counters(run.marks, table, step.measured)
    return step.read(), edits.where("NOT accepted")
