"""Read-only checks on the edit feed."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.conversions import parse_as
from sitebook.functions.sql import total
from sitebook.model import EDITABLE_TABLES
from sitebook.operators.edits import (
    IS_INSERT,
    IS_UPDATE,
    add_supplied_fields,
    supplied_text,
)
from sitebook.operators.joins import lookup_join
from sitebook.schema import Field
from sitebook.sources.database import Database


def convert_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each numeric and date literal in an insert or update to its column's type.

    `outcome` is 'ok', 'null' for null or empty text, or 'failed'. Sizes and ranges are not
    checked here.
    """
    fields_by_table = {
        t.name: [field for field in t.value_fields if not field.is_text]
        for t in EDITABLE_TABLES
    }
    fields = list(
        dict.fromkeys(
            field for table_fields in fields_by_table.values() for field in table_fields
        )
    )
    column_cases = " ".join(
        f"WHEN '{name}' THEN array({', '.join(repr(field.name) for field in table_fields)})"
        for name, table_fields in fields_by_table.items()
    )
    edits = Database(spark, data_dir)["record_change"].where(
        f"{IS_INSERT} OR {IS_UPDATE}"
    )
    return (
        add_supplied_fields(edits)
        .selectExpr(
            "*",
            f"explode(array_intersect(CASE target_table {column_cases} END, named))"
            " AS column_name",
        )
        .selectExpr(
            "change_id", "column_name", f"{supplied_text('column_name')} AS text"
        )
        .distinct()
        .selectExpr(
            "*",
            f"{total(_converted_value_expr([f for f in fields if not f.is_date]))} AS number_value",
            f"{_converted_value_expr([f for f in fields if f.is_date])} AS date_value",
        )
        .selectExpr(
            "* EXCEPT (text)",
            """CASE WHEN text IS NULL OR text = '' THEN 'null'
                    WHEN number_value IS NULL AND date_value IS NULL THEN 'failed'
                    ELSE 'ok'
               END AS outcome""",
        )
    )


def _converted_value_expr(fields: list[Field]) -> str:
    cases = " ".join(
        f"WHEN '{field.name}' THEN {parse_as('text', field)}" for field in fields
    )
    return f"CASE column_name {cases} END"


def unauthorized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits whose author was not an employed, in-house buyer on the edit date."""
    db = Database(spark, data_dir)
    staff_buyers = (
        db.records("staff", "hired_on", "left_on")
        .join(db.keys("buyer"), "employee_id")
        .selectExpr("*", "true AS is_buyer")
    )
    edits = db["record_change"].selectExpr(
        "change_id", "made_by", "target_table", "changed_at"
    )
    # Unauthorized edits are rare, so deduplicate after the filter rather than before the join.
    return (
        lookup_join(edits, staff_buyers, {"made_by": "employee_id"})
        .selectExpr(
            "change_id",
            "made_by",
            "target_table",
            """CASE WHEN made_by IS NULL THEN 'no_author'
                    WHEN is_buyer IS NULL THEN 'not_buyer'
                    WHEN date(changed_at) < hired_on THEN 'not_employed'
                    WHEN date(changed_at) > left_on THEN 'not_employed'
               END AS reason""",
        )
        .where("reason IS NOT NULL")
        .distinct()
    )
