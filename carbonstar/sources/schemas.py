"""Names and declared schemas of the five star schema tables and the four feeds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FACTS = "dim_emission_fact"
PERSONNEL = "dim_personnel"
MISSIONS = "dim_mission"
EQUIPMENT = "dim_materiel"
CALENDAR = "dim_date"
STAR_TABLES = (FACTS, PERSONNEL, MISSIONS, EQUIPMENT, CALENDAR)

DELIVERED_LINES = "fact_csv_lines"
CORRECTIONS = "fact_corrections"
PERSONNEL_CHANGES = "personnel_changes"
REQUESTS = "report_requests"

# The fact table's string columns, and the subset that forms a booking's business key.
FACT_COLUMNS = ["id_emission", "type_emission", "id_personnel", "date_id", "kg_co2e"]
BOOKING_KEYS = ["type_emission", "id_emission", "id_personnel"]

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    FACTS: _build_schema(
        **dict.fromkeys(FACT_COLUMNS, _TEXT), loaded_at=TimestampType()
    ),
    PERSONNEL: _build_schema(
        id_personnel=_TEXT,
        office_localisation=_TEXT,
        fonction_personnel=_TEXT,
        dt_naiss=_TEXT,
    ),
    MISSIONS: _build_schema(
        id_mission=_TEXT, type_mission=_TEXT, ville_destination=_TEXT, commentaire=_TEXT
    ),
    EQUIPMENT: _build_schema(id_materielinfo=_TEXT, type_materiel=_TEXT),
    CALENDAR: _build_schema(date_id=_TEXT, date_emission=_TEXT),
    DELIVERED_LINES: _build_schema(
        file_name=_TEXT, line_no=LongType(), line_text=_TEXT
    ),
    CORRECTIONS: _build_schema(
        correction_id=LongType(),
        issued_at=TimestampType(),
        change_kind=_TEXT,
        **dict.fromkeys(FACT_COLUMNS, _TEXT),
    ),
    PERSONNEL_CHANGES: _build_schema(
        change_id=LongType(),
        recorded_at=TimestampType(),
        id_personnel=_TEXT,
        effective_date=DateType(),
        office_localisation=_TEXT,
        fonction_personnel=_TEXT,
    ),
    REQUESTS: _build_schema(
        request_id=LongType(),
        submitted_at=TimestampType(),
        form_name=_TEXT,
        categories=ArrayType(_TEXT),
        jobs=ArrayType(_TEXT),
        offices=ArrayType(_TEXT),
        start_date=DateType(),
        end_date=DateType(),
        emission_type=_TEXT,
        top_n=IntegerType(),
    ),
}

# No report uses these columns, so sources may omit them.
OPTIONAL_COLUMNS = ("commentaire",)


class SourceError(ValueError):
    """Raised when a source table is missing or lacks required columns."""


def get_text_columns(table: str) -> list[str]:
    return [field.name for field in SCHEMAS[table] if field.dataType == _TEXT]


def require_columns(
    table: str, actual_columns: list[str], path: str, but_not: Collection[str] = ()
) -> None:
    """Validate that the file at ``path`` has each of the table's required columns exactly once."""
    for column in SCHEMAS[table].names:
        if actual_columns.count(column) > 1:
            raise SourceError(
                f"table {table}: {path} has the column {column} more than once"
            )
        if column not in (*actual_columns, *OPTIONAL_COLUMNS, *but_not):
            raise SourceError(
                f"table {table}: {path} lacks the required column {column}"
            )
