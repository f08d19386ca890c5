"""The columns of the yearly CSV deliveries and of the treatments table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

PARK_HEADER = "Nom_parc"
PARK_POSITION = 6

# House numbers such as "0042" and park names such as "1976" only look like numbers.
STRING_TYPE_OVERRIDES = {"No_Civiq": "string", PARK_HEADER: "string"}

# Header names in file order, with the types of their values.
LAYOUT_2015 = {
    "borough": "string",
    "tree_id": "bigint",
    "street": "string",
    "No_Civiq": "string",
    "species": "string",
    "dbh": "double",
    "Nom_parc": "string",
    "treated_on": "date",
    "x": "double",
    "y": "double",
}
LAYOUT_2016 = {
    "tree_id": "bigint",
    "borough": "string",
    "crew": "int",
    "No_Civiq": "string",
    "street": "string",
    "species": "string",
    "Nom_parc": "string",
    "dbh": "double",
    "treated_on": "date",
    "x": "double",
    "y": "double",
    "remark": "string",
}
LAYOUT_EXPORT = {
    "tree_id": "bigint",
    "borough": "string",
    "No_Civiq": "string",
    "street": "string",
    "species": "string",
    "dbh": "double",
    "Nom_parc": "string",
    "treated_on": "date",
    "x": "double",
    "y": "double",
    "remark": "string",
}

TREATMENT_COLUMNS = {
    "tree_id": "bigint",
    "campaign": "int",
    "borough": "string",
    "no_civiq": "string",
    "street": "string",
    "species": "string",
    "nom_parc": "string",
    "dbh": "double",
    "x": "double",
    "y": "double",
    "treated_at": "timestamp",
    "received_at": "timestamp",
    "remark": "string",
}


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


def normalize_column_names(records: DataFrame) -> DataFrame:
    """Rename columns from their CSV headers to their names in tables, which are in lower case."""
    return records.toDF(*[header.lower() for header in records.columns])
