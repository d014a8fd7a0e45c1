"""Declared schemas for the input tables.

Tables have no primary keys: all columns are nullable and duplicate rows are allowed. Dates are kept as raw
strings because each job handles invalid dates in its own way.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.errors import MissingColumnError
from tallyard.functions.numbers import MONEY

SCHEMAS: dict[str, dict[str, str]] = {
    "purchases": {
        "ponumber": "bigint",
        "inventoryid": "string",
        "vendorname": "string",
        "brand": "bigint",
        "description": "string",
        "purchaseprice": MONEY,
        "quantity": "bigint",
        "dollars": MONEY,
        "podate": "string",
        "receivingdate": "string",
    },
    "vendor_invoice": {
        "vendornumber": "bigint",
        "vendorname": "string",
        "ponumber": "bigint",
        "quantity": "bigint",
        "dollars": MONEY,
        "freight": MONEY,
        "podate": "string",
        "invoicedate": "string",
        "paydate": "string",
    },
    "purchase_prices": {"description": "string", "price": MONEY},
    "begin_inventory": {
        "inventoryid": "string",
        "store": "bigint",
        "description": "string",
        "onhand": "bigint",
    },
    "end_inventory": {"inventoryid": "string", "onhand": "bigint"},
    "freight_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "quantity": "bigint",
        "dollars": MONEY,
    },
    "risk_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "invoice_quantity": "bigint",
        "invoice_dollars": MONEY,
        "freight": MONEY,
        "days_po_to_invoice": "bigint",
        "days_to_pay": "bigint",
        "total_brands": "bigint",
        "total_item_quantity": "bigint",
        "total_item_dollars": MONEY,
        "avg_receiving_delay": "double",
    },
}

PURCHASING_TABLES = (
    "purchases",
    "vendor_invoice",
    "purchase_prices",
    "begin_inventory",
    "end_inventory",
)
INVOICE_COLUMNS = tuple(SCHEMAS["vendor_invoice"])
INVOICE_DATES = ("podate", "invoicedate", "paydate")


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def column_named(name: str) -> Column:
    """Return a backtick-quoted column reference, since undeclared column names may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any missing required columns. Matching is case-insensitive."""
    available_lower = {name.lower() for name in available}
    if missing := [name for name in required if name.lower() not in available_lower]:
        raise MissingColumnError(
            f"{source_name} lacks the required column(s): {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply the declared names, order and types, optionally to ``columns`` only. Other columns follow unchanged."""
    declared = {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}
    require_columns(df.columns, declared, f"Table '{table}'")
    source_fields = {name.lower(): (name, data_type) for name, data_type in df.dtypes}
    cast_columns = [
        _cast_column(*source_fields[name], data_type).alias(name)
        for name, data_type in declared.items()
    ]
    return df.select(
        *cast_columns,
        *(column_named(name) for name in df.columns if name.lower() not in declared),
    )


def _cast_column(name: str, source_type: str, declared_type: str) -> Column:
    value = F.col(name)
    if source_type in ("float", "double"):
        # pandas exports use NaN for missing values, which Spark would treat as greater than any number.
        value = F.when(~F.isnan(value), value)
    elif source_type.startswith("timestamp") and declared_type == "string":
        value = value.cast("date")
    return value if source_type == declared_type else value.cast(declared_type)
