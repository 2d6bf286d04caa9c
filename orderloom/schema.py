"""Column names and types of the order data."""

from collections.abc import Mapping

ORDER_KEY = ("country", "increment_id")
CUSTOMER_KEY = ("country", "customer_email")

# Order-level amounts, repeated on every line of the order.
AMOUNT_COLUMNS = (
    "discount_amount",
    "shipping_amount",
    "total_paid",
    "total_invoiced",
    "total_canceled",
    "total_due",
)

# Columns that identify an order header. They also break timestamp ties, in the order listed.
HEADER_COLUMNS = (
    "increment_id",
    "created_at",
    "global_currency_code",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "discount_description",
    "state",
    "status",
    "coupon_code",
    "payment_method",
    "shipping_method",
    "shipping_description",
    "order_type",
)

# Schema of a shop's orders table: one row per line item per exported order version.
ORDER_LINE_TYPES = {
    "increment_id": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "global_currency_code": "string",
    "customer_email": "string",
    "customer_id": "bigint",
    "customer_is_guest": "int",
    "discount_description": "string",
    "state": "string",
    "status": "string",
    "coupon_code": "string",
    "payment_method": "string",
    "shipping_method": "string",
    "shipping_description": "string",
    "order_type": "string",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    "item_id": "bigint",
    "sku": "string",
    "qty_ordered": "double",
    "row_total": "double",
    "filenm": "string",
}

# Other input tables with a fixed schema. Staged records take their columns from the export files.
TABLE_SCHEMAS = {
    "shops": """country string, currency_code string, start_date date,
                raw_prefixes array<string>, export_columns array<string>""",
    "export_files": "path string, country string, modified_at timestamp_ntz, content string",
    "blob_listing": "path string, modified_at timestamp_ntz, size_bytes bigint",
    "freshness_checks": "check_id bigint, path string, max_age_hours int",
}

# Expected columns of an export file; all are strings.
EXPORT_COLUMNS = (
    "increment_id",
    "created_at",
    "updated_at",
    "global_currency_code",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "customer_note",
    "loyalty_card",
    "billing_address",
    "extension_attributes",
    "discount_description",
    "state",
    "status",
    "items",
    "coupon_code",
    "payment",
    "payment_method",
    "shipping_method",
    "shipping_description",
    "order_type",
    *AMOUNT_COLUMNS,
)
OPTIONAL_EXPORT_COLUMNS = ("customer_note", "loyalty_card")
REQUIRED_EXPORT_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if name not in OPTIONAL_EXPORT_COLUMNS
)

# Maps each export column with a serialized nested payload to the name of its JSON-style copy.
PAYLOAD_COPIES = {
    "billing_address": "billa",
    "extension_attributes": "exta",
    "items": "itemsAlt",
    "payment": "paymentAlt",
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
