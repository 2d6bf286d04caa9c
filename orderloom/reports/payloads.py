"""Parse the nested payloads of staged records: items, addresses, payments, gifts and key paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.literals import with_literal_as_json
from orderloom.functions.payloads import (
    GIFT_LABEL,
    is_json,
    parse_json_object,
    parse_json_objects,
    extract_json_structure,
    to_json_style,
    json_style_columns,
    extract_key_paths,
    variant_as_type,
    swap_quotes,
)
from orderloom.functions.values import empty_to_null, is_non_empty, names_where
from orderloom.schema import PAYLOAD_COPIES
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import load_for_parsing
from orderloom.sources.workspace import materialize, new_temp_path

_ITEM_FIELDS = {
    "item_id": "bigint",
    "sku": "string",
    "name": "string",
    "qty_ordered": "double",
    "price": "double",
    "row_total": "double",
}


def convert_payloads_to_json(records: DataFrame) -> DataFrame:
    """Return JSON-style copies of each record's payloads; ``not_json`` lists those that are still invalid JSON."""
    json_columns = list(PAYLOAD_COPIES.values())
    invalid_flags = {
        name: is_non_empty(name) & ~is_json(F.col(name)) for name in json_columns
    }
    return records.withColumns(json_style_columns()).select(
        "filenm",
        "increment_id",
        *json_columns,
        names_where(invalid_flags).alias("not_json")
    )


def unnest_items(records: DataFrame, quarantine: str) -> DataFrame:
    """Explode each record into one row per item, preserving string values exactly.

    Overwrites ``quarantine`` with the records whose ``items`` is non-empty but not a well-formed list
    of objects. The payload is parsed once for both outputs.
    """

    def cast_item(item: Column) -> Column:
        return F.struct(
            *[
                variant_as_type(item[name], data_type).alias(name)
                for name, data_type in _ITEM_FIELDS.items()
            ]
        )

    are_objects = F.forall("elements", lambda element: element.isNotNull())
    parsed = materialize(
        with_literal_as_json(records.where(is_non_empty("items")), "items", "json")
        .withColumn("elements", parse_json_objects(F.col("json"), _ITEM_FIELDS))
        .withColumn(
            "item_list", F.when(are_objects, F.transform("elements", cast_item))
        )
        .selectExpr(
            "filenm",
            "increment_id",
            "item_list",
            "if(item_list IS NULL, items, NULL) AS items",
        ),
        "parsed-items",
    )
    replace_table(parsed.where("items IS NOT NULL").drop("item_list"), quarantine)
    return parsed.select(
        "filenm", "increment_id", F.posexplode("item_list").alias("index", "item")
    ).selectExpr("filenm", "increment_id", "index + 1 AS position", "item.*")


def extract_order_details(records: DataFrame) -> DataFrame:
    """Extract each record's billing, shipping and payment fields; null where the payload is not valid JSON."""
    fields_by_column = {
        "billing_address": ["city", "postcode", "street"],
        "extension_attributes": ["shipping_assignments"],
        "payment": ["method", "amount_ordered"],
    }
    parsed = records.withColumns(
        {
            name: parse_json_object(swap_quotes(name), fields)
            for name, fields in fields_by_column.items()
        }
    )
    shipments = F.col("extension_attributes.shipping_assignments")
    return parsed.select(
        "filenm",
        "increment_id",
        F.col("billing_address.city").cast("string").alias("city"),
        F.col("billing_address.postcode").cast("string").alias("postcode"),
        F.try_variant_get("billing_address.street", "$[0]", "string").alias("street"),
        F.array_size(F.try_variant_get(shipments, "$", "array<variant>")).alias(
            "n_shipments"
        ),
        F.try_variant_get(shipments, "$[0].shipping.method", "string").alias(
            "shipping_method"
        ),
        F.col("payment.method").cast("string").alias("payment_method"),
        variant_as_type("payment.amount_ordered", "double").alias("amount_ordered"),
    )


def count_key_paths(records: DataFrame) -> DataFrame:
    """Count the records containing each key path per payload column, skipping invalid JSON."""
    payloads = (
        records.select(*[swap_quotes(name).alias(name) for name in PAYLOAD_COPIES])
        .unpivot([], list(PAYLOAD_COPIES), "column_name", "text")
        .where(is_json(F.col("text")))
    )
    # Payloads have few distinct structures, so extract key paths once per structure rather than once per record.
    structures = payloads.groupBy(
        "column_name", extract_json_structure(F.col("text")).alias("outline")
    ).agg(F.count("*").alias("n"))
    return (
        structures.select(
            "column_name",
            "n",
            F.explode(extract_key_paths("outline")).alias("key_path"),
        )
        .groupBy("column_name", "key_path")
        .agg(F.sum("n").alias("n_records"))
        .join(
            structures.groupBy("column_name").agg(F.sum("n").alias("n_valid")),
            "column_name",
        )
    )


def summarize_gift_rules(records: DataFrame) -> DataFrame:
    """Count distinct orders and products per shop and free-gift rule."""
    item_name = F.col("item.name").cast("string")
    # Filter before parsing: a payload with neither the gift label nor a Unicode escape cannot contain a gift.
    items = F.col("items")
    return (
        records.withColumn("items", to_json_style("items"))
        .where(items.contains(GIFT_LABEL) | items.contains("\\u"))
        .select(
            "country",
            "increment_id",
            F.explode(parse_json_objects(items, ["name", "sku"])).alias("item"),
        )
        .where(item_name.startswith(GIFT_LABEL))
        .groupBy(
            "country",
            F.trim(F.substr(item_name, F.lit(len(GIFT_LABEL) + 1))).alias("rule"),
        )
        .agg(
            F.count_distinct(empty_to_null("increment_id")).alias("n_orders"),
            F.count_distinct(F.col("item.sku").cast("string")).alias("n_skus"),
        )
    )


def normalise_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the payloads of staged records to JSON style and flag those that are still invalid JSON."""
    return convert_payloads_to_json(load_for_parsing(spark, data_dir, "raw_orders"))


def parse_order_items(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Unnest the items of staged records, including those that naive quote replacement would corrupt."""
    records = load_for_parsing(spark, data_dir, "raw_orders")
    return unnest_items(records, quarantine or new_temp_path(spark, "unreadable-items"))


def parse_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract billing, shipping and payment fields from staged records."""
    return extract_order_details(load_for_parsing(spark, data_dir, "raw_orders"))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload key paths to support schema inference and detect schema drift."""
    return count_key_paths(load_for_parsing(spark, data_dir, "raw_orders"))


def gift_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and products that each free-gift rule applied to."""
    return summarize_gift_rules(load_for_parsing(spark, data_dir, "raw_orders"))
