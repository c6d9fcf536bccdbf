"""Explicit schemas of the raw shop exports.

Types are never inferred: inference would turn postal codes such as ``01234`` into numbers
and lose the leading zero, and timestamps arrive as text that the cleaning job parses.
"""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_L, _D, _S = LongType(), DoubleType(), StringType()

DISTRIBUTION_CENTERS = _schema(("id", _L), ("name", _S), ("latitude", _D), ("longitude", _D))

PRODUCTS = _schema(
    ("id", _L), ("cost", _D), ("category", _S), ("name", _S), ("brand", _S),
    ("retail_price", _D), ("department", _S), ("sku", _S), ("distribution_center_id", _L),
)

SHOP_USERS = _schema(
    ("id", _L), ("city", _S), ("state", _S), ("postal_code", _S), ("country", _S),
    ("traffic_source", _S), ("created_at", _S),
)

SHOP_ORDERS = _schema(
    ("id", _L), ("user_id", _L), ("status", _S), ("created_at", _S), ("returned_at", _S),
    ("shipped_at", _S), ("delivered_at", _S), ("num_of_item", _L),
)

ORDER_ITEMS = _schema(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
    ("inventory_item_id", _L), ("status", _S), ("created_at", _S), ("shipped_at", _S),
    ("delivered_at", _S), ("returned_at", _S), ("sale_price", _D),
)

INVENTORY_ITEMS = _schema(
    ("id", _L), ("product_id", _L), ("created_at", _S), ("sold_at", _S), ("cost", _D),
    ("product_category", _S), ("product_name", _S), ("product_brand", _S),
    ("product_retail_price", _D), ("product_department", _S), ("product_sku", _S),
    ("product_distribution_center_id", _L),
)

WEB_EVENTS = _schema(
    ("id", _L), ("user_id", _L), ("sequence_number", _L), ("session_id", _S),
    ("created_at", _S), ("city", _S), ("state", _S), ("postal_code", _S), ("browser", _S),
    ("traffic_source", _S), ("uri", _S), ("event_type", _S),
)

# The postal-code file has positional columns: country code, postal code, place, state.
POSTAL_LOOKUP_SCHEMA = _schema(("column1", _S), ("column2", _S), ("column3", _S), ("column4", _S))

RAW_SCHEMAS: dict[str, StructType] = {
    "distribution_centers": DISTRIBUTION_CENTERS,
    "products": PRODUCTS,
    "inventory_items": INVENTORY_ITEMS,
    "shop_users": SHOP_USERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "web_events": WEB_EVENTS,
    "postal_lookup": POSTAL_LOOKUP_SCHEMA,
}
