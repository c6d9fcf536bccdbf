"""The shop's data model: tables, relationships, time columns and fixed names."""

from __future__ import annotations

from tidymart.operators.audits import Relationship

# The eight relationships declared on the raw tables.
RAW_RELATIONSHIPS = (
    Relationship("products", "distribution_center_id", "distribution_centers"),
    Relationship("inventory_items", "product_id", "products"),
    Relationship("order_items", "product_id", "products"),
    Relationship("order_items", "order_id", "shop_orders"),
    Relationship("order_items", "user_id", "shop_users"),
    Relationship("shop_orders", "user_id", "shop_users"),
    Relationship("web_events", "user_id", "shop_users"),
    Relationship("order_items", "inventory_item_id", "inventory_items"),
)

# The twelve relationships of the normalized model.
FINAL_RELATIONSHIPS = (
    Relationship("products", "distribution_center_id", "distribution_centers"),
    Relationship("products", "category_id", "categories"),
    Relationship("products", "brand_id", "brands"),
    Relationship("products", "department_id", "departments"),
    Relationship("order_items", "order_id", "shop_orders"),
    Relationship("order_items", "product_id", "products"),
    Relationship("shop_orders", "user_id", "shop_users"),
    Relationship("web_events", "user_id", "shop_users"),
    Relationship("shop_users", "traffic_source_id", "traffic_sources"),
    Relationship("web_events", "browser_id", "browsers"),
    Relationship("web_events", "traffic_source_id", "traffic_sources"),
    Relationship("web_events", "event_type_id", "event_types"),
)

# Text time columns per raw table.
TIME_COLUMNS = {
    "inventory_items": ("created_at", "sold_at"),
    "shop_users": ("created_at",),
    "shop_orders": ("created_at", "returned_at", "shipped_at", "delivered_at"),
    "order_items": ("created_at", "shipped_at", "delivered_at", "returned_at"),
    "web_events": ("created_at",),
}

# Raw tables keyed by an id column.
ID_TABLES = (
    "distribution_centers",
    "products",
    "inventory_items",
    "shop_users",
    "shop_orders",
    "order_items",
    "web_events",
)

CLEANED_TABLES = (
    "distribution_centers",
    "products",
    "inventory_items",
    "shop_users",
    "shop_orders",
    "order_items",
    "web_events",
)

DIMENSION_TABLES = ("categories", "brands", "departments", "traffic_sources", "browsers", "event_types")

FINAL_TABLES = (
    "distribution_centers",
    "products",
    "categories",
    "brands",
    "departments",
    "shop_users",
    "traffic_sources",
    "shop_orders",
    "order_items",
    "web_events",
    "browsers",
    "event_types",
    "start_to_end_purchase_events",
)

# Traffic sources the project adds to the users' sources, in this order, so that event
# sources share one dimension with user sources.
ADDED_TRAFFIC_SOURCES = ("Adwords", "YouTube")

# Fills for missing product text.
UNNAMED_PRODUCT = "Unnamed"
UNBRANDED_PRODUCT = "Unbranded"
UNKNOWN_CITY = "Unknown"

# Order status that does not count as a sale.
CANCELLED = "Cancelled"
