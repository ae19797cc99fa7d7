"""Order line field definitions and table schemas."""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Field:
    """A field of the CSV export. Private fields are stored in bronze but excluded from downstream layers."""

    header: str
    name: str
    type: DataType
    private: bool = False

    @property
    def slug(self) -> str:
        """The header in lower snake case, for catalogs that disallow spaces in column names."""
        return re.sub(r"[^a-z0-9]+", "_", self.header.lower()).strip("_")

    @property
    def is_numeric(self) -> bool:
        return self.type != TEXT


# The export's fields in file order: CSV header, standard name, type.
# Zip codes are strings to preserve leading zeros.
FIELDS = (
    Field("Type", "order_type", TEXT),
    Field("Days for shipping (real)", "days_shipping_real", INT),
    Field("Days for shipment (scheduled)", "days_shipping_scheduled", INT),
    Field("Benefit per order", "benefit_per_order", DOUBLE),
    Field("Sales per customer", "sales_per_customer", DOUBLE),
    Field("Delivery Status", "delivery_status", TEXT),
    Field("Late_delivery_risk", "late_delivery_risk", INT),
    Field("Category Id", "category_id", BIGINT),
    Field("Category Name", "category_name", TEXT),
    Field("Customer City", "customer_city", TEXT),
    Field("Customer Country", "customer_country", TEXT),
    Field("Customer Email", "customer_email", TEXT, private=True),
    Field("Customer Fname", "customer_first_name", TEXT),
    Field("Customer Id", "customer_id", BIGINT),
    Field("Customer Lname", "customer_last_name", TEXT),
    Field("Customer Password", "customer_password", TEXT, private=True),
    Field("Customer Segment", "customer_segment", TEXT),
    Field("Customer State", "customer_state", TEXT),
    Field("Customer Street", "customer_street", TEXT, private=True),
    Field("Customer Zipcode", "customer_zipcode", TEXT),
    Field("Department Id", "department_id", BIGINT),
    Field("Department Name", "department_name", TEXT),
    Field("Latitude", "latitude", DOUBLE),
    Field("Longitude", "longitude", DOUBLE),
    Field("Market", "market", TEXT),
    Field("Order City", "order_city", TEXT),
    Field("Order Country", "order_country", TEXT),
    Field("Order Customer Id", "order_customer_id", BIGINT),
    Field("order date (DateOrders)", "order_date_raw", TEXT),
    Field("Order Id", "order_id", BIGINT),
    Field("Order Item Cardprod Id", "order_item_cardprod_id", BIGINT),
    Field("Order Item Discount", "order_item_discount", DOUBLE),
    Field("Order Item Discount Rate", "order_item_discount_rate", DOUBLE),
    Field("Order Item Id", "order_item_id", BIGINT),
    Field("Order Item Product Price", "order_item_product_price", DOUBLE),
    Field("Order Item Profit Ratio", "order_item_profit_ratio", DOUBLE),
    Field("Order Item Quantity", "order_item_quantity", INT),
    Field("Sales", "sales", DOUBLE),
    Field("Order Item Total", "order_item_total", DOUBLE),
    Field("Order Profit Per Order", "order_profit_per_order", DOUBLE),
    Field("Order Region", "order_region", TEXT),
    Field("Order State", "order_state", TEXT),
    Field("Order Status", "order_status", TEXT),
    Field("Order Zipcode", "order_zipcode", TEXT),
    Field("Product Card Id", "product_card_id", BIGINT),
    Field("Product Category Id", "product_category_id", BIGINT),
    Field("Product Description", "product_description", TEXT, private=True),
    Field("Product Image", "product_image", TEXT, private=True),
    Field("Product Name", "product_name", TEXT),
    Field("Product Price", "product_price", DOUBLE),
    Field("Product Status", "product_status", INT),
    Field("shipping date (DateOrders)", "shipping_date_raw", TEXT),
    Field("Shipping Mode", "shipping_mode", TEXT),
)
FIELD_BY_NAME = {field.name: field for field in FIELDS}
NON_PRIVATE_FIELDS = tuple(field for field in FIELDS if not field.private)
HEADERS = tuple(field.header for field in FIELDS)

# Composite key of an order line; null item ids compare as equal.
LINE_KEY = ("order_id", "order_item_id")
# Lines with a null in any of these columns are excluded from silver.
REQUIRED_COLUMNS = ("order_id", "customer_id", "order_date")

# The values of delivery_status, matched exactly.
LATE = "Late delivery"
ON_TIME = "Shipping on time"
EARLY = "Advance shipping"
CANCELED = "Shipping canceled"


def order_key_fields_first(fields: tuple[Field, ...]) -> list[Field]:
    """Return ``fields`` in table order: line key fields first, then the rest in file order."""
    return sorted(fields, key=lambda field: field.name not in LINE_KEY)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LINE_TYPES = {
    field.name: field.type for field in order_key_fields_first(NON_PRIVATE_FIELDS)
} | {
    "order_date": DATE,
    "shipping_date": DATE,
}
_LOAD_METADATA_TYPES = {"ingestion_timestamp": TIMESTAMP, "source_file_name": TEXT}

# Business columns of a cleaned line, excluding load metadata.
LINE_COLUMNS = tuple(_LINE_TYPES)

BRONZE_LINES_SCHEMA = _build_schema(
    **{field.slug: field.type for field in order_key_fields_first(FIELDS)},
    **_LOAD_METADATA_TYPES,
    order_date=DATE
)
SILVER_LINES_SCHEMA = _build_schema(
    **_LINE_TYPES, **_LOAD_METADATA_TYPES, silver_timestamp=TIMESTAMP
)
LINE_CHANGES_SCHEMA = _build_schema(
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    is_deletion=BOOLEAN,
    **_LINE_TYPES
)
EXPORT_LINES_SCHEMA = _build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
BRANCH_EXPORTS_SCHEMA = _build_schema(
    file_name=TEXT, received_at=TIMESTAMP, file_text=TEXT
)
ERASURE_REQUESTS_SCHEMA = _build_schema(
    request_id=BIGINT, customer_id=BIGINT, requested_at=TIMESTAMP
)
