"""Schemas for the standard tables, and sales column names."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each sales column, in schema order, to its CSV export header.
SALES_HEADERS = {
    "sale_id": "Sale ID",
    "sale_date": "Date",
    "brand": "Brand",
    "model": "Model",
    "fuel_type": "Fuel Type",
    "region": "Region",
    "dealer": "Dealer",
    "units_sold": "Units Sold",
    "unit_price": "Unit Price (INR)",
    "discount_pct": "Discount (%)",
    "revenue": "Revenue (INR)",
}
SALES_COLUMNS = tuple(SALES_HEADERS)
SALES_CATEGORIES = ("brand", "model", "fuel_type", "region", "dealer")
SALES_AMOUNTS = ("units_sold", "unit_price", "discount_pct", "revenue")

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OFFER_FIELDS = dict.fromkeys(SALES_CATEGORIES, _TEXT) | dict(
    units_sold=_WHOLE, unit_price=_WHOLE, discount_pct=_WHOLE
)
_SALE_FIELDS = dict(
    sale_id=_TEXT, sale_date=DateType(), **_OFFER_FIELDS, revenue=_WHOLE
)

SCHEMAS = {
    "vehicle_sales": _build_schema(_SALE_FIELDS),
    "vehicle_sales_raw": _build_schema(
        _SALE_FIELDS | dict(sale_date=_TEXT, unit_price=_REAL, discount_pct=_REAL)
    ),
    "sale_feed": _build_schema(dict(feed_id=_WHOLE, sent_at=_TIME, **_SALE_FIELDS)),
    "sale_quotes": _build_schema(
        dict(quote_id=_WHOLE, quoted_at=_TIME, **_OFFER_FIELDS)
    ),
    "export_lines": _build_schema(
        dict(file_id=_WHOLE, line_no=IntegerType(), line_text=_TEXT)
    ),
    "upload_files": _build_schema(dict(file_id=_WHOLE, id_column=_TEXT, content=_TEXT)),
    "dealer_stock_raw": _build_schema(
        dict(
            stock_id=_TEXT,
            arrival_date=_TEXT,
            count_timestamp=_TEXT,
            dealer=_TEXT,
            model=_TEXT,
            colour=_TEXT,
            yard=_TEXT,
            units_on_hand=_WHOLE,
            unit_cost=_REAL,
            stock_value=_REAL,
            remarks=_TEXT,
        )
    ),
    "channel_groups": _build_schema(dict(dealer=_TEXT, region=_TEXT, group_code=_TEXT)),
    "validity_rules": _build_schema(
        dict(table_name=_TEXT, column_name=_TEXT, rule_name=_TEXT)
    ),
}
