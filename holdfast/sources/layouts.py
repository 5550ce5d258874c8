"""Input schemas: the table column names, data types and CSV header names of each feed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from holdfast.functions.csv_text import LATIN_1, UTF_8
from holdfast.functions.dates import parse_feed_timestamp
from holdfast.functions.numbers import parse_decimal, parse_number, parse_whole


@dataclass(frozen=True)
class Field:
    """A column definition. ``alias`` is the CSV header name, if it differs from the table column name."""

    name: str
    data_type: str = "string"
    alias: str | None = None

    @property
    def header(self) -> str:
        return self.alias or self.name

    @property
    def is_numeric(self) -> bool:
        return self.data_type not in ("string", "timestamp_ntz")

    def parse(
        self,
        text: Column,
        parse_date: Callable[[Column], Column] = parse_feed_timestamp,
    ) -> Column:
        """Parse a string column into this field's data type, returning null for invalid values."""
        if self.data_type in ("int", "bigint"):
            return parse_whole(text, self.data_type)
        if self.data_type.startswith("decimal"):
            return parse_decimal(text, self.data_type)
        if self.data_type == "double":
            return parse_number(text)
        if self.data_type == "timestamp_ntz":
            return parse_date(text)
        return text


@dataclass(frozen=True)
class Layout:
    """The column definitions and CSV file encoding of a feed."""

    feed: str
    fields: tuple[Field, ...]
    encoding: str = UTF_8

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


INVOICE_LINES = Layout(
    "retail",
    (
        Field("invoice_no", "string", "InvoiceNo"),
        Field("stock_code", "string", "StockCode"),
        Field("description", "string", "Description"),
        Field("quantity", "int", "Quantity"),
        Field("invoice_date", "timestamp_ntz", "InvoiceDate"),
        Field("unit_price", "decimal(18,3)", "UnitPrice"),
        Field("customer_id", "bigint", "CustomerID"),
        Field("country", "string", "Country"),
    ),
    encoding=LATIN_1,
)

SUBSCRIBERS = Layout(
    "subscription",
    (
        Field("customer_id", "string", "customerID"),
        Field("senior_citizen", "int", "SeniorCitizen"),
        Field("tenure", "int"),
        Field("gender"),
        Field("partner", "string", "Partner"),
        Field("dependents", "string", "Dependents"),
        Field("phone_service", "string", "PhoneService"),
        Field("multiple_lines", "string", "MultipleLines"),
        Field("internet_service", "string", "InternetService"),
        Field("online_security", "string", "OnlineSecurity"),
        Field("online_backup", "string", "OnlineBackup"),
        Field("device_protection", "string", "DeviceProtection"),
        Field("tech_support", "string", "TechSupport"),
        Field("streaming_tv", "string", "StreamingTV"),
        Field("streaming_movies", "string", "StreamingMovies"),
        Field("contract", "string", "Contract"),
        Field("paperless_billing", "string", "PaperlessBilling"),
        Field("payment_method", "string", "PaymentMethod"),
        Field("monthly_charges", "double", "MonthlyCharges"),
        Field("total_charges", "string", "TotalCharges"),
        Field("churn", "string", "Churn"),
    ),
)

VIEWERS = Layout(
    "media",
    (
        Field("customer_id"),
        Field("age", "int"),
        Field("gender"),
        Field("subscription_type"),
        Field("watch_hours", "double"),
        Field("last_login_days", "int"),
        Field("region"),
        Field("device"),
        Field("monthly_fee", "double"),
        Field("churned"),
        Field("payment_method"),
        Field("number_of_profiles", "int"),
        Field("avg_watch_time_per_day", "double"),
        Field("favorite_genre"),
    ),
)

# Raw experiment files have no customer ID; stored tables and their exports include one.
EXPERIMENT_RECORDS = Layout(
    "experiment",
    (
        Field("recency", "int"),
        Field("history_segment"),
        Field("history", "double"),
        Field("mens", "int"),
        Field("womens", "int"),
        Field("zip_code"),
        Field("newbie", "int"),
        Field("channel"),
        Field("segment"),
        Field("visit", "int"),
        Field("conversion", "int"),
        Field("spend", "double"),
    ),
)
RECIPIENTS = Layout(
    "experiment", (Field("unit_id", "bigint"), *EXPERIMENT_RECORDS.fields)
)

# Schemas of the streaming sources.
INVOICE_STREAM_SCHEMA = f"{INVOICE_LINES.schema}, loaded_at timestamp_ntz"
UPDATE_STREAM_SCHEMA = (
    f"update_id bigint, changed_at timestamp_ntz, {SUBSCRIBERS.schema}"
)
DELIVERY_STREAM_SCHEMA = "file_id bigint, feed string, file_name string, received_at timestamp_ntz, body binary"
