"""Schema of the hostel database: guests, bookings and booking line items."""

from tablewarden.schema import codes
from tablewarden.schema.model import Field, ForeignKey, OnDelete, Rule, Table

# Sentinel value meaning "never deactivated".
SENTINEL_DATE = "DATE '1000-01-01'"

STAY_ORDER = Rule("stay_order", "departure <= arrival", codes.BUSINESS_RULE)
DISCOUNT_RANGE = Rule("bad_discount", "discount_pct < 0 OR discount_pct > 100")

COUNTRIES = Table(
    "countries",
    (
        Field("country_id", "bigint", required=True),
        Field("country_name", "string", required=True),
    ),
    key=("country_id",),
)

SERVICES = Table(
    "services",
    (
        Field("service_id", "bigint", required=True),
        Field("service_name", "string"),
    ),
    key=("service_id",),
)

GUESTS = Table(
    "guests",
    (
        Field("guest_id", "bigint", required=True),
        Field("title", "string"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("street", "string"),
        Field("postcode", "string"),
        Field("city", "string"),
        Field("salutation", "string"),
        Field("phone", "string"),
        Field("created_at", "timestamp_ntz"),
        Field("lang", "string"),
    ),
    key=("guest_id",),
    first_id=2042,
)

STAFF = Table(
    "staff",
    (
        Field("staff_id", "bigint", required=True),
        Field("login_name", "string", required=True, default="''"),
        Field("secret_value", "string", secret=True),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("staff_group", "tinyint", default="1"),
        Field("updated_at", "timestamp_ntz", required=True, default="localtimestamp()"),
        Field("deactivated_on", "date", default=SENTINEL_DATE),
        Field("is_active", "tinyint", default="1"),
    ),
    key=("staff_id",),
    first_id=28,
)

BOOKINGS = Table(
    "bookings",
    (
        Field("booking_id", "bigint", required=True),
        Field("guest_id", "bigint"),
        Field("arrival", "timestamp_ntz"),
        Field("departure", "timestamp_ntz"),
        Field("country_id", "bigint"),
    ),
    key=("booking_id",),
    foreign_keys=(
        ForeignKey("booking_guest", "guest_id", GUESTS, OnDelete.SET_NULL),
        ForeignKey("booking_country", "country_id", COUNTRIES, OnDelete.SET_NULL),
    ),
    rules=(STAY_ORDER,),
    first_id=1087,
)

BOOKING_LINES = Table(
    "booking_lines",
    (
        Field("line_id", "bigint", required=True),
        Field("booking_id", "bigint"),
        Field("account_no", "int", required=True, default="0"),
        Field("quantity", "int", required=True, default="0"),
        Field("price", "decimal(10,2)", required=True, default="0"),
        Field("discount_pct", "decimal(5,2)", required=True, default="0"),
        Field("staff_id", "bigint", required=True, default="0"),
        Field(
            "created_at",
            "timestamp_ntz",
            required=True,
            default="'2000-01-01 00:00:00'",
        ),
        Field("service_text", "string", required=True),
        Field("service_id", "bigint"),
    ),
    key=("line_id",),
    foreign_keys=(
        ForeignKey("line_booking", "booking_id", BOOKINGS, OnDelete.CASCADE),
        ForeignKey("line_staff", "staff_id", STAFF, OnDelete.RESTRICT, nobody=0),
        ForeignKey("line_service", "service_id", SERVICES, OnDelete.SET_NULL),
    ),
    rules=(
        Rule("negative_price", "price < 0"),
        Rule("negative_quantity", "quantity < 0"),
        DISCOUNT_RANGE,
    ),
    first_id=4055,
)

# `seq` identifies the statement that produced the entry, which makes replays idempotent.
AUDIT_LOG = Table(
    "audit_log",
    (
        Field("log_id", "bigint", required=True),
        Field("table_name", "string", required=True),
        Field("record_id", "bigint", required=True),
        Field("action_name", "string", required=True),
        Field("old_value", "string"),
        Field("new_value", "string"),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("seq", "bigint"),
    ),
    key=("log_id",),
)

HOSTEL_TABLES = (COUNTRIES, SERVICES, GUESTS, STAFF, BOOKINGS, BOOKING_LINES)
