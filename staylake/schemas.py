"""Schemas and business constants shared across jobs."""

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Maps each booking column to its CSV header name, in file order.
CSV_HEADER = {
    "travel_code": "travelCode",
    "user_code": "userCode",
    "hotel_name": "name",
    "place": "place",
    "staying_days": "days",
    "price": "price",
    "total": "total",
    "booking_date": "date",
}
CSV_DATE_PATTERN = "MM/dd/yyyy"
RAW_COLUMNS = list(CSV_HEADER)

BOOKING_SCHEMA = StructType(
    [
        StructField("travel_code", LongType()),
        StructField("user_code", LongType()),
        StructField("hotel_name", StringType()),
        StructField("place", StringType()),
        StructField("staying_days", IntegerType()),
        StructField("price", FloatType()),
        StructField("total", FloatType()),
        StructField("booking_date", DateType()),
        StructField("day_key", IntegerType()),
    ]
)
BOOKING_COLUMNS = BOOKING_SCHEMA.fieldNames()

# Ingestion metadata: load number and arrival time. If a table has these columns, every write must populate them.
ARRIVAL_COLUMNS = ["load_no", "received_at"]

# Grouping key for revenue aggregates.
REVENUE_KEY = ["hotel_name", "booking_date"]

# Columns of the daily revenue table, which are also the booking columns it is aggregated from.
REVENUE_COLUMNS = [*REVENUE_KEY, "day_key", "total"]

# Places whose revenue is served, spelled as in the cleaned bookings.
SERVED_PLACES = (
    "Natal (RN)",
    "Sao Paulo (SP)",
    "Rio de Janeiro (RJ)",
    "Florianopolis (SC)",
)

# Maximum hotel name length that the serving database accepts, in code points.
MAX_NAME_LENGTH = 100

# Stays longer than this many nights are treated as data-entry errors.
MAX_NIGHTS = 365
