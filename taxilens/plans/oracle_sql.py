"""DuckDB statements that state what the analyses return, used as tests.

They run over the raw tables registered as views under their own names
(taxi_trips, vendor_lookup, payment_lookup_lines, topic_records) and rebuild
every intermediate step in SQL, so they share no code with the Spark jobs.
"""

# ISO-8601 instant check, zone suffix check and the parse rule of the typed
# trip table: text without a zone is UTC, anything else is null.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_SHAPE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{ISO_SHAPE}') THEN make_timestamp(epoch_us(try_cast("
            f"CASE WHEN regexp_matches({col}, '{ZONE_SHAPE}') THEN {col} ELSE {col} || 'Z' END "
            f"AS TIMESTAMPTZ))) END")


TRIPS_CTE = f"""trips AS (
  SELECT vendor_id, {parse_sql('pickup_datetime')} AS pickup_datetime,
         {parse_sql('dropoff_datetime')} AS dropoff_datetime, passenger_count, trip_distance,
         pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude,
         dropoff_latitude, payment_type, fare_amount, surcharge, tip_amount, tolls_amount,
         total_amount
  FROM taxi_trips)"""

# Two-field CSV lines: a field is either "quoted" (doubled quotes inside) or bare.
_FIELD = r'(?:"((?:[^"]|"")*)"|([^,"]*))'
_LINE = f"^{_FIELD},{_FIELD}$"


def _csv_field(i: int) -> str:
    quoted = f"regexp_extract(line_text, '{_LINE}', {2 * i - 1})"
    bare = f"regexp_extract(line_text, '{_LINE}', {2 * i})"
    return (f"CASE WHEN regexp_matches(line_text, '{_LINE}') THEN "
            f"CASE WHEN {bare} <> '' THEN {bare} "
            f"WHEN {quoted} <> '' OR regexp_matches(line_text, '{_start_quote(i)}') "
            f"THEN replace({quoted}, '\"\"', '\"') END END")


def _start_quote(i: int) -> str:
    return '^"' if i == 1 else ',"'


PAYMENT_CTE = f"""payment AS (
  SELECT {_csv_field(1)} AS payment_type, {_csv_field(2)} AS payment_lookup
  FROM payment_lookup_lines WHERE line_no > 2)"""
