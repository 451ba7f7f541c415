"""Schemas of the landing tables and of the launch star.

Feeds are read with these declared schemas (DDL text, no inference), and the
star tables are always produced with exactly the stored column types below.
"""

from __future__ import annotations

DELIVERY = "fetch_id bigint, fetched_at timestamp, landed_at timestamp"

LAUNCH_FEED_SCHEMA = (
    "id string, name string, date_utc string, date_unix bigint, date_precision string,"
    " upcoming boolean, success boolean, rocket string, payloads array<string>,"
    " launchpad string, details string, flight_number bigint,"
    " fairings struct<reusable: boolean, recovery_attempt: boolean, recovered: boolean>,"
    " failures array<string>, cores array<string>, " + DELIVERY)

PAYLOAD_FEED_SCHEMA = (
    "id string, name string, type string, reused boolean, launch string,"
    " customers array<string>, nationalities array<string>, manufacturers array<string>,"
    " mass_kg double, mass_lbs double, orbit string, reference_system string, regime string,"
    " orbit_params struct<periapsis_km: double, apoapsis_km: double,"
    " inclination_deg: double, period_min: double>, " + DELIVERY)

ROCKET_FEED_SCHEMA = (
    "id string, name string, type string, active boolean, stages bigint, boosters bigint,"
    " cost_per_launch bigint, success_rate_pct bigint, first_flight string, country string,"
    " company string, height struct<meters: double, feet: double>,"
    " mass struct<kg: bigint, lb: bigint>,"
    " engines struct<number: bigint, type: string, propellant_1: string, propellant_2: string>,"
    " description string, " + DELIVERY)

LAUNCHPAD_FEED_SCHEMA = (
    "id string, name string, full_name string, status string, locality string, region string,"
    " timezone string, latitude double, longitude double, launch_attempts bigint,"
    " launch_successes bigint, rockets array<string>, details string, " + DELIVERY)

RAW_RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, fetch_id bigint, endpoint string, page bigint,"
    " fetched_at timestamp, requested_at timestamp, landed_at timestamp, http_status int,"
    " content_type string, body string")

FETCH_LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, endpoint string, started_at timestamp,"
    " finished_at timestamp, landing_format string, records_declared bigint, pages bigint")

FEED_SCHEMAS = {
    "launch_feed": LAUNCH_FEED_SCHEMA,
    "payload_feed": PAYLOAD_FEED_SCHEMA,
    "rocket_feed": ROCKET_FEED_SCHEMA,
    "launchpad_feed": LAUNCHPAD_FEED_SCHEMA,
    "raw_responses": RAW_RESPONSES_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
}

# Collection name (the registry endpoint) -> feed table.
COLLECTION_FEEDS = {
    "launches": "launch_feed",
    "payloads": "payload_feed",
    "rockets": "rocket_feed",
    "launchpads": "launchpad_feed",
}

# Stored star tables: column name -> Spark type, in table order.
FACT_LAUNCH = [
    ("id", "string"), ("name", "string"), ("date_utc", "string"), ("success", "int"),
    ("rocket", "string"), ("payload_id", "string"), ("launchpad", "string"),
    ("details", "string"), ("flight_number", "bigint"),
]
DIM_ROCKET = [
    ("id", "string"), ("name", "string"), ("type", "string"), ("stages", "bigint"),
    ("boosters", "bigint"), ("cost_per_launch", "bigint"), ("success_rate_pct", "bigint"),
    ("first_flight", "string"), ("country", "string"), ("company", "string"),
]
DIM_PAYLOAD = [
    ("id", "string"), ("name", "string"), ("type", "string"), ("mass_kg", "double"),
    ("orbit", "string"), ("reference_system", "string"), ("customer", "string"),
]
DIM_LAUNCHPAD = [
    ("id", "string"), ("name", "string"), ("region", "string"), ("locality", "string"),
    ("latitude", "double"), ("longitude", "double"), ("launch_attempts", "bigint"),
    ("launch_successes", "bigint"),
]

STAR_TABLES = {
    "DimRocket": DIM_ROCKET,
    "DimPayload": DIM_PAYLOAD,
    "DimLaunchpad": DIM_LAUNCHPAD,
    "FactLaunch": FACT_LAUNCH,
}

# Which collection feeds which star table, in load order: dimensions first.
STAR_SOURCES = {
    "DimRocket": "rockets",
    "DimPayload": "payloads",
    "DimLaunchpad": "launchpads",
    "FactLaunch": "launches",
}

# Fact reference column -> the star table it must resolve in.
FACT_REFERENCES = {
    "rocket": "DimRocket",
    "payload_id": "DimPayload",
    "launchpad": "DimLaunchpad",
}

# The fact's value columns, in the order change reports list them.
FACT_VALUE_COLUMNS = [c for c, _ in FACT_LAUNCH if c != "id"]

VERSION_COLUMNS = ["fetched_at", "fetch_id"]


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [c for c, _ in columns]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns)
