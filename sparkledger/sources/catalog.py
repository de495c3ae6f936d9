"""Table definitions for the bank, its payroll, web services and web apps."""

from __future__ import annotations

from sparkledger.functions.money import MONEY
from sparkledger.sources.tables import TableSpec

TIME = "timestamp_ntz"

# Maximum field lengths enforced on load, in UTF-8 bytes.
NAME_BYTES = 50
DEPARTMENT_BYTES = 30
FLAG_BYTES = 1

# Tables with a primary key, which is unique and non-null.

CUSTOMERS = TableSpec(
    "bank_customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "age": "int",
        "interest_rate": MONEY,
        "balance": MONEY,
        "is_vip": "string",
        "country_code": "string",
    },
    defaults={"is_vip": "N"},
    max_bytes={"customer_name": NAME_BYTES, "is_vip": FLAG_BYTES},
)

ACCOUNTS = TableSpec(
    "bank_accounts",
    {
        "account_id": "bigint",
        "account_number": "string",
        "customer_id": "bigint",
        "account_holder": "string",
        "account_type": "string",
        "balance": MONEY,
    },
    max_bytes={"account_holder": NAME_BYTES},
)

LOANS = TableSpec(
    "loans",
    {
        "loan_id": "bigint",
        "loan_number": "string",
        "customer_id": "bigint",
        "customer_name": "string",
        "loan_type": "string",
        "loan": "bigint",
        "emi": "bigint",
        "tenure": "int",
        "due_date": TIME,
        "defaulted": "boolean",
    },
    max_bytes={"customer_name": NAME_BYTES},
)

EMPLOYEES = TableSpec(
    "employees",
    {"emp_id": "bigint", "emp_name": "string", "department": "string", "salary": MONEY},
    max_bytes={"emp_name": NAME_BYTES, "department": DEPARTMENT_BYTES},
)

COUNTRIES = TableSpec(
    "countries",
    {
        "code": "string",
        "country_name": "string",
        "population": "bigint",
        "capital": "string",
        "currency": "string",
    },
)

USERS = TableSpec(
    "app_users",
    {
        "username": "string",
        "password_sha256": "string",
        "role_names": "array<string>",
        "customer_id": "bigint",
    },
)

SQUADS = TableSpec(
    "squads",
    {
        "squad_id": "bigint",
        "players": "array<struct<player_name:string,score:int>>",
        "first_list": "array<string>",
        "second_list": "array<string>",
    },
)

# Manually reviewed transfers. `fraudulent` is null while the decision is pending.
REVIEWS = TableSpec(
    "transfer_reviews", {"transfer_id": "bigint", "fraudulent": "boolean"}
)

LANDED_FILES = TableSpec(
    "landed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "landed_at": TIME,
        "file_text": "string",
    },
)

# Event logs with at-least-once delivery: rows with the same key are exact duplicates.

TRANSFERS = TableSpec(
    "transfers",
    {
        "transfer_id": "bigint",
        "requested_at": TIME,
        "received_at": TIME,
        "from_account_id": "bigint",
        "to_account_id": "bigint",
        "amount": MONEY,
    },
)

CUSTOMER_FEED = TableSpec(
    "customer_feed",
    {
        "change_id": "bigint",
        "changed_at": TIME,
        "received_at": TIME,
        "change_type": "string",
        **CUSTOMERS.columns,
    },
)

REQUESTS = TableSpec(
    "api_requests",
    {
        "request_id": "bigint",
        "ts": TIME,
        "received_at": TIME,
        "client_ip": "string",
        "request_path": "string",
        "auth_header": "string",
    },
)

UI_EVENTS = TableSpec(
    "ui_events",
    {
        "event_id": "bigint",
        "ts": TIME,
        "received_at": TIME,
        "user_id": "bigint",
        "event_type": "string",
        "amount_text": "string",
        "currency_text": "string",
    },
)

TABLES = (
    CUSTOMERS,
    ACCOUNTS,
    LOANS,
    EMPLOYEES,
    COUNTRIES,
    USERS,
    SQUADS,
    REVIEWS,
    LANDED_FILES,
    TRANSFERS,
    CUSTOMER_FEED,
    REQUESTS,
    UI_EVENTS,
)
