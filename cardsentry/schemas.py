"""Typed schemas of the warehouse, staging and control tables, and fixed labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
AMT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Event labels of the four fraud rules. They are part of the report key, so they
# must be exactly these texts.
EVENT_PASSPORT = "Операция по просроченному или заблокированному паспорту"
EVENT_CONTRACT = "Операция при недействующем договоре"
EVENT_CITY = "Операции в разных городах в течение 1 часа"
EVENT_AMOUNT = "Попытка подбора суммы (цепочка за 20 минут)"

# Result codes compared exactly by the rules.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Seed of every source high-water mark.
SEED_MARK = dt.datetime(1900, 1, 1)

# Source tables of the bank's core system, in load order.
SOURCES = ("clients", "accounts", "cards")

# ---- warehouse tables -------------------------------------------------------------
DIM_TERMINALS = _schema(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                        ("terminal_address", S), ("create_dt", TS), ("update_dt", TS))
DIM_CARDS = _schema(("card_num", S), ("account_num", S), ("create_dt", TS), ("update_dt", TS))
DIM_ACCOUNTS = _schema(("account_num", S), ("valid_to", D), ("client", S),
                       ("create_dt", TS), ("update_dt", TS))
DIM_CLIENTS = _schema(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                      ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
                      ("phone", S), ("create_dt", TS), ("update_dt", TS))
FACT_BLACKLIST = _schema(("passport_num", S), ("entry_dt", D))
FACT_TRANSACTIONS = _schema(("trans_id", S), ("trans_date", TS), ("card_num", S),
                            ("oper_type", S), ("amt", AMT), ("oper_result", S), ("terminal", S))
REP_FRAUD = _schema(("event_dt", TS), ("passport", S), ("fio", S), ("phone", S),
                    ("event_type", S), ("report_dt", TS))
META_SOURCE_LOAD = _schema(("source_table", S), ("last_update_dt", TS), ("processed_dt", TS))
META_FILE_LOAD = _schema(("file_token", S), ("processed_dt", TS), ("status", S))

# ---- staging tables ---------------------------------------------------------------
STG_TRANSACTIONS = _schema(("trans_id", S), ("trans_date", TS), ("amt", AMT), ("card_num", S),
                           ("oper_type", S), ("oper_result", S), ("terminal", S))
STG_TERMINALS = _schema(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                        ("terminal_address", S))
STG_BLACKLIST = _schema(("passport_num", S), ("entry_dt", D))
STG_CARDS = _schema(("card_num", S), ("account_num", S), ("create_dt", D), ("update_dt", D))
STG_ACCOUNTS = _schema(("account_num", S), ("valid_to", D), ("client", S),
                       ("create_dt", D), ("update_dt", D))
STG_CLIENTS = _schema(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                      ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
                      ("phone", S), ("create_dt", D), ("update_dt", D))

# Every table of a warehouse, by name.
TABLES: dict[str, T.StructType] = {
    "dwh_dim_terminals": DIM_TERMINALS,
    "dwh_dim_cards": DIM_CARDS,
    "dwh_dim_accounts": DIM_ACCOUNTS,
    "dwh_dim_clients": DIM_CLIENTS,
    "dwh_fact_passport_blacklist": FACT_BLACKLIST,
    "dwh_fact_transactions": FACT_TRANSACTIONS,
    "rep_fraud": REP_FRAUD,
    "meta_source_load": META_SOURCE_LOAD,
    "meta_file_load": META_FILE_LOAD,
    "stg_transactions": STG_TRANSACTIONS,
    "stg_terminals": STG_TERMINALS,
    "stg_passport_blacklist": STG_BLACKLIST,
    "stg_cards": STG_CARDS,
    "stg_accounts": STG_ACCOUNTS,
    "stg_clients": STG_CLIENTS,
}

# Longest text most warehouse columns accept.
DEFAULT_TEXT_LIMIT = 32

# Column rules of each input: required columns, and the longest text each column accepts.
COLUMN_RULES: dict[str, tuple[list[str], dict[str, int]]] = {
    "transactions": (["trans_id"], dict.fromkeys(
        ("trans_id", "card_num", "oper_type", "oper_result", "terminal", "file_token"), DEFAULT_TEXT_LIMIT)),
    "terminals": (["terminal_id"], {
        "terminal_id": DEFAULT_TEXT_LIMIT, "terminal_type": DEFAULT_TEXT_LIMIT, "terminal_city": 64,
        "terminal_address": 256, "file_token": DEFAULT_TEXT_LIMIT}),
    "blacklist": (["passport_num", "entry_dt"], dict.fromkeys(("passport_num", "file_token"), DEFAULT_TEXT_LIMIT)),
    "clients": (["client_id"], {
        "client_id": 16, "last_name": 64, "first_name": 64, "patronymic": 64,
        "passport_num": DEFAULT_TEXT_LIMIT, "phone": DEFAULT_TEXT_LIMIT}),
    "accounts": (["account"], {"account": DEFAULT_TEXT_LIMIT, "client": 16}),
    "cards": (["card_num"], {"card_num": DEFAULT_TEXT_LIMIT, "account": DEFAULT_TEXT_LIMIT}),
}
