"""Table access by name over a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAGERING_TABLES = (
    "game_catalog", "players", "game_rounds", "wallet_ledger", "seed_commits",
    "bet_requests", "bonus_claims", "seed_events", "profile_updates",
    "login_log", "result_messages", "cashouts",
)


# Stored layout of each table; giving it to the reader skips schema inference.
SCHEMAS = {
    "game_catalog": "id string, name string, description string, min_bet bigint, max_bet bigint, "
                    "house_edge decimal(5,4), rtp decimal(5,4), is_active boolean, config string, "
                    "created_at timestamp",
    "players": "id bigint, username string, first_name string, last_name string, language_code string, "
               "balance bigint, total_wagered bigint, total_won bigint, games_played int, created_at timestamp, "
               "updated_at timestamp, is_banned boolean, is_admin boolean",
    "game_rounds": "id bigint, user_id bigint, game_id string, bet_amount bigint, result string, payout bigint, "
                   "is_win boolean, server_seed string, client_seed string, nonce bigint, created_at timestamp",
    "wallet_ledger": "id bigint, user_id bigint, type string, amount bigint, balance_before bigint, "
                     "balance_after bigint, game_session_id bigint, description string, metadata string, "
                     "created_at timestamp",
    "seed_commits": "id bigint, seed_hash string, seed string, revealed_at timestamp, created_at timestamp",
    "bet_requests": "seq bigint, ts timestamp, user_id bigint, body string",
    "bonus_claims": "seq bigint, ts timestamp, user_id bigint",
    "seed_events": "seq bigint, ts timestamp, user_id bigint, action string, seed string",
    "profile_updates": "seq bigint, ts timestamp, user_id bigint, username string, first_name string, "
                       "last_name string, language_code string",
    "login_log": "seq bigint, ts timestamp, init_data string",
    "result_messages": "seq bigint, ts timestamp, user_id bigint, data string",
    "cashouts": "round_id bigint, cashout double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of an export folder (one Parquet dataset per table), read with
    its known schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def distinct_rounds(rounds: DataFrame) -> DataFrame:
    """One row per round id.

    Overlapping exports repeat rows; repeated rows are exact copies, so keeping
    any copy is correct.  This is a single shuffle on ``id`` (uniform key).
    """
    return rounds.dropDuplicates(["id"])
