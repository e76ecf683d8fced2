"""Queries on players and their transactions in the final tables."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs.merges import link_players
from keepstep.model.kinds import PLAYER, TRANSACTION_KINDS
from keepstep.operators import players
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return active transactions without a valid reference to an active player, with a suggested player ID."""
    warehouse = Warehouse(spark, folder)
    orphans = players.orphans(
        views.read_final_rows(warehouse, TRANSACTION_KINDS),
        warehouse.read(PLAYER.final),
    )
    return orphans.select(
        "source_entity", "business_key", "player_id", "problem", "suggested_player_id"
    )


def repair_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repair missing or incorrect player IDs and return every stored transaction's `player_id`."""
    warehouse = Warehouse(spark, folder).branch()
    link_players(warehouse)
    return views.read_final_rows(warehouse, TRANSACTION_KINDS).select(
        "source_entity", "business_key", "player_id"
    )


def player_money_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bets, payouts, deposits and withdrawals per active player, excluding deleted transactions."""
    warehouse = Warehouse(spark, folder)
    return players.money_summary(
        views.read_final_rows(warehouse, TRANSACTION_KINDS),
        warehouse.read(PLAYER.final),
    )


def link_player_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components by shared external ID, email or number."""
    return players.link_accounts(Warehouse(spark, folder).read(PLAYER.final))


# Equivalent DuckDB queries over views named after the tables. Tests compare their results with Spark's.

_ACTIVE_TRANSACTIONS_CTE = """
WITH transactions AS (
    SELECT *, lower(trim(brand_key, ' ')) || '|' || lower(trim(player_username, ' ')) AS named_key
    FROM (SELECT *, 'gameTx' AS source_entity FROM final_game_tx UNION ALL BY NAME SELECT * FROM final_wallet_tx)
    WHERE NOT is_source_deleted
)"""

ORPHAN_TRANSACTIONS_SQL = f"""{_ACTIVE_TRANSACTIONS_CTE}
SELECT t.source_entity, t.business_key, t.player_id,
    CASE WHEN t.player_id IS NULL THEN 'no_player_id'
        WHEN linked.id IS NULL THEN 'dangling_player_id'
        WHEN t.player_id IS DISTINCT FROM named.id THEN 'wrong_player'
        WHEN named.is_source_deleted THEN 'deleted_player' END AS problem,
    named.id AS suggested_player_id
FROM transactions t
LEFT JOIN final_players named ON named.business_key = t.named_key
LEFT JOIN final_players linked ON linked.id = t.player_id
WHERE problem IS NOT NULL"""

PLAYER_MONEY_SUMMARY_SQL = f"""{_ACTIVE_TRANSACTIONS_CTE}
SELECT p.id AS player_id, p.business_key, p.wallet_balance,
    count(*) FILTER (WHERE source_entity = 'gameTx') AS game_count,
    coalesce(sum(bet_amount), 0) AS bet_total,
    coalesce(sum(payout_amount), 0) AS payout_total,
    coalesce(sum(amount) FILTER (WHERE source_entity = 'deposits' AND t.status = 'APPROVED'), 0) AS deposit_total,
    coalesce(sum(amount) FILTER (WHERE source_entity = 'withdrawals' AND t.status = 'APPROVED'), 0)
        AS withdrawal_total,
    max(t.source_created_at) AS last_activity_at
FROM final_players p LEFT JOIN transactions t ON t.named_key = p.business_key
WHERE NOT p.is_source_deleted
GROUP BY p.id, p.business_key, p.wallet_balance"""
