"""Jobs over the trading agents' logs: ledgers, run reports and replay memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.models import value_networks as VN
from barwise.operators import bars as B
from barwise.operators import ledger as L
from barwise.operators import memory as M
from barwise.session import job_path
from barwise.sources.sinks import replace_table
from barwise.sources.tables import Tables


def clean_action_log(spark: SparkSession, folder: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """The normalised action log; unreadable actions are written to quarantine."""
    clean, quarantine = L.split_action_log(Tables(spark, folder).agent_actions)
    replace_table(quarantine, quarantine_path or job_path(spark, "action_quarantine", folder))
    return clean


def ledger_rows(spark: SparkSession, folder: str, env: str | None = None,
                context: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return L.ledger(t.agent_actions, t.agent_runs, B.current_bars(t.daily_bars), env, context)


def ledger_unit(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_rows(spark, folder, L.UNIT_SHARE).select(*L.LEDGER_COLUMNS)


def ledger_all_in(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_rows(spark, folder, L.ALL_IN).select(*L.LEDGER_COLUMNS)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    return L.account_statement(ledger_rows(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.ledger_summary(t.agent_actions, t.agent_runs, B.current_bars(t.daily_bars))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_leaderboard(run_summary(spark, folder))


def state_features(spark: SparkSession, folder: str) -> DataFrame:
    return L.state_features(ledger_rows(spark, folder, context=L.CURRENT_BAR))


def transitions(spark: SparkSession, folder: str) -> DataFrame:
    return L.transitions(ledger_rows(spark, folder, context=L.BAR_CONTEXT))


def td_targets_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Temporal-difference errors of the logged steps by each run's saved network."""
    t = Tables(spark, folder)
    runs = t.agent_runs.join(t.value_networks.select("run_id"), "run_id", "left_semi")
    rows = L.ledger(t.agent_actions, runs, B.current_bars(t.daily_bars), context=L.BAR_CONTEXT)
    return VN.td_errors(L.transitions(rows, with_env=True), VN.run_networks(t.value_networks))


def greedy_policy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every run had it followed its saved network."""
    t = Tables(spark, folder)
    return VN.greedy_ledger(t.agent_runs, B.current_bars(t.daily_bars), VN.run_networks(t.value_networks))


def recent_transitions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.recent_transitions(t.agent_actions, t.agent_runs)


def sample_transitions(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    return M.sample_transitions(recent_transitions(spark, folder), seed)


def exploration_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.exploration_schedule(t.agent_actions, t.agent_runs)
