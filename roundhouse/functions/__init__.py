"""Column expressions shared by the operators (all JVM-side built-ins)."""

from roundhouse.functions.keys import kv_key, player_game_key, split_player_game_key
from roundhouse.functions.money import (
    exact_amount, money, net_result, parse_round_time, format_round_time,
    expected_balance_after, round_time_is_valid)
from roundhouse.functions.jsontypes import json_kind

__all__ = [
    "kv_key", "player_game_key", "split_player_game_key", "exact_amount",
    "money", "net_result", "parse_round_time", "format_round_time",
    "expected_balance_after", "round_time_is_valid", "json_kind",
]
