"""Key expressions: the composite player-game key and namespaced store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def player_game_key(player_id: Column | str = "player_id",
                    game_code: Column | str = "game_code") -> Column:
    """``<decimal player id>_<game code as sent>``, e.g. ``7_SLOT_FORTUNE_TIGER``.

    Uses ``concat``, so the key is NULL when either part is NULL.
    """
    return F.concat(F.col(player_id).cast("string") if isinstance(player_id, str)
                    else player_id.cast("string"),
                    F.lit("_"),
                    F.col(game_code) if isinstance(game_code, str) else game_code)


def split_player_game_key(key: Column | str = "player_game_key") -> tuple[Column, Column]:
    """Recover (player_id, game_code); game codes hold '_', so split on the first one."""
    k = F.col(key) if isinstance(key, str) else key
    pos = F.instr(k, "_")
    return (k.substr(F.lit(1), pos - 1).cast("bigint"), k.substr(pos + 1, F.length(k)))


def kv_key(prefix: str, key: Column | str) -> Column:
    """Namespaced store key ``<prefix>:<key>`` (the prefix may already end in ':')."""
    sep = "" if prefix.endswith(":") else ":"
    return F.concat(F.lit(prefix + sep), F.col(key) if isinstance(key, str) else key)
