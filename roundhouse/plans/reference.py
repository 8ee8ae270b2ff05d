"""Reference SQL for the jobs, written for DuckDB over views named like the tables.

It restates each job's result independently of Spark (DuckDB's own JSON
parser and decimal casts) and serves as a cross-check in the test suite.
Each constant is named after the job it checks.
"""

from __future__ import annotations

_FIELDS = ["round_id", "player_id", "agent_id", "game_code", "bet_amount", "net_win", "currency",
           "balance_before", "balance_after", "is_free_spin", "jackpot_win", "round_time"]


def _kind(f: str) -> str:
    return f"k_{f}"


_KINDS = ",\n    ".join(
    f"CASE WHEN has_payload THEN json_type(j, '$.payload.{f}') END AS k_{f}" for f in _FIELDS)

_INT = "({k} = 'BIGINT' OR ({k} = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.payload.{f}') AS UBIGINT) <= 9223372036854775807))"
_NUM = "{k} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_TYPE_OK = {
    "round_id": "k_round_id = 'VARCHAR'", "game_code": "k_game_code = 'VARCHAR'",
    "currency": "k_currency = 'VARCHAR'", "round_time": "k_round_time = 'VARCHAR'",
    "player_id": _INT.format(k="k_player_id", f="player_id"),
    "agent_id": _INT.format(k="k_agent_id", f="agent_id"),
    "bet_amount": _NUM.format(k="k_bet_amount"), "net_win": _NUM.format(k="k_net_win"),
    "balance_before": _NUM.format(k="k_balance_before"),
    "balance_after": _NUM.format(k="k_balance_after"),
    "jackpot_win": _NUM.format(k="k_jackpot_win"),
    "is_free_spin": "k_is_free_spin = 'BOOLEAN'",
}


def _missing(f: str) -> str:
    if f in ("is_free_spin", "jackpot_win"):
        return (f"(k_{f} = 'NULL' OR (k_{f} IS NULL AND "
                f"coalesce(list_contains(declared, '{f}'), false)))")
    return f"(k_{f} IS NULL OR k_{f} = 'NULL')"


def _mismatch(f: str) -> str:
    if f in ("is_free_spin", "jackpot_win"):
        return f"(k_{f} IS NOT NULL AND NOT ({_TYPE_OK[f]}))"
    return f"(NOT ({_TYPE_OK[f]}))"


def _dec(f: str, scale: int = 2, prec: int = 18) -> str:
    return f"TRY_CAST(json_extract_string(j, '$.payload.{f}') AS DECIMAL({prec},{scale}))"


_MISSING = " OR ".join(_missing(f) for f in _FIELDS)
_MISMATCH = " OR ".join(_mismatch(f) for f in _FIELDS)
_AMOUNTS = ["bet_amount", "net_win", "balance_before", "balance_after", "jackpot_win"]

# Distinct records, their validation error and typed fields, and the ledger
# (conformance) error and ledger columns; one row per distinct record.
CHECKED = f"""
WITH rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM round_messages GROUP BY topic, "partition", "offset"
), txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS j0 FROM rec
), doc AS (
  SELECT *, CASE WHEN j0 IS NOT NULL AND json_valid(j0) AND json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM txt
), pay AS (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT', false) AS has_payload,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.schema.fields[*].field') END AS declared
  FROM doc
), kinds AS (
  SELECT *,
    {_KINDS}
  FROM pay
), v AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN NOT has_payload THEN 'missing_payload'
         WHEN {_MISSING} THEN 'missing_field'
         WHEN {_MISMATCH} THEN 'type_mismatch' END AS verror
  FROM kinds
), typed AS (
  SELECT topic, "partition", "offset", key, value, ts, j, verror,
    CASE WHEN k_round_id = 'VARCHAR' THEN json_extract_string(j, '$.payload.round_id') END AS round_id,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.player_id') AS BIGINT) END AS player_id,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.agent_id') AS BIGINT) END AS agent_id,
    CASE WHEN verror IS NULL THEN json_extract_string(j, '$.payload.game_code') END AS game_code,
    CASE WHEN verror IS NULL THEN json_extract_string(j, '$.payload.currency') END AS currency,
    CASE WHEN verror IS NULL THEN json_extract_string(j, '$.payload.round_time') END AS round_time_text,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.bet_amount') AS DOUBLE) END AS bet_d,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.net_win') AS DOUBLE) END AS net_d,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.balance_before') AS DOUBLE) END AS bb_d,
    CASE WHEN verror IS NULL THEN CAST(json_extract_string(j, '$.payload.balance_after') AS DOUBLE) END AS ba_d,
    CASE WHEN verror IS NULL THEN {_dec('bet_amount')} END AS bet_amount,
    CASE WHEN verror IS NULL THEN {_dec('net_win')} END AS net_win,
    CASE WHEN verror IS NULL THEN {_dec('balance_before')} END AS balance_before,
    CASE WHEN verror IS NULL THEN {_dec('balance_after')} END AS balance_after,
    CASE WHEN verror IS NULL THEN coalesce(CAST(json_extract(j, '$.payload.is_free_spin') AS BOOLEAN), false) END AS is_free_spin,
    CASE WHEN verror IS NULL AND k_jackpot_win IS NOT NULL THEN {_dec('jackpot_win')}
         WHEN verror IS NULL THEN CAST(0 AS DECIMAL(18,2)) END AS jackpot_win,
    CASE WHEN verror IS NULL AND k_jackpot_win IS NOT NULL THEN CAST(json_extract_string(j, '$.payload.jackpot_win') AS DOUBLE) END AS jp_d,
    CASE WHEN verror IS NULL AND regexp_full_match(json_extract_string(j, '$.payload.round_time'),
                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(json_extract_string(j, '$.payload.round_time'), '%Y-%m-%d %H:%M:%S') END AS round_time
  FROM v
), checked AS (
  SELECT *,
    CASE WHEN verror IS NOT NULL THEN verror
         WHEN length(round_id) > 64 OR length(game_code) > 32 OR length(currency) > 10 THEN 'too_long'
         WHEN bet_amount IS NULL OR net_win IS NULL OR balance_before IS NULL OR balance_after IS NULL
              OR jackpot_win IS NULL THEN 'decimal_overflow'
         WHEN round_time IS NULL THEN 'bad_timestamp' END AS error
  FROM typed
), conformed AS (
  SELECT * FROM checked WHERE error IS NULL
), settled AS (
  SELECT * FROM conformed
  QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY ts, "partition", "offset") = 1
)
"""

VALIDATE_ROUND_MESSAGES = CHECKED + """
SELECT topic, "partition", "offset", round_id, verror AS error FROM checked
"""

CONFORM_TO_LEDGER = CHECKED + """
SELECT topic, "partition", "offset", round_id, player_id, agent_id, game_code, bet_amount, net_win,
       currency, balance_before, balance_after, is_free_spin, jackpot_win, round_time
FROM conformed
"""

LEDGER_DEAD_LETTERS = CHECKED + """
SELECT key, value, topic, "partition", "offset", ts AS "timestamp", error
FROM checked WHERE error IS NOT NULL
"""

PLAYER_GAME_NETWIN = CHECKED + """
SELECT CAST(player_id AS VARCHAR) || '_' || game_code AS player_game_key,
       sum(net_d - bet_d) AS net_win
FROM checked WHERE verror IS NULL GROUP BY 1
"""

PLAYER_GAME_NETWIN_DECIMAL = CHECKED + """
SELECT CAST(player_id AS VARCHAR) || '_' || game_code AS player_game_key,
       CAST(sum(CAST(json_extract_string(j, '$.payload.net_win') AS DECIMAL(30,4))
                - CAST(json_extract_string(j, '$.payload.bet_amount') AS DECIMAL(30,4))) AS DECIMAL(38,4)) AS net_win
FROM checked WHERE verror IS NULL GROUP BY 1
"""

PLAYER_GAME_NETWIN_DEDUPED = CHECKED + """
SELECT CAST(player_id AS VARCHAR) || '_' || game_code AS player_game_key,
       sum(net_d - bet_d) AS net_win
FROM (SELECT * FROM checked WHERE verror IS NULL
      QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY ts, "partition", "offset") = 1)
GROUP BY 1
"""

NETWIN_AS_OF = CHECKED + """
SELECT CAST(player_id AS VARCHAR) || '_' || game_code AS player_game_key,
       sum(net_d - bet_d) AS net_win
FROM checked WHERE verror IS NULL AND ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY 1
"""

_KEY = "CAST(player_id AS VARCHAR) || '_' || game_code"

DECODE_KEYS = CHECKED + """
SELECT topic, "partition", "offset", CAST(key AS VARCHAR) AS key_text,
       CASE WHEN has_payload AND json_type(j, '$.payload.round_id') = 'VARCHAR'
            THEN json_extract_string(j, '$.payload.round_id') END AS payload_round_id,
       CAST(key AS VARCHAR) = payload_round_id AS key_matches
FROM (SELECT c.*, p.has_payload FROM checked c JOIN pay p USING (topic, "partition", "offset"))
"""

PLAYER_GAME_NETWIN_CHANGELOG = CHECKED + f"""
SELECT topic, "partition", "offset", {_KEY} AS player_game_key, round_id,
       round_time_text AS round_time, net_d - bet_d AS delta,
       sum(net_d - bet_d) OVER (PARTITION BY {_KEY}
           ORDER BY round_time_text, round_id, ts, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net_win
FROM checked WHERE verror IS NULL
"""

TOP_PLAYER_GAMES = CHECKED + f"""
SELECT CAST(row_number() OVER (ORDER BY net_win DESC, player_game_key) AS INTEGER) AS rank,
       player_game_key, net_win
FROM (SELECT {_KEY} AS player_game_key, sum(net_d - bet_d) AS net_win
      FROM checked WHERE verror IS NULL GROUP BY 1)
QUALIFY rank <= 100
"""

PARTITION_END_OFFSETS = """
SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records
FROM round_messages GROUP BY topic, "partition"
"""

COMMITTED_OFFSETS = """
SELECT group_id, topic, "partition", committed_offset, commit_time
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY commit_time DESC, committed_offset DESC) = 1
"""

_CURRENT_COMMITS = """
WITH cur AS (
  SELECT group_id, topic, "partition", committed_offset FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
), recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM round_messages
)
"""

CONSUMER_LAG = _CURRENT_COMMITS + """
, parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY 1, 2)
, pairs AS (SELECT g.group_id, p.topic, p."partition", p.end_offset
            FROM (SELECT DISTINCT group_id FROM offset_commits) g, parts p)
SELECT pr.group_id, pr.topic, pr."partition", c.committed_offset, pr.end_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = pr.topic AND r."partition" = pr."partition"
          AND (c.committed_offset IS NULL OR r."offset" >= c.committed_offset)) AS lag
FROM pairs pr LEFT JOIN cur c USING (group_id, topic, "partition")
"""

RESUME_FROM_COMMITS = """
WITH cur AS (
  SELECT topic, "partition", committed_offset FROM offset_commits
  WHERE group_id = 'connect-ledger-sink'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
), rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM round_messages GROUP BY topic, "partition", "offset"
)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r.ts AS "timestamp"
FROM rec r LEFT JOIN cur c USING (topic, "partition")
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
"""

PARTITION_SKEW = """
WITH rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key
  FROM round_messages GROUP BY topic, "partition", "offset"
), per AS (
  SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS distinct_keys,
         count(*) FILTER (WHERE key IS NULL) AS null_keys
  FROM rec GROUP BY 1, 2
)
SELECT topic, "partition", records, distinct_keys, null_keys,
       records / sum(records) OVER (PARTITION BY topic) AS share
FROM per
"""

THROUGHPUT_PER_SECOND = """
WITH rec AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts
  FROM round_messages GROUP BY topic, "partition", "offset"
), per AS (
  SELECT date_trunc('second', timezone('UTC', ts)) AS second_start, count(*) AS records
  FROM rec GROUP BY 1
)
SELECT second_start, records,
       sum(records) OVER (ORDER BY second_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_total
FROM per
"""

DEAD_LETTER_SUMMARY = CHECKED + """
SELECT error, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records
FROM checked WHERE error IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT = CHECKED + """
SELECT band, count(*) AS records, max(late) AS max_lateness_seconds
FROM (SELECT (epoch_us(ts) - epoch_us(round_time)) / 1e6 AS late,
             CASE WHEN late < 0 THEN 'early' WHEN late < 60 THEN 'under_1m'
                  WHEN late < 3600 THEN '1m_to_1h' WHEN late < 86400 THEN '1h_to_24h'
                  ELSE 'over_24h' END AS band
      FROM conformed)
GROUP BY band
"""

DUPLICATE_DELIVERY_REPORT = """
WITH rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM round_messages GROUP BY topic, "partition", "offset"
)
SELECT CAST(key AS VARCHAR) AS round_key, count(*) AS copies, min(ts) AS first_timestamp,
       max(ts) AS last_timestamp,
       (count(DISTINCT value) <= 1 AND (count(value) = 0 OR count(value) = count(*))) AS identical
FROM rec WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2
"""

HOT_KEY_REPORT = CHECKED + f"""
SELECT player_game_key, records, share FROM (
  SELECT {_KEY} AS player_game_key, count(*) AS records,
         count(*) / sum(count(*)) OVER () AS share
  FROM checked WHERE verror IS NULL GROUP BY 1)
WHERE share >= 0.01
"""

_LEDGER_COLS = ("round_id, player_id, agent_id, game_code, bet_amount, net_win, currency, "
                "balance_before, balance_after, is_free_spin, jackpot_win, round_time")

LEDGER_NEW_ROWS = CHECKED + f"""
SELECT {_LEDGER_COLS} FROM conformed
WHERE round_id NOT IN (SELECT round_id FROM ledger_rounds)
QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY ts, "partition", "offset") = 1
"""

LEDGER_KEY_CONFLICTS = CHECKED + """
SELECT c.round_id, count(*) AS records, bool_or(l.round_id IS NOT NULL) AS in_ledger
FROM conformed c LEFT JOIN ledger_rounds l USING (round_id)
GROUP BY c.round_id
HAVING count(*) > 1 OR bool_or(l.round_id IS NOT NULL)
"""

LEDGER_ROW_COUNT = CHECKED + """
, added AS (
  SELECT round_id FROM conformed WHERE round_id NOT IN (SELECT round_id FROM ledger_rounds)
  GROUP BY round_id)
SELECT (SELECT count(*) FROM ledger_rounds) + (SELECT count(*) FROM added) AS rows,
       (SELECT count(*) FROM ledger_rounds) AS existing, (SELECT count(*) FROM added) AS added
"""

LEDGER_TOPIC_RECONCILIATION = CHECKED + f"""
SELECT status, count(*) AS rounds FROM (
  SELECT CASE WHEN s.round_id IS NULL THEN 'ledger_only'
              WHEN l.round_id IS NULL THEN 'topic_only'
              WHEN l.player_id = s.player_id AND l.agent_id = s.agent_id
                   AND l.game_code = s.game_code AND l.bet_amount = s.bet_amount
                   AND l.net_win = s.net_win AND l.currency = s.currency
                   AND l.balance_before = s.balance_before AND l.balance_after = s.balance_after
                   AND l.is_free_spin = s.is_free_spin AND l.jackpot_win = s.jackpot_win
                   AND l.round_time = s.round_time THEN 'same'
              ELSE 'differ' END AS status
  FROM ledger_rounds l FULL OUTER JOIN settled s ON l.round_id = s.round_id)
GROUP BY status
"""

DELIVERY_ACCOUNTING = CHECKED + """
, winners AS (
  SELECT topic, "partition", "offset" FROM conformed
  WHERE round_id NOT IN (SELECT round_id FROM ledger_rounds)
  QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY ts, "partition", "offset") = 1)
SELECT c.topic, c."partition", count(*) AS records, count(w."offset") AS written,
       count(*) FILTER (WHERE c.error IS NULL AND w."offset" IS NULL) AS skipped,
       count(*) FILTER (WHERE c.error IS NOT NULL) AS dead_letters
FROM checked c LEFT JOIN winners w USING (topic, "partition", "offset")
GROUP BY 1, 2
"""


def _rtp(by: str, select: str) -> str:
    return CHECKED + f"""
SELECT {select}, count(*) AS rounds, CAST(sum(bet_amount) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(net_win) AS DECIMAL(38,2)) AS total_payout,
       CASE WHEN sum(bet_amount) <> 0 THEN CAST(sum(net_win) AS DOUBLE) / CAST(sum(bet_amount) AS DOUBLE) END AS rtp,
       rtp - 0.96 AS drift
FROM settled GROUP BY {by}
"""


RTP_BY_GAME = _rtp("game_code", "game_code")
RTP_BY_AGENT = _rtp("agent_id", "agent_id")
RTP_BY_PLAYER = _rtp("player_id", "player_id")
RTP_HOURLY_BY_GAME = _rtp("game_code, date_trunc('hour', round_time)",
                          "game_code, date_trunc('hour', round_time) AS window_start")

PAYOUT_PROFILE = CHECKED + """
SELECT game_code, tier, count(*) AS rounds,
       count(*) / sum(count(*)) OVER (PARTITION BY game_code) AS share,
       CAST(sum(net_win) AS DECIMAL(38,2)) AS total_payout
FROM (SELECT *, CASE WHEN jackpot_win > 0 THEN 'jackpot' WHEN is_free_spin THEN 'free_spin'
                     WHEN net_win = 0 THEN 'loss' WHEN net_win >= 3 * bet_amount THEN 'big'
                     ELSE 'small' END AS tier FROM settled)
GROUP BY game_code, tier
"""

_DISTINCT_VALID = """
, dv AS (SELECT * FROM checked WHERE verror IS NULL
         QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY ts, "partition", "offset") = 1)
"""

BALANCE_AUDIT = CHECKED + _DISTINCT_VALID + """
SELECT agent_id, count(*) AS rounds,
       count(*) FILTER (WHERE abs(bb_d - bet_d + net_d - ba_d) > 1e-6) AS broken
FROM dv GROUP BY agent_id
"""

BALANCE_MISMATCH_ROUNDS = CHECKED + _DISTINCT_VALID + """
SELECT round_id, player_id, agent_id, bb_d AS balance_before, ba_d AS balance_after,
       bb_d - bet_d + net_d AS expected_after, ba_d - (bb_d - bet_d + net_d) AS difference
FROM dv WHERE abs(bb_d - bet_d + net_d - ba_d) > 1e-6
"""

DAILY_GAME_SUMMARY = CHECKED + """
SELECT CAST(round_time AS DATE) AS day, game_code, count(*) AS rounds,
       count(DISTINCT player_id) AS players,
       CAST(sum(bet_amount) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(net_win) AS DECIMAL(38,2)) AS total_payout,
       CAST(sum(net_win) - sum(bet_amount) AS DECIMAL(38,2)) AS player_net,
       count(*) FILTER (WHERE is_free_spin) AS free_spins,
       count(*) FILTER (WHERE jackpot_win > 0) AS jackpots
FROM settled GROUP BY 1, 2
"""

AGENT_DAILY_SETTLEMENT = """
SELECT agent_id, CAST(round_time AS DATE) AS day, count(*) AS rounds,
       count(DISTINCT player_id) AS players,
       CAST(sum(bet_amount) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(net_win) AS DECIMAL(38,2)) AS total_payout,
       CAST(sum(bet_amount) - sum(net_win) AS DECIMAL(38,2)) AS house_result
FROM ledger_rounds GROUP BY 1, 2
"""

PLAYER_DAILY_NETWIN = CHECKED + """
SELECT player_id, CAST(round_time AS DATE) AS day, count(*) AS rounds,
       count(DISTINCT game_code) AS games,
       CAST(sum(bet_amount) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(net_win - bet_amount) AS DECIMAL(38,2)) AS player_net
FROM settled GROUP BY 1, 2
"""

JACKPOT_REPORT = CHECKED + """
SELECT round_id, player_id, agent_id, game_code, bet_amount, net_win, jackpot_win, round_time
FROM settled WHERE jackpot_win > 0
"""

BIG_WIN_ALERTS = CHECKED + """
SELECT round_id, player_id, game_code, bet_amount, net_win,
       CASE WHEN bet_amount <> 0 THEN CAST(net_win AS DOUBLE) / CAST(bet_amount AS DOUBLE) END AS multiple,
       round_time
FROM settled WHERE net_win >= 20 * bet_amount OR jackpot_win > 0
"""

RAPID_PLAY_DETECTION = CHECKED + """
SELECT player_id, date_trunc('minute', round_time) AS minute, count(*) AS rounds
FROM settled GROUP BY 1, 2 HAVING count(*) > 5
"""

PLAYER_SESSIONS = CHECKED + """
, marked AS (
  SELECT *, CASE WHEN lag(round_time) OVER w IS NULL
                   OR round_time > lag(round_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM settled WINDOW w AS (PARTITION BY player_id ORDER BY round_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY round_time, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT player_id, min(round_time) AS session_start, max(round_time) AS session_end,
       count(*) AS rounds, CAST(sum(bet_amount) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(net_win - bet_amount) AS DECIMAL(38,2)) AS player_net
FROM numbered GROUP BY player_id, session_no
"""

ANONYMIZED_ROUND_EXPORT = CHECKED + """
SELECT round_id, CAST(NULL AS BIGINT) AS player_id, agent_id, game_code, bet_amount,
       net_win AS payout, is_free_spin, round_time
FROM settled
"""

KV_CURRENT_STATE = """
SELECT key, value, written_at FROM (
  SELECT * FROM kv_writes
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC,
                             value IS NOT NULL DESC, value DESC) = 1)
WHERE value IS NOT NULL
"""

RISK_KEYS_SCAN = f"""
SELECT key, value FROM ({KV_CURRENT_STATE}) WHERE starts_with(key, 'risk:round:')
"""

EXPIRE_RISK_KEYS = f"""
SELECT key, value, written_at,
       CASE WHEN starts_with(key, 'risk:round:') THEN written_at + INTERVAL 7 DAY END AS expires_at
FROM ({KV_CURRENT_STATE})
WHERE NOT starts_with(key, 'risk:round:')
   OR written_at + INTERVAL 7 DAY > TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

BLOCKED_PLAYER_ACTIVITY = CHECKED + f"""
, cur AS ({KV_CURRENT_STATE})
, blocked AS (
  SELECT TRY_CAST(substr(key, 13) AS BIGINT) AS player_id, written_at AS flagged_at
  FROM cur
  WHERE regexp_full_match(key, 'risk:player:[0-9]+')
    AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.flag') = 'VARCHAR' AND json_extract_string(value, '$.flag') = 'block')
SELECT b.player_id, any_value(b.flagged_at) AS flagged_at, count(*) AS rounds,
       CAST(sum(s.bet_amount) AS DECIMAL(38,2)) AS total_bet,
       min(s.round_time) AS first_round_time, max(s.round_time) AS last_round_time
FROM blocked b JOIN settled s ON s.player_id = b.player_id
WHERE s.round_time > timezone('UTC', b.flagged_at)
GROUP BY b.player_id
"""

READ_TOPICS = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp"
FROM round_messages WHERE topic IN ('slot_rounds') GROUP BY topic, "partition", "offset"
"""

AGENT_RTP_DRIFT_ALERTS = CHECKED + """
, hours AS (
  SELECT agent_id, date_trunc('hour', round_time) AS hour, count(*) AS n, sum(bet_amount) AS bet, sum(net_win) AS won
  FROM settled GROUP BY 1, 2
), runs AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY agent_id ORDER BY hour)) AS run FROM hours
  WHERE (bet > 0 AND (won > 1.16 * bet OR won < 0.76 * bet)) OR (bet < 0 AND (won < 1.16 * bet OR won > 0.76 * bet))
)
SELECT agent_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       CAST(sum(n) AS BIGINT) AS rounds, CAST(sum(bet) AS DECIMAL(38,2)) AS total_bet,
       CAST(sum(won) AS DECIMAL(38,2)) AS total_payout,
       CAST(sum(won) AS DOUBLE) / nullif(CAST(sum(bet) AS DOUBLE), 0) AS rtp, rtp - 0.96 AS drift
FROM runs GROUP BY agent_id, run HAVING count(*) >= 3
"""

LOSS_LIMIT_BREACHES = CHECKED + """
, played AS (
  SELECT *, CAST(round_time AS DATE) AS day, sum(bet_amount - net_win) OVER upto AS loss,
         count(*) OVER rest AS later_rounds, coalesce(sum(bet_amount) OVER rest, 0) AS later_bet
  FROM settled
  WINDOW upto AS (PARTITION BY player_id, CAST(round_time AS DATE) ORDER BY round_time, round_id
                  ROWS UNBOUNDED PRECEDING),
         rest AS (PARTITION BY player_id, CAST(round_time AS DATE) ORDER BY round_time, round_id
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT player_id, day, round_id, round_time, loss, later_rounds, later_bet FROM played WHERE loss >= 100
QUALIFY row_number() OVER (PARTITION BY player_id, day ORDER BY round_time, round_id) = 1
"""

SETTLEMENT_ADJUSTMENTS = CHECKED + """
, timed AS (
  SELECT agent_id, CAST(round_time AS DATE) AS day, bet_amount - net_win AS result, ts,
         ts >= CAST(CAST(round_time AS DATE) + INTERVAL 30 HOURS AS TIMESTAMPTZ) AS late
  FROM settled
)
SELECT agent_id, day, coalesce(sum(result) FILTER (NOT late), 0) AS closed_result,
       count(*) FILTER (late) AS late_rounds, sum(result) FILTER (late) AS adjustment,
       sum(result) AS final_result, max(ts) FILTER (late) AS last_arrival
FROM timed GROUP BY 1, 2 HAVING bool_or(late)
"""

DELIVERY_DELAY = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM round_messages),
waited AS (
  SELECT g.group_id, r.topic, r."partition", r."offset", r.ts, min(c.commit_time) AS delivered
  FROM rec r JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) g USING (topic)
  LEFT JOIN offset_commits c ON c.group_id = g.group_id AND c.topic = r.topic
       AND c."partition" = r."partition" AND c.committed_offset > r."offset"
  GROUP BY ALL
)
SELECT group_id, topic, date_trunc('hour', ts) AS hour, count(*) AS records,
       count(*) - count(delivered) AS undelivered,
       avg(epoch_us(delivered) - epoch_us(ts)) / 1e6 AS avg_delay_seconds,
       max(epoch_us(delivered) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM waited GROUP BY 1, 2, 3
"""

HOUSE_RESERVE_BY_GAME = """
WITH run AS (
  SELECT *, sum(bet_amount - net_win) OVER w AS result FROM ledger_rounds
  WINDOW w AS (PARTITION BY game_code ORDER BY round_time, round_id ROWS UNBOUNDED PRECEDING)
), fell AS (
  SELECT *, greatest(0, max(result) OVER w) - result AS fall FROM run
  WINDOW w AS (PARTITION BY game_code ORDER BY round_time, round_id ROWS UNBOUNDED PRECEDING)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_code ORDER BY fall DESC, round_time, round_id) AS deepest,
         sum(bet_amount - net_win) OVER (PARTITION BY game_code) AS final_result
  FROM fell
)
SELECT game_code, fall AS reserve, CASE WHEN fall > 0 THEN round_id END AS low_round_id,
       CASE WHEN fall > 0 THEN round_time END AS low_time, final_result
FROM ranked WHERE deepest = 1
"""

PAYOUT_SHIFT_BY_GAME = CHECKED + """
, paid AS (
  SELECT game_code, CAST(net_win * 100 AS DOUBLE) / CAST(bet_amount * 100 AS DOUBLE) AS multiple,
         round_time < TIMESTAMP '2026-03-16 00:00:00' AS old
  FROM settled WHERE bet_amount > 0
), upto AS (
  SELECT game_code, count(*) FILTER (old) OVER g AS n, count(*) FILTER (NOT old) OVER g AS m,
         count(*) FILTER (old) OVER w AS a, count(*) FILTER (NOT old) OVER w AS b
  FROM paid WINDOW g AS (PARTITION BY game_code),
       w AS (PARTITION BY game_code ORDER BY multiple RANGE UNBOUNDED PRECEDING)
)
SELECT game_code, n AS old_rounds, m AS new_rounds, max(abs(a / n - b / m)) AS shift,
       shift > sqrt(-ln(0.005) / 2 * (n + m) / (n * m)) AS changed
FROM upto WHERE n > 0 AND m > 0 GROUP BY 1, 2, 3
"""

ROUND_RISK_FEATURES = """
SELECT r.round_id, any_value(r.player_id) AS player_id, any_value(r.round_time) AS round_time,
       count(h.round_id) FILTER (near) AS rounds_before, coalesce(sum(h.bet_amount) FILTER (near), 0) AS bet_before,
       coalesce(sum(h.net_win - h.bet_amount) FILTER (near), 0) AS net_before,
       max(h.net_win) FILTER (near) AS largest_win_before,
       CAST(epoch(any_value(r.round_time)) - epoch(max(h.round_time)) AS DOUBLE) AS seconds_since_previous
FROM ledger_rounds r LEFT JOIN (SELECT * FROM ledger_rounds) h
  ON h.player_id = r.player_id AND h.round_time < r.round_time,
  LATERAL (SELECT h.round_time >= r.round_time - INTERVAL 24 HOURS AS near)
GROUP BY r.round_id
"""

RISK_FLAG_PERIODS = """
WITH flags AS (
  SELECT TRY_CAST(key[13:] AS BIGINT) AS player_id, written_at,
         CASE WHEN json_valid(value) AND json_type(value, '$.flag') = 'VARCHAR'
              THEN json_extract_string(value, '$.flag') END AS flag
  FROM kv_writes WHERE regexp_full_match(key, 'risk:player:(0|[1-9][0-9]*)') AND TRY_CAST(key[13:] AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, written_at ORDER BY value IS NOT NULL DESC, value DESC) = 1
), changes AS (
  SELECT * FROM flags
  QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY player_id ORDER BY written_at)
), periods AS (
  SELECT player_id, flag, written_at AS valid_from,
         lead(written_at) OVER (PARTITION BY player_id ORDER BY written_at) AS valid_to
  FROM changes
)
SELECT p.player_id, flag, valid_from, valid_to, count(round_id) AS rounds, coalesce(sum(bet_amount), 0) AS total_bet,
       coalesce(sum(net_win - bet_amount), 0) AS player_net
FROM periods p LEFT JOIN ledger_rounds r
  ON r.player_id = p.player_id AND CAST(r.round_time AS TIMESTAMPTZ) >= valid_from
     AND (valid_to IS NULL OR CAST(r.round_time AS TIMESTAMPTZ) < valid_to)
WHERE flag IS NOT NULL GROUP BY ALL
"""

TOPIC_ARCHIVE = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM round_messages)
SELECT topic, CAST(ts AS DATE) AS day, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM rec GROUP BY 1, 2, 3
"""
