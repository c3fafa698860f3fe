"""What the jobs in :mod:`cardsentry.jobs` return, stated as plain SQL.

Each constant is a DuckDB query over the raw input tables registered as views under
their own names (``card_transactions``, ``src_clients``, ...). They restate the
business rules independently of the Spark code and serve as its test: the tests run
both and compare the rows.
"""

from __future__ import annotations

# White space stripped around identifiers (ASCII white space, Unicode separators,
# NEL and the information separators), as an RE2 character class.
_WS = r"[\t\n\x0b\f\r \p{Z}\x{85}\x{1c}-\x{1f}]"


def _strip(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _snapshot(table: str, key: str, day: str) -> str:
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (
        PARTITION BY {key}
        ORDER BY coalesce(update_dt, create_dt) IS NULL, coalesce(update_dt, create_dt) DESC
      ) AS _rn
      FROM {table}
      WHERE coalesce(update_dt, create_dt) IS NULL OR coalesce(update_dt, create_dt) <= DATE '{day}'
    ) WHERE _rn = 1"""


SCAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id AS trans_id,
       CASE WHEN regexp_full_match(transaction_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_cast(transaction_date AS TIMESTAMP) END AS trans_date,
       CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt,
       {_strip('card_num')} AS card_num,
       oper_type, oper_result,
       {_strip('terminal')} AS terminal,
       file_token
FROM card_transactions
"""

SCAN_TERMINALS_SQL = f"""
SELECT {_strip('terminal_id')} AS terminal_id, {_strip('terminal_type')} AS terminal_type,
       {_strip('terminal_city')} AS terminal_city, {_strip('terminal_address')} AS terminal_address,
       file_token
FROM terminal_snapshots
"""

SCAN_BLACKLIST_SQL = f"""
SELECT {_strip('passport')} AS passport_num, entry_date AS entry_dt, file_token
FROM blacklist_entries
"""


def one_shot_ctes(day: str = "2024-03-15", last_token: str | None = None) -> str:
    """CTEs of the one-shot state: clients, accounts, cards, terminals, blacklist,
    facts, and ``tx`` (the enriched facts with the earliest listing date)."""
    cut = f"WHERE strptime(file_token, '%d%m%Y')::DATE <= DATE '{last_token}'" if last_token else ""
    return f"""
WITH
stx AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS token_dt FROM ({SCAN_TRANSACTIONS_SQL}) {cut}),
sterm AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS token_dt FROM ({SCAN_TERMINALS_SQL}) {cut}),
sblack AS (SELECT * FROM ({SCAN_BLACKLIST_SQL}) {cut}),
clients AS ({_snapshot('src_clients', 'client_id', day)}),
accounts AS (SELECT account AS account_num, * EXCLUDE (account) FROM ({_snapshot('src_accounts', 'account', day)})),
cards AS (SELECT card_num, account AS account_num, create_dt, update_dt FROM ({_snapshot('src_cards', 'card_num', day)})),
terminals AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY token_dt DESC) AS rn
    FROM sterm WHERE terminal_id IS NOT NULL) WHERE rn = 1),
blacklist AS (SELECT DISTINCT passport_num, entry_dt FROM sblack),
facts AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trans_id
      ORDER BY token_dt, trans_date NULLS LAST, card_num NULLS LAST, oper_type NULLS LAST,
               amt NULLS LAST, oper_result NULLS LAST, terminal NULLS LAST) AS rn
    FROM stx
    WHERE trans_id IS NOT NULL
      AND card_num IN (SELECT card_num FROM cards)
      AND terminal IN (SELECT terminal_id FROM terminals)) WHERE rn = 1),
holders AS (
  SELECT card_num, valid_to, passport_num, passport_valid_to,
         concat_ws(' ', last_name, first_name, patronymic) AS fio, phone
  FROM cards JOIN accounts USING (account_num) JOIN clients ON client_id = client),
tx AS (
  SELECT facts.*, terminal_city, holders.* EXCLUDE (card_num)
  FROM facts JOIN holders USING (card_num) LEFT JOIN terminals ON terminal_id = terminal),
listings AS (SELECT passport_num, min(entry_dt) AS listed_dt FROM blacklist GROUP BY ALL),
-- Every dated transaction with the latest success before it and with itself and the three before it.
told AS (
  SELECT tx.*, trans_date::DATE AS on_day, listed_dt,
         last_value(CASE oper_result WHEN 'SUCCESS' THEN {{'at': trans_date, 'city': terminal_city}} END IGNORE NULLS)
           OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS success,
         list({{'said': oper_result, 'amt': amt, 'at': trans_date}})
           OVER (so_far ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS run
  FROM tx LEFT JOIN listings USING (passport_num) WHERE trans_date IS NOT NULL
  WINDOW so_far AS (PARTITION BY card_num ORDER BY trans_date, trans_id)),
chain_hits AS (
  SELECT *, run[1].at AS t3 FROM told
  WHERE list_transform(run, lambda x: x.said) = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
    AND run[1].amt > run[2].amt AND run[2].amt > run[3].amt AND run[3].amt > run[4].amt),
all_events AS (
  SELECT trans_id, card_num, trans_date AS event_dt, passport_num AS passport, fio, phone,
         unnest(list_filter([
           CASE WHEN on_day > passport_valid_to OR on_day >= listed_dt
                THEN 'Операция по просроченному или заблокированному паспорту' END,
           CASE WHEN on_day > valid_to THEN 'Операция при недействующем договоре' END,
           CASE WHEN oper_result = 'SUCCESS' AND terminal_city <> success.city
                 AND trans_date <= success.at + INTERVAL 1 HOUR
                THEN 'Операции в разных городах в течение 1 часа' END,
           CASE WHEN trans_id IN (SELECT trans_id FROM chain_hits WHERE trans_date <= t3 + INTERVAL 20 MINUTE)
                THEN 'Попытка подбора суммы (цепочка за 20 минут)' END], lambda x: x IS NOT NULL)) AS event_type
  FROM told),
report AS (
  SELECT event_dt, passport,
         arg_min(fio, (fio IS NULL, fio, phone IS NULL, phone)) AS fio,
         arg_min(phone, (fio IS NULL, fio, phone IS NULL, phone)) AS phone,
         event_type, TIMESTAMP '2024-03-16 00:00:00' AS report_dt
  FROM all_events GROUP BY event_dt, passport, event_type)
"""


ONE_SHOT = one_shot_ctes()

ENRICH_TRANSACTIONS_SQL = ONE_SHOT + """
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, terminal_city, valid_to,
       passport_num, passport_valid_to, fio, phone FROM tx"""
FRAUD_PASSPORT_SQL = ONE_SHOT + "SELECT event_dt, passport, fio, phone, event_type FROM all_events WHERE event_type LIKE '%паспорту'"
FRAUD_CONTRACT_SQL = ONE_SHOT + "SELECT event_dt, passport, fio, phone, event_type FROM all_events WHERE event_type LIKE '%договоре'"
FRAUD_CITY_HOP_SQL = ONE_SHOT + "SELECT event_dt, passport, fio, phone, event_type FROM all_events WHERE event_type LIKE '%часа'"
FRAUD_AMOUNT_GUESSING_SQL = ONE_SHOT + "SELECT event_dt, passport, fio, phone, event_type FROM all_events WHERE event_type LIKE '%минут)'"
FRAUD_REPORT_SQL = ONE_SHOT + "SELECT * FROM report"


# ---- scans, sources, landing -------------------------------------------------------

LOAD_SUMMARY_SQL = """
WITH t AS (SELECT file_token, count(*) AS n FROM card_transactions GROUP BY 1),
     m AS (SELECT file_token, count(*) AS n FROM terminal_snapshots GROUP BY 1),
     b AS (SELECT file_token, count(*) AS n FROM blacklist_entries GROUP BY 1),
     k AS (SELECT file_token FROM t UNION SELECT file_token FROM m UNION SELECT file_token FROM b)
SELECT k.file_token, coalesce(t.n, 0) AS tx, coalesce(m.n, 0) AS terminals,
       coalesce(b.n, 0) AS passport_blacklist
FROM k LEFT JOIN t USING (file_token) LEFT JOIN m USING (file_token) LEFT JOIN b USING (file_token)
"""

SOURCE_SNAPSHOT_SQL = _snapshot("src_clients", "client_id", "2024-03-15")

SOURCE_INCREMENTAL_SQL = f"""
WITH s AS ({_snapshot('src_clients', 'client_id', '2024-02-29')}),
m AS (SELECT max(coalesce(update_dt, create_dt))::TIMESTAMP AS latest FROM s)
SELECT s.*, coalesce(m.latest, TIMESTAMP '2024-02-20 00:00:00') AS next_mark
FROM s, m
WHERE m.latest IS NULL OR coalesce(s.update_dt, s.create_dt)::TIMESTAMP > TIMESTAMP '2024-02-20 00:00:00'
"""

_LANDING_FILES = """
SELECT file_name, modified_at,
       CASE WHEN regexp_full_match(file_name, 'transactions_[0-9]{8}\\.txt') THEN 'transactions'
            WHEN regexp_full_match(file_name, 'terminals_[0-9]{8}\\.xlsx') THEN 'terminals'
            WHEN regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\\.xlsx') THEN 'blacklist'
       END AS kind,
       regexp_extract(file_name, '_([0-9]{8})\\.[a-z]+$', 1) AS file_token
FROM landing_files WHERE size_bytes > 0
"""

COMPLETE_BATCHES_SQL = f"""
WITH f AS (SELECT * FROM ({_LANDING_FILES}) WHERE kind IS NOT NULL)
SELECT file_token, strptime(file_token, '%d%m%Y')::DATE AS batch_date,
       max(file_name) FILTER (WHERE kind = 'transactions') AS transactions_file,
       max(file_name) FILTER (WHERE kind = 'terminals') AS terminals_file,
       max(file_name) FILTER (WHERE kind = 'blacklist') AS blacklist_file
FROM f GROUP BY file_token HAVING count(DISTINCT kind) = 3
ORDER BY batch_date
"""

PENDING_BATCHES_SQL = f"""
WITH f AS (SELECT * FROM ({_LANDING_FILES}) WHERE kind IS NOT NULL),
c AS (SELECT file_token, max(modified_at) AS ready_at FROM f GROUP BY file_token
      HAVING count(DISTINCT kind) = 3)
SELECT file_token, strptime(file_token, '%d%m%Y')::DATE AS batch_date, ready_at
FROM c WHERE strptime(file_token, '%d%m%Y')::DATE NOT BETWEEN DATE '2024-02-15' AND DATE '2024-02-29'
ORDER BY batch_date
"""

# ---- checks -------------------------------------------------------------------------

CHECK_UNIQUE_SQL = f"""
SELECT file_token, trans_id, count(*) AS rows FROM ({SCAN_TRANSACTIONS_SQL})
WHERE file_token IS NOT NULL AND trans_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = f"""
WITH cl AS ({_snapshot('src_clients', 'client_id', '2024-03-15')}),
ac AS ({_snapshot('src_accounts', 'account', '2024-03-15')}),
ca AS ({_snapshot('src_cards', 'card_num', '2024-03-15')}),
tx AS ({SCAN_TRANSACTIONS_SQL}),
te AS ({SCAN_TERMINALS_SQL})
SELECT 'accounts_client' AS check_name, client AS value, count(*) AS rows FROM ac
  WHERE client IS NOT NULL AND client NOT IN (SELECT client_id FROM cl WHERE client_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'cards_account', account, count(*) FROM ca
  WHERE account IS NOT NULL AND account NOT IN (SELECT account FROM ac WHERE account IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transactions_card', card_num, count(*) FROM tx
  WHERE card_num IS NOT NULL AND card_num NOT IN (SELECT card_num FROM ca WHERE card_num IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transactions_terminal', terminal, count(*) FROM tx
  WHERE terminal IS NOT NULL AND terminal NOT IN (SELECT terminal_id FROM te WHERE terminal_id IS NOT NULL) GROUP BY 2
"""


def _violations(table: str, source: str, required: list[str], limits: dict[str, int]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'required' AS rule, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {source}" for c in required]
    parts += [f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) "
              f"FROM {source}" for c, n in limits.items()]
    return " UNION ALL ".join(parts)


CHECK_COLUMNS_SQL = f"""
WITH tx AS ({SCAN_TRANSACTIONS_SQL}), te AS ({SCAN_TERMINALS_SQL}), bl AS ({SCAN_BLACKLIST_SQL}),
cl AS ({_snapshot('src_clients', 'client_id', '2024-03-15')}),
ac AS ({_snapshot('src_accounts', 'account', '2024-03-15')}),
ca AS ({_snapshot('src_cards', 'card_num', '2024-03-15')}),
v AS (
{_violations('transactions', 'tx', ['trans_id'], {c: 32 for c in ['trans_id', 'card_num', 'oper_type', 'oper_result', 'terminal', 'file_token']})}
UNION ALL {_violations('terminals', 'te', ['terminal_id'], {'terminal_id': 32, 'terminal_type': 32, 'terminal_city': 64, 'terminal_address': 256, 'file_token': 32})}
UNION ALL {_violations('blacklist', 'bl', ['passport_num', 'entry_dt'], {'passport_num': 32, 'file_token': 32})}
UNION ALL {_violations('clients', 'cl', ['client_id'], {'client_id': 16, 'last_name': 64, 'first_name': 64, 'patronymic': 64, 'passport_num': 32, 'phone': 32})}
UNION ALL {_violations('accounts', 'ac', ['account'], {'account': 32, 'client': 16})}
UNION ALL {_violations('cards', 'ca', ['card_num'], {'card_num': 32, 'account': 32})})
SELECT * FROM v WHERE violations > 0
"""

# ---- deduplicated transactions ---------------------------------------------------------

DEDUP_CTE = f"""
WITH stx AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS token_dt FROM ({SCAN_TRANSACTIONS_SQL})),
dx AS (
  SELECT * EXCLUDE (rn, token_dt) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trans_id
      ORDER BY token_dt, trans_date NULLS LAST, card_num NULLS LAST, oper_type NULLS LAST,
               amt NULLS LAST, oper_result NULLS LAST, terminal NULLS LAST) AS rn
    FROM stx WHERE trans_id IS NOT NULL) WHERE rn = 1)
"""

CARD_DAILY_ACTIVITY_SQL = DEDUP_CTE + """
SELECT card_num, trans_date::DATE AS day, count(*) AS tx_count,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS success_count,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
       coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM dx WHERE card_num IS NOT NULL AND trans_date IS NOT NULL GROUP BY 1, 2
"""

TERMINAL_DAILY_VOLUME_SQL = DEDUP_CTE + """
SELECT terminal, trans_date::DATE AS day, count(*) AS tx_count, count(DISTINCT card_num) AS cards,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
       coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM dx WHERE terminal IS NOT NULL AND trans_date IS NOT NULL GROUP BY 1, 2
"""

CITY_DAILY_VOLUME_SQL = DEDUP_CTE.replace("WITH ", f"""WITH
sterm AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS token_dt FROM ({SCAN_TERMINALS_SQL})),
terms AS (SELECT terminal_id, terminal_city FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY token_dt DESC) AS rn
    FROM sterm WHERE terminal_id IS NOT NULL) WHERE rn = 1),
""", 1) + """
SELECT t.terminal_city, dx.trans_date::DATE AS day, count(*) AS tx_count,
       count(DISTINCT dx.card_num) AS cards,
       coalesce(sum(dx.amt) FILTER (WHERE dx.oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM dx JOIN terms t ON t.terminal_id = dx.terminal
WHERE dx.trans_date IS NOT NULL AND t.terminal_city IS NOT NULL GROUP BY 1, 2
"""

REJECT_RATE_BY_TERMINAL_SQL = DEDUP_CTE + """
SELECT terminal, count(*) AS tx_count, count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
       (count(*) FILTER (WHERE oper_result = 'REJECT'))::DOUBLE / count(*) AS reject_rate
FROM dx WHERE terminal IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
"""

TOP_TERMINALS_BY_AMOUNT_SQL = DEDUP_CTE + """
, per AS (SELECT trans_date::DATE AS day, terminal,
                 sum(amt) FILTER (WHERE oper_result = 'SUCCESS')::DECIMAL(28,2) AS success_amount
          FROM dx WHERE terminal IS NOT NULL AND trans_date IS NOT NULL GROUP BY 1, 2)
SELECT day, rank, terminal, success_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY success_amount DESC, terminal) AS rank
  FROM per WHERE success_amount IS NOT NULL) WHERE rank <= 10
"""

CARD_LAST_ACTIVITY_SQL = DEDUP_CTE + f"""
, ca AS ({_snapshot('src_cards', 'card_num', '2024-03-15')})
SELECT ca.card_num, count(dx.trans_id) AS tx_count,
       max(dx.trans_date) FILTER (WHERE dx.oper_result = 'SUCCESS') AS last_success_dt
FROM ca LEFT JOIN dx ON dx.card_num = ca.card_num GROUP BY 1
"""

AMOUNT_ANOMALY_SCORES_SQL = DEDUP_CTE + """
, s AS (SELECT card_num, count(*) AS n, median(amt::DOUBLE) AS med FROM dx
        WHERE oper_result = 'SUCCESS' AND amt IS NOT NULL AND card_num IS NOT NULL GROUP BY 1),
m AS (SELECT dx.card_num, median(abs(dx.amt::DOUBLE - s.med)) AS mad FROM dx JOIN s USING (card_num)
      WHERE dx.oper_result = 'SUCCESS' AND dx.amt IS NOT NULL GROUP BY 1)
SELECT dx.trans_id, dx.card_num,
       CASE WHEN s.n >= 5 AND m.mad <> 0 THEN (dx.amt::DOUBLE - s.med) / (1.4826 * m.mad) END AS robust_z
FROM dx LEFT JOIN s USING (card_num) LEFT JOIN m USING (card_num)
WHERE dx.card_num IS NOT NULL AND dx.amt IS NOT NULL
"""

# ---- lines as delivered ------------------------------------------------------------------

LATE_TRANSACTIONS_SQL = f"""
SELECT file_token, (strptime(file_token, '%d%m%Y')::DATE - trans_date::DATE)::INTEGER AS days_late,
       count(*) AS rows
FROM ({SCAN_TRANSACTIONS_SQL})
WHERE trans_date IS NOT NULL AND strptime(file_token, '%d%m%Y')::DATE - trans_date::DATE >= 1
GROUP BY 1, 2
"""

REPEATED_DELIVERIES_SQL = f"""
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal,
       count(*) AS deliveries, count(DISTINCT file_token) AS tokens
FROM ({SCAN_TRANSACTIONS_SQL})
GROUP BY ALL HAVING count(*) >= 2
"""

TRANS_ID_CONFLICTS_SQL = f"""
WITH s AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS token_dt FROM ({SCAN_TRANSACTIONS_SQL})
           WHERE trans_id IS NOT NULL),
v AS (SELECT trans_id, count(*) AS versions FROM (
        SELECT DISTINCT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal FROM s)
      GROUP BY 1),
k AS (SELECT trans_id, amt AS kept_amt FROM (
        SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY token_dt, trans_date NULLS LAST,
               amt NULLS LAST, card_num NULLS LAST, oper_type NULLS LAST, oper_result NULLS LAST,
               terminal NULLS LAST) AS rn FROM s) WHERE rn = 1)
SELECT s.trans_id, v.versions, count(*) AS deliveries,
       arg_min(s.file_token, s.token_dt) AS first_token, arg_max(s.file_token, s.token_dt) AS last_token,
       any_value(k.kept_amt) AS kept_amt
FROM s JOIN v USING (trans_id) JOIN k USING (trans_id)
WHERE v.versions >= 2 GROUP BY s.trans_id, v.versions
"""

TERMINAL_MOVES_SQL = f"""
WITH s AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS d FROM ({SCAN_TERMINALS_SQL})
           WHERE terminal_id IS NOT NULL),
p AS (SELECT terminal_id, file_token, terminal_city,
             lag(file_token) OVER w AS from_token, lag(terminal_city) OVER w AS old_city,
             row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY terminal_id ORDER BY d))
SELECT terminal_id, from_token, file_token AS to_token, old_city, terminal_city AS new_city
FROM p WHERE rn > 1 AND old_city IS DISTINCT FROM terminal_city
"""

CLIENT_CARD_PORTFOLIO_SQL = f"""
WITH cl AS ({_snapshot('src_clients', 'client_id', '2024-03-15')}),
ac AS ({_snapshot('src_accounts', 'account', '2024-03-15')}),
ca AS ({_snapshot('src_cards', 'card_num', '2024-03-15')}),
a AS (SELECT client, count(*) AS accounts,
             count(*) FILTER (WHERE valid_to IS NULL OR valid_to >= DATE '2024-03-15') AS open_accounts
      FROM ac GROUP BY 1),
c AS (SELECT ac.client, count(*) AS cards FROM ca JOIN ac ON ac.account = ca.account GROUP BY 1)
SELECT cl.client_id, coalesce(a.accounts, 0) AS accounts, coalesce(a.open_accounts, 0) AS open_accounts,
       coalesce(c.cards, 0) AS cards
FROM cl LEFT JOIN a ON a.client = cl.client_id LEFT JOIN c ON c.client = cl.client_id
"""

FACT_BLACKLIST_SQL = f"SELECT DISTINCT passport_num, entry_dt FROM ({SCAN_BLACKLIST_SQL})"

# ---- reports over the one-shot state -------------------------------------------------------

CLIENT_FRAUD_SUMMARY_SQL = ONE_SHOT + """
SELECT passport, min(fio) AS fio, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'Операция по просроченному или заблокированному паспорту') AS passport_events,
       count(*) FILTER (WHERE event_type = 'Операция при недействующем договоре') AS contract_events,
       count(*) FILTER (WHERE event_type = 'Операции в разных городах в течение 1 часа') AS city_events,
       count(*) FILTER (WHERE event_type = 'Попытка подбора суммы (цепочка за 20 минут)') AS amount_events,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
FROM report GROUP BY passport
"""

FRAUD_EVENTS_BY_DAY_SQL = ONE_SHOT + """
SELECT event_dt::DATE AS day, event_type, count(*) AS events, count(DISTINCT passport) AS passports
FROM report GROUP BY 1, 2
"""

BLACKLIST_HITS_SQL = ONE_SHOT + """
, f AS (SELECT passport_num, min(entry_dt) AS first_entry_dt FROM blacklist GROUP BY 1)
SELECT f.passport_num, f.first_entry_dt,
       (SELECT min(client_id) FROM clients c WHERE c.passport_num = f.passport_num) AS client_id,
       (SELECT count(*) FROM tx WHERE tx.passport_num = f.passport_num
          AND tx.trans_date::DATE >= f.first_entry_dt) AS transactions
FROM f
"""

EXPIRED_PASSPORT_ACTIVITY_SQL = ONE_SHOT + """
SELECT a.client AS client_id, tx.passport_num, tx.passport_valid_to, count(*) AS transactions,
       min(tx.trans_date) AS first_after
FROM tx JOIN cards c ON c.card_num = tx.card_num JOIN accounts a ON a.account_num = c.account_num
WHERE tx.passport_valid_to IS NOT NULL AND tx.trans_date::DATE > tx.passport_valid_to
GROUP BY 1, 2, 3
"""

EXPIRED_CONTRACT_ACTIVITY_SQL = ONE_SHOT + """
SELECT c.account_num, a.client, tx.valid_to, count(*) AS transactions,
       coalesce(sum(tx.amt) FILTER (WHERE tx.oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM tx JOIN cards c ON c.card_num = tx.card_num JOIN accounts a ON a.account_num = c.account_num
WHERE tx.valid_to IS NOT NULL AND tx.trans_date::DATE > tx.valid_to
GROUP BY 1, 2, 3
"""

NEAR_MISS_CHAINS_SQL = ONE_SHOT + """
SELECT card_num, trans_id, trans_date AS event_dt,
       floor(epoch(trans_date) - epoch(t3))::BIGINT AS span_seconds
FROM chain_hits
WHERE trans_date - t3 > INTERVAL 20 MINUTE AND trans_date - t3 <= INTERVAL 30 MINUTE
"""

CHAIN_LENGTH_SENSITIVITY_SQL = ONE_SHOT + """
, numbered AS (SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS place
               FROM tx WHERE trans_date IS NOT NULL),
-- For every success: the attempts up to five places before it, nearest first.
attempts AS (
  SELECT s.trans_id, s.place - a.place AS back, a.trans_date,
         a.oper_result = 'REJECT' AND a.amt > n.amt AS falls
  FROM numbered s JOIN numbered a ON a.card_num = s.card_num AND a.place BETWEEN s.place - 5 AND s.place - 1
  JOIN numbered n ON n.card_num = a.card_num AND n.place = a.place + 1
  WHERE s.oper_result = 'SUCCESS'),
hits AS (
  SELECT l.n, a.trans_id FROM range(2, 6) l(n) JOIN attempts a ON a.back <= l.n JOIN tx USING (trans_id)
  GROUP BY l.n, a.trans_id, tx.trans_date
  HAVING count(*) FILTER (WHERE falls) = l.n AND tx.trans_date - min(a.trans_date) <= INTERVAL 20 MINUTE)
SELECT l.n::INT AS chain_length, count(trans_id) AS events FROM range(2, 6) l(n) LEFT JOIN hits USING (n) GROUP BY 1
"""

TERMINAL_FRAUD_HOTSPOTS_SQL = ONE_SHOT + """
, shares AS (
  SELECT terminal, count(*) AS tx_count, count(*) FILTER (WHERE hit) AS flagged_count,
         count(DISTINCT card_num) FILTER (WHERE hit) AS flagged_cards,
         count(*) FILTER (WHERE hit) / count(*) AS flagged_share
  FROM (SELECT *, trans_id IN (SELECT trans_id FROM all_events) AS hit FROM tx)
  GROUP BY terminal HAVING count(*) >= 20)
SELECT * FROM shares
WHERE flagged_share > (SELECT 2.5 * quantile_cont(flagged_share, 0.75) - 1.5 * quantile_cont(flagged_share, 0.25) FROM shares)
"""

RETRO_BLACKLIST_EVENTS_SQL = ONE_SHOT + """
, pub AS (SELECT passport_num, entry_dt, min(strptime(file_token, '%d%m%Y')::DATE) AS published
          FROM sblack WHERE passport_num IS NOT NULL GROUP BY 1, 2),
flagged AS (SELECT * FROM tx JOIN listings USING (passport_num)
            WHERE listed_dt <= trans_date::DATE AND coalesce(trans_date::DATE <= passport_valid_to, true))
SELECT f.trans_id, f.trans_date AS event_dt, f.passport_num AS passport, min(p.published) AS first_listed
FROM flagged f JOIN pub p ON p.passport_num = f.passport_num AND p.entry_dt <= f.trans_date::DATE
GROUP BY 1, 2, 3 HAVING min(p.published) > f.trans_date::DATE
"""

RULE_PRECISION_FROM_CASES_SQL = ONE_SHOT + """
, flags AS (
  SELECT trans_id,
         bool_or(event_type LIKE 'Операция по%') AS passport,
         bool_or(event_type LIKE 'Операция при%') AS contract,
         bool_or(event_type LIKE 'Операции в%') AS city_hop,
         bool_or(event_type LIKE 'Попытка%') AS amount_guessing
  FROM all_events GROUP BY 1),
lc AS (SELECT c.case_id, c.is_fraud, f.* EXCLUDE (trans_id)
       FROM fraud_cases c LEFT JOIN flags f ON f.trans_id = c.transaction_id
       WHERE c.is_fraud IS NOT NULL),
r AS (
  SELECT 'passport' AS rule, case_id, is_fraud FROM lc WHERE passport
  UNION ALL SELECT 'contract', case_id, is_fraud FROM lc WHERE contract
  UNION ALL SELECT 'city_hop', case_id, is_fraud FROM lc WHERE city_hop
  UNION ALL SELECT 'amount_guessing', case_id, is_fraud FROM lc WHERE amount_guessing
  UNION ALL SELECT 'none', case_id, is_fraud FROM lc
    WHERE NOT coalesce(passport OR contract OR city_hop OR amount_guessing, false)),
names AS (SELECT unnest(['passport', 'contract', 'city_hop', 'amount_guessing', 'none']) AS rule)
SELECT names.rule, count(r.case_id) AS cases, count(r.case_id) FILTER (WHERE r.is_fraud = 1) AS confirmed,
       CASE WHEN count(r.case_id) > 0
            THEN (count(r.case_id) FILTER (WHERE r.is_fraud = 1))::DOUBLE / count(r.case_id) END AS precision
FROM names LEFT JOIN r USING (rule) GROUP BY 1
"""

_EARLY = one_shot_ctes(day="2024-02-29", last_token="2024-02-29")
FRAUD_REPORT_APPEND_SQL = f"""
WITH early AS ({_EARLY} SELECT * REPLACE (TIMESTAMP '2024-03-01 00:00:00' AS report_dt) FROM report),
full_ AS ({ONE_SHOT} SELECT * FROM report)
SELECT * FROM early
UNION ALL
SELECT * FROM full_ WHERE NOT EXISTS (
  SELECT 1 FROM early e WHERE e.event_dt = full_.event_dt AND e.passport IS NOT DISTINCT FROM full_.passport
    AND e.event_type = full_.event_type)
"""

_PREV = one_shot_ctes(day="2024-03-14", last_token="2024-03-14")
FRAUD_REPORT_INCREMENTAL_SQL = f"""
WITH prev AS ({_PREV} SELECT * FROM report),
new_ AS ({ONE_SHOT} SELECT * FROM report)
SELECT * FROM new_ WHERE NOT EXISTS (
  SELECT 1 FROM prev p WHERE p.event_dt = new_.event_dt AND p.passport IS NOT DISTINCT FROM new_.passport
    AND p.event_type = new_.event_type)
"""


def _not_in(new: str, old: str, key: str, cols: list[str]) -> str:
    cond = " AND ".join([f"o.{key} = n.{key}"] + [f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in cols])
    return f"SELECT n.* FROM {new} n WHERE NOT EXISTS (SELECT 1 FROM {old} o WHERE {cond})"


_FACT_COLS = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
_CLIENT_COLS = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                "passport_valid_to", "phone", "create_dt", "update_dt"]
_TERM_COLS = ["terminal_type", "terminal_city", "terminal_address"]

AFFECTED_CARDS_SQL = f"""
WITH
pf AS ({_PREV} SELECT * FROM facts), nf AS ({ONE_SHOT} SELECT * FROM facts),
pc AS ({_PREV} SELECT card_num, account_num FROM cards), nc AS ({ONE_SHOT} SELECT card_num, account_num FROM cards),
pa AS ({_PREV} SELECT account_num, valid_to, client FROM accounts),
na AS ({ONE_SHOT} SELECT account_num, valid_to, client FROM accounts),
pl AS ({_PREV} SELECT * FROM clients), nl AS ({ONE_SHOT} SELECT * FROM clients),
pb AS ({_PREV} SELECT * FROM blacklist), nb AS ({ONE_SHOT} SELECT * FROM blacklist),
pt AS ({_PREV} SELECT * FROM terminals), nt AS ({ONE_SHOT} SELECT * FROM terminals),
changed_acc AS ({_not_in('na', 'pa', 'account_num', ['valid_to', 'client'])}),
changed_cli AS ({_not_in('nl', 'pl', 'client_id', _CLIENT_COLS)}),
new_pairs AS (SELECT * FROM nb EXCEPT SELECT * FROM pb),
changed_term AS ({_not_in('nt', 'pt', 'terminal_id', _TERM_COLS)}),
r AS (
  SELECT card_num, 'new_fact' AS reason FROM ({_not_in('nf', 'pf', 'trans_id', _FACT_COLS)})
  UNION ALL SELECT card_num, 'card_changed' FROM ({_not_in('nc', 'pc', 'card_num', ['account_num'])})
  UNION ALL SELECT nc.card_num, 'account_changed' FROM nc JOIN changed_acc USING (account_num)
  UNION ALL SELECT nc.card_num, 'client_changed' FROM nc JOIN na USING (account_num)
    JOIN changed_cli ON changed_cli.client_id = na.client
  UNION ALL SELECT nc.card_num, 'blacklist' FROM nc JOIN na USING (account_num)
    JOIN nl ON nl.client_id = na.client
    WHERE nl.passport_num IN (SELECT passport_num FROM new_pairs)
  UNION ALL SELECT nf.card_num, 'terminal_changed' FROM nf
    WHERE nf.terminal IN (SELECT terminal_id FROM changed_term))
SELECT DISTINCT card_num, reason FROM r WHERE card_num IN (SELECT card_num FROM nc)
"""


def _scd1_history(table: str, key: str, tracked: list[str], renames: dict[str, str],
                  first: str = "2024-02-15", last: str = "2024-03-15") -> str:
    """A type-1 dimension after merging each day's snapshot, in closed form.

    The snapshot only changes on the day a newer version takes effect, so the
    dimension row of a key is its last effective version; it was inserted the day
    after it first appeared and last updated the day after the last effective
    version whose tracked values differ from the one before.
    """
    diff = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    out = ", ".join(f"{c} AS {renames.get(c, c)}" for c in [key, *tracked])
    return f"""
WITH v AS (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL),
e AS (SELECT *, coalesce(update_dt, create_dt) AS eff FROM v),
base AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY eff IS NULL, eff DESC) AS rn
    FROM e WHERE eff IS NULL OR eff <= DATE '{first}') WHERE rn = 1),
seq AS (SELECT *, DATE '{first}' AS day FROM base
        UNION ALL SELECT *, eff AS day FROM e WHERE eff > DATE '{first}' AND eff <= DATE '{last}'),
o AS (SELECT *, {lags}, row_number() OVER w AS pos,
             count(*) OVER (PARTITION BY {key}) AS n, min(day) OVER (PARTITION BY {key}) AS first_day
      FROM seq WINDOW w AS (PARTITION BY {key} ORDER BY day)),
upd AS (SELECT {key}, max(day) AS upd_day FROM o WHERE pos > 1 AND ({diff}) GROUP BY {key})
SELECT {out}, (o.first_day + 1)::TIMESTAMP AS create_dt, (upd.upd_day + 1)::TIMESTAMP AS update_dt
FROM o LEFT JOIN upd USING ({key}) WHERE o.pos = o.n
"""


SCD1_CLIENTS_SQL = _scd1_history(
    "src_clients", "client_id",
    ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
     "passport_valid_to", "phone"], {})
SCD1_ACCOUNTS_SQL = _scd1_history("src_accounts", "account", ["valid_to", "client"],
                                  {"account": "account_num"})
SCD1_CARDS_SQL = _scd1_history("src_cards", "card_num", ["account"], {"account": "account_num"})

SCD1_TERMINALS_SQL = f"""
WITH s AS (SELECT *, strptime(file_token, '%d%m%Y')::DATE AS d FROM ({SCAN_TERMINALS_SQL})
           WHERE terminal_id IS NOT NULL),
o AS (SELECT *, lag(terminal_type) OVER w AS pt, lag(terminal_city) OVER w AS pc,
             lag(terminal_address) OVER w AS pa, row_number() OVER w AS pos,
             count(*) OVER (PARTITION BY terminal_id) AS n, min(d) OVER (PARTITION BY terminal_id) AS first_d
      FROM s WINDOW w AS (PARTITION BY terminal_id ORDER BY d)),
upd AS (SELECT terminal_id, max(d) AS upd_d FROM o
        WHERE pos > 1 AND (terminal_type IS DISTINCT FROM pt OR terminal_city IS DISTINCT FROM pc
                           OR terminal_address IS DISTINCT FROM pa) GROUP BY terminal_id)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       (first_d + 1)::TIMESTAMP AS create_dt, (upd.upd_d + 1)::TIMESTAMP AS update_dt
FROM o LEFT JOIN upd USING (terminal_id) WHERE pos = n
"""


def _change_counts(name: str, table: str, key: str, tracked: list[str],
                   first: str = "2024-02-15", last: str = "2024-03-15") -> str:
    """Per day: rows extracted since the previous day's mark, and how a type-1 merge
    treats them. The mark after day d-1 is the latest change date up to d-1 (the seed
    while nothing is dated); the first day, at the seed, extracts everything."""
    diff = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    return f"""
SELECT '{name}' AS source_table, days.d AS batch_date, count(x.{key}) AS extracted,
       count(x.{key}) FILTER (WHERE x.pos = 1) AS inserted,
       count(x.{key}) FILTER (WHERE x.pos > 1 AND x.changed) AS updated,
       count(x.{key}) FILTER (WHERE x.pos > 1 AND NOT x.changed) AS untouched
FROM (SELECT d::DATE AS d FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)) days
LEFT JOIN (
  SELECT *, row_number() OVER w AS pos, coalesce({diff}, false) AS changed FROM (
    SELECT *, {lags} FROM (
      SELECT s.* FROM (
        SELECT * EXCLUDE (rn) FROM (
          SELECT days.d, e.*, row_number() OVER (
            PARTITION BY days.d, e.{key} ORDER BY e.eff IS NULL, e.eff DESC) AS rn
          FROM (SELECT d::DATE AS d FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)) days
          JOIN (SELECT *, coalesce(update_dt, create_dt) AS eff
                FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL)) e
            ON e.eff IS NULL OR e.eff <= days.d) WHERE rn = 1) s
      JOIN (SELECT d, CASE WHEN d = DATE '{first}' THEN NULL ELSE
                   (SELECT max(coalesce(update_dt, create_dt)) FROM {table}
                    WHERE coalesce(update_dt, create_dt) <= g.d - 1) END AS m
            FROM (SELECT d::DATE AS d FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)) g) mk
        ON mk.d = s.d
      WHERE mk.m IS NULL OR s.eff > mk.m)
    WINDOW w AS (PARTITION BY {key} ORDER BY d))
  WINDOW w AS (PARTITION BY {key} ORDER BY d)) x ON x.d = days.d
GROUP BY days.d
"""


SCD1_CHANGE_SUMMARY_SQL = " UNION ALL ".join([
    _change_counts("clients", "src_clients", "client_id",
                   ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                    "passport_valid_to", "phone"]),
    _change_counts("accounts", "src_accounts", "account", ["valid_to", "client"]),
    _change_counts("cards", "src_cards", "card_num", ["account"]),
])


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT transaction_id, file_token, reasons FROM (
  SELECT transaction_id, file_token, list_filter([
    CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'null_id' END,
    CASE WHEN {_strip('transaction_date')} IS NULL THEN 'missing_time' END,
    CASE WHEN {_strip('transaction_date')} IS NOT NULL AND NOT coalesce(
           regexp_full_match(transaction_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND try_cast(transaction_date AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_time' END,
    CASE WHEN amount IS NOT NULL AND try_cast(replace(amount, ',', '.') AS DECIMAL(18,2)) IS NULL
         THEN 'bad_amount' END,
    CASE WHEN coalesce(length(transaction_id) > 32 OR length(oper_type) > 32
           OR length(oper_result) > 32 OR length({_strip('card_num')}) > 32
           OR length({_strip('terminal')}) > 32, false) THEN 'long_value' END,
    CASE WHEN {_strip('card_num')} IS NULL OR {_strip('terminal')} IS NULL THEN 'missing_ref' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM card_transactions)
WHERE len(reasons) > 0
"""


# ---- following up fraud ------------------------------------------------------------

# Each row's letter tells its type and result; patterns are matched on the last six letters.
SEQUENCE_RULES_SQL = ONE_SHOT + """
, spelt AS (
  SELECT card_num, trans_id, trans_date,
         string_agg(CASE WHEN oper_result <> 'SUCCESS' THEN '-' WHEN oper_type = 'DEPOSIT' THEN 'D'
                         WHEN oper_type = 'WITHDRAW' THEN 'W' ELSE '-' END, '') OVER six AS letters,
         list({'id': trans_id, 'at': trans_date}) OVER six AS last
  FROM (SELECT * REPLACE (coalesce(oper_result, '') AS oper_result) FROM tx WHERE trans_date IS NOT NULL)
  WINDOW six AS (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS 5 PRECEDING)),
cash AS (SELECT *, length(regexp_extract(letters, 'DW{1,5}$')) AS n FROM spelt),
guess AS (
  SELECT *, lag(trans_id, 3) OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS first_trans_id
  FROM tx WHERE trans_date IS NOT NULL)
SELECT 'cash_out' AS rule, trans_id, card_num, trans_date AS event_dt, last[-n].id AS first_trans_id, n AS chain_rows
FROM cash WHERE n > 0 AND trans_date <= last[-n].at + INTERVAL 1 HOUR
UNION ALL
SELECT 'amount_guessing', trans_id, card_num, trans_date, first_trans_id, 4
FROM guess WHERE trans_id IN (SELECT trans_id FROM chain_hits WHERE trans_date <= t3 + INTERVAL 20 MINUTE)
"""

BLOCKING_BACKTEST_SQL = ONE_SHOT.replace("WITH", "WITH RECURSIVE", 1) + """
, names AS (SELECT unnest(['passport', 'contract', 'city_hop', 'amount_guessing', 'any']) AS rule),
flagged AS MATERIALIZED (
  SELECT DISTINCT unnest(['any', CASE WHEN event_type LIKE '%паспорту' THEN 'passport'
                                      WHEN event_type LIKE '%договоре' THEN 'contract'
                                      WHEN event_type LIKE '%часа' THEN 'city_hop' ELSE 'amount_guessing' END]) AS rule,
         card_num, {'at': event_dt, 'id': trans_id} AS row
  FROM all_events),
starts AS (
  SELECT rule, card_num, min(row) AS row FROM flagged GROUP BY ALL
  UNION ALL
  SELECT s.rule, s.card_num, min(f.row) FROM starts s JOIN flagged f USING (rule, card_num)
  WHERE f.row.at > s.row.at + INTERVAL 24 HOUR GROUP BY ALL),
cased AS (SELECT trans_id, card_num, trans_date, amt, oper_result,
                 trans_id IN (SELECT transaction_id FROM fraud_cases WHERE is_fraud = 1) AS bad
          FROM tx WHERE trans_date IS NOT NULL),
stopped AS (
  SELECT DISTINCT s.rule, c.* FROM cased c JOIN starts s USING (card_num)
  WHERE s.row < {'at': trans_date, 'id': trans_id} AND trans_date <= s.row.at + INTERVAL 24 HOUR)
SELECT rule, (SELECT count(*) FROM starts s WHERE s.rule = names.rule) AS blocks, count(trans_id) AS blocked_tx,
       coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS blocked_amount,
       count(*) FILTER (WHERE bad) AS prevented_fraud,
       (SELECT count(*) FROM cased WHERE bad) - count(*) FILTER (WHERE bad) AS missed_fraud
FROM names LEFT JOIN stopped USING (rule) GROUP BY rule
"""


def _dated(table: str, key: str) -> str:
    return f"""SELECT DISTINCT {key} AS key, coalesce(update_dt, create_dt, DATE '0001-01-01') AS since,
                      * EXCLUDE ({key}, create_dt, update_dt) FROM {table}"""


# A card's values can only change on days when one of its cards', accounts' or clients' rows does.
CARD_HOLDER_HISTORY_SQL = f"""
WITH c AS ({_dated('src_cards', 'card_num')}), a AS ({_dated('src_accounts', 'account')}),
p AS ({_dated('src_clients', 'client_id')}),
days AS (
  SELECT key AS card_num, since AS day FROM c
  UNION SELECT c.key, a.since FROM c JOIN a ON a.key = c.account
  UNION SELECT c.key, p.since FROM c JOIN a ON a.key = c.account JOIN p ON p.key = a.client),
told AS (
  SELECT d.card_num, d.day, {{'account_num': c.account, 'contract_end': a.valid_to, 'client_id': a.client,
         'passport_num': p.passport_num, 'passport_valid_to': p.passport_valid_to, 'phone': p.phone}} AS v
  FROM days d ASOF JOIN c ON c.key = d.card_num AND d.day >= c.since
  ASOF LEFT JOIN a ON a.key = c.account AND d.day >= a.since
  ASOF LEFT JOIN p ON p.key = a.client AND d.day >= p.since),
runs AS (
  SELECT * FROM told WINDOW w AS (PARTITION BY card_num ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT card_num, nullif(day, DATE '0001-01-01') AS valid_from,
       (lead(day) OVER (PARTITION BY card_num ORDER BY day) - INTERVAL 1 DAY)::DATE AS valid_to, v.*
FROM runs
"""

# Lines meet the fact in the order of their days; the first known one of an id is stored.
LOAD_RECONCILIATION_SQL = f"""
WITH loaded AS (SELECT file_token, batch_date FROM ({COMPLETE_BATCHES_SQL})),
cards AS ({_snapshot('src_cards', 'card_num', '2024-03-15')}),
terminals AS (SELECT terminal_id, min(batch_date) AS since
              FROM ({SCAN_TERMINALS_SQL}) JOIN loaded USING (file_token) GROUP BY terminal_id),
lines AS (
  SELECT l.*, batch_date, CASE
           WHEN batch_date IS NULL THEN 'not_loaded'
           WHEN trans_id IS NULL THEN 'no_id'
           WHEN cards.card_num IS NULL OR since IS NULL OR since > batch_date THEN 'unknown_reference' END AS settled
  FROM ({SCAN_TRANSACTIONS_SQL}) l LEFT JOIN loaded USING (file_token)
  LEFT JOIN cards ON cards.card_num = l.card_num LEFT JOIN terminals ON terminal_id = terminal),
known AS (
  SELECT file_token, amt, row_number() OVER deliveries AS place,
         row(trans_date, l.card_num, oper_type, amt, oper_result, terminal) AS said, first_value(said) OVER deliveries AS kept
  FROM lines l WHERE settled IS NULL
  WINDOW deliveries AS (PARTITION BY trans_id ORDER BY batch_date, trans_date NULLS LAST, card_num NULLS LAST,
                        oper_type NULLS LAST, amt NULLS LAST, oper_result NULLS LAST, terminal NULLS LAST))
SELECT file_token, outcome, count(*) AS lines, coalesce(sum(amt), 0)::DECIMAL(28,2) AS amount
FROM (SELECT file_token, amt, settled AS outcome FROM lines WHERE settled IS NOT NULL
      UNION ALL
      SELECT file_token, amt, CASE WHEN place = 1 THEN 'stored' WHEN said IS NOT DISTINCT FROM kept THEN 'repeat'
                                   ELSE 'conflict' END FROM known)
GROUP BY ALL
"""
