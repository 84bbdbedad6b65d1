"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is an independent, plain-SQL statement of one query's result
over views named like the tables. The tests run both sides on small tables
and compare them row by row. The SQL favours clarity over speed.
"""

from __future__ import annotations

W = ("{c} >= TIMESTAMPTZ '2020-01-01 00:00:00+00' "
     "AND {c} < TIMESTAMPTZ '2026-04-01 00:00:00+00'")
TRADE_W = ("{c} >= TIMESTAMPTZ '2025-09-01 00:00:00+00' "
           "AND {c} < TIMESTAMPTZ '2025-10-01 00:00:00+00'")
ZERO = "'0x0000000000000000000000000000000000000000'"
NATIVE_PRICE = "(CASE {c} WHEN 'ethereum' THEN 2000.0 WHEN 'bnb' THEN 300.0 END)"

# Common table expressions shared by several statements.
CTE_DEPLOYED = f"""deployed AS (
  SELECT blockchain, address, max(octet_length(code))::INTEGER AS bytecode_len
  FROM creations WHERE {W.format(c='block_time')} GROUP BY 1, 2)"""
CTE_VERIFIED = """verified AS (
  SELECT d.* FROM deployed d
  WHERE EXISTS (SELECT 1 FROM source_registry r
                WHERE r.blockchain = d.blockchain AND r.address = d.address))"""
CTE_TX = f"""tx_act AS (
  SELECT blockchain, "to" AS address, count(*)::BIGINT AS tx_count,
         count(DISTINCT "from")::BIGINT AS unique_callers, avg(gas_used)::DOUBLE AS avg_gas
  FROM (SELECT DISTINCT blockchain, hash, "to", "from", gas_used FROM transactions
        WHERE "to" IS NOT NULL AND {W.format(c='block_time')}) GROUP BY 1, 2)"""
CTE_INFLOW = f"""inflow AS (
  SELECT blockchain, "to" AS address, sum(amount_usd) AS token_inflow_usd,
         count(*)::BIGINT AS token_transfer_count,
         count(DISTINCT contract_address)::BIGINT AS distinct_tokens
  FROM (SELECT DISTINCT blockchain, tx_hash, evt_index, "to", contract_address, amount_usd
        FROM token_transfers
        WHERE amount_usd > 0 AND "to" <> {ZERO} AND {W.format(c='block_time')})
  GROUP BY 1, 2)"""
CTE_NATIVE = f"""native AS (
  SELECT blockchain, "to" AS address, sum(v) / 1e18 AS native_inflow
  FROM (SELECT DISTINCT blockchain, tx_hash, trace_address, "to", TRY_CAST(value AS DOUBLE) AS v
        FROM traces WHERE success AND TRY_CAST(value AS DOUBLE) > 0
          AND {W.format(c='block_time')})
  GROUP BY 1, 2)"""


def cte_code(min_len: int | None) -> str:
    floor = f"AND octet_length(code) > {min_len}" if min_len is not None else ""
    return f"""code_rows AS (
  SELECT blockchain, address, block_number, octet_length(code)::INTEGER AS len,
         len(list_distinct(regexp_extract_all(hex(code), '..')))::INTEGER AS div
  FROM creations WHERE block_time >= TIMESTAMPTZ '2015-01-01 00:00:00+00' {floor}),
code AS (
  SELECT blockchain, address, len AS bytecode_len, div AS unique_byte_pairs FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, address
                                 ORDER BY block_number DESC, len DESC, div DESC) AS rn
    FROM code_rows) WHERE rn = 1)"""


CTE_TRADED = f"""traded AS (
  SELECT DISTINCT blockchain, token_bought_address AS token_address FROM dex_trades
  WHERE {TRADE_W.format(c='block_time')}
  UNION
  SELECT DISTINCT blockchain, token_sold_address FROM dex_trades
  WHERE {TRADE_W.format(c='block_time')})"""
CTE_CANDIDATES = """candidates AS (
  SELECT v.blockchain, v.address FROM verified v
  WHERE EXISTS (SELECT 1 FROM tokens t WHERE t.blockchain = v.blockchain
                AND t.contract_address = v.address)
    AND EXISTS (SELECT 1 FROM traded x WHERE x.blockchain = v.blockchain
                AND x.token_address = v.address))"""
CTE_QUOTES = """quotes AS (
  SELECT DISTINCT blockchain, contract_address AS quote_token, quote_role FROM tokens
  WHERE quote_role IS NOT NULL)"""
CTE_DEC = """dec AS (SELECT DISTINCT blockchain, contract_address AS token, decimals FROM tokens)"""
CTE_QPOOLS = """oriented AS (
  SELECT blockchain, pool, version, token0 AS token, token1 AS other, true AS token_is_0
  FROM dex_pools WHERE version IN ('2', '3')
  UNION ALL
  SELECT blockchain, pool, version, token1, token0, false FROM dex_pools WHERE version IN ('2', '3')),
qpools AS (
  SELECT DISTINCT o.blockchain, o.pool, o.version, o.token AS candidate_token,
         o.other AS quote_token, o.token_is_0
  FROM oriented o
  JOIN candidates c ON c.blockchain = o.blockchain AND c.address = o.token
  JOIN quotes q ON q.blockchain = o.blockchain AND q.quote_token = o.other)"""
CTE_RESERVES = """reserves AS (
  SELECT blockchain, pool, block_number, evt_index, reserve0, reserve1 FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, pool
                                 ORDER BY block_number DESC, evt_index DESC) AS rn
    FROM pool_updates WHERE kind = 'sync'
      AND block_time < TIMESTAMPTZ '2025-10-04 00:00:00+00') WHERE rn = 1)"""
CTE_QPRICES = """qprices AS (
  SELECT p.blockchain, p.contract_address AS quote_token, max(p.price) AS price
  FROM token_prices p JOIN quotes q
    ON q.blockchain = p.blockchain AND q.quote_token = p.contract_address
  WHERE p.timestamp >= TIMESTAMPTZ '2025-10-03 00:00:00+00'
    AND p.timestamp < TIMESTAMPTZ '2025-10-04 00:00:00+00'
  GROUP BY 1, 2)"""
CTE_V2 = """v2 AS (
  SELECT p.blockchain, p.candidate_token AS address,
         coalesce(sum(2 * TRY_CAST(CASE WHEN p.token_is_0 THEN r.reserve1 ELSE r.reserve0 END AS DOUBLE)
                      / pow(10, qd.decimals) * qp.price), 0.0) AS v2_liquidity_usd
  FROM qpools p
  JOIN reserves r ON r.blockchain = p.blockchain AND r.pool = p.pool
  JOIN dec cd ON cd.blockchain = p.blockchain AND cd.token = p.candidate_token
  JOIN dec qd ON qd.blockchain = p.blockchain AND qd.token = p.quote_token
  JOIN qprices qp ON qp.blockchain = p.blockchain AND qp.quote_token = p.quote_token
  WHERE p.version = '2' GROUP BY 1, 2)"""
CTE_V3 = """bal AS (SELECT blockchain, address AS pool, token_address, balance_usd FROM daily_balances
        WHERE day = DATE '2025-10-03'),
v3 AS (
  SELECT p.blockchain, p.candidate_token AS address,
         sum(coalesce(qb.balance_usd, 0) + coalesce(cb.balance_usd, 0)) AS v3_liquidity_usd
  FROM qpools p
  LEFT JOIN bal qb ON qb.blockchain = p.blockchain AND qb.pool = p.pool AND qb.token_address = p.quote_token
  LEFT JOIN bal cb ON cb.blockchain = p.blockchain AND cb.pool = p.pool AND cb.token_address = p.candidate_token
  WHERE p.version = '3' GROUP BY 1, 2)"""
CTE_TOTAL = """total AS (
  SELECT coalesce(a.blockchain, b.blockchain) AS blockchain, coalesce(a.address, b.address) AS address,
         coalesce(a.v2_liquidity_usd, 0) + coalesce(b.v3_liquidity_usd, 0) AS liquidity_usd
  FROM v2 a FULL JOIN v3 b ON a.blockchain = b.blockchain AND a.address = b.address)"""
CTE_LABELS = r"""norm AS (
  SELECT CASE lower(regexp_replace(chain, '^\s+|\s+$', '', 'g'))
           WHEN 'ethereum' THEN 'ethereum' WHEN 'mainnet' THEN 'ethereum' WHEN 'eth' THEN 'ethereum'
           WHEN 'bsc' THEN 'bnb' WHEN 'bnb' THEN 'bnb' WHEN 'binance' THEN 'bnb' END AS blockchain,
         lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS address,
         block_number, incident_date, incident_name
  FROM incidents),
good AS (
  SELECT DISTINCT * FROM norm WHERE blockchain IS NOT NULL
    AND regexp_full_match(address, '0x[0-9a-f]{40}') AND block_number IS NOT NULL),
labels AS (
  SELECT f.blockchain, f.address, f.block_number, f.incident_date, f.incident_name, c.n AS incident_count
  FROM (SELECT *, row_number() OVER (PARTITION BY blockchain, address
                                     ORDER BY block_number, incident_name, incident_date) AS rn
        FROM good) f
  JOIN (SELECT blockchain, address, count(*)::BIGINT AS n
        FROM (SELECT DISTINCT blockchain, address, block_number, incident_name FROM good)
        GROUP BY 1, 2) c ON c.blockchain = f.blockchain AND c.address = f.address
  WHERE f.rn = 1)"""
CTE_IFACE = """abi_entries AS (
  SELECT blockchain, address, verified_at, abi,
         CASE WHEN abi IS NOT NULL AND json_valid(abi) AND json_type(abi) = 'ARRAY'
              THEN json_transform(abi, '[{"type": "VARCHAR", "name": "VARCHAR"}]') END AS entries
  FROM source_registry),
listing AS (
  SELECT blockchain, address, verified_at,
         coalesce(len(list_intersect(
            list_distinct([e.name FOR e IN entries IF e.type = 'function']),
            ['transfer', 'balanceOf', 'totalSupply'])), 0)::INTEGER AS n
  FROM abi_entries),
iface AS (
  SELECT blockchain, address, n AS erc20_funcs, n = 3 AS is_erc20 FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, address
                                 ORDER BY verified_at DESC, n DESC) AS rn FROM listing)
  WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DEPLOYED_CONTRACTS_SQL = f"""
SELECT DISTINCT blockchain, address, octet_length(code)::INTEGER AS bytecode_len
FROM creations WHERE {W.format(c='block_time')}"""

VERIFIED_CONTRACTS_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED) + "SELECT blockchain, address FROM verified"

VERIFIED_TOKENS_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED) + """
SELECT v.blockchain, v.address FROM verified v
WHERE EXISTS (SELECT 1 FROM tokens t WHERE t.blockchain = v.blockchain AND t.contract_address = v.address)"""

TRADED_TOKENS_SQL = _with(CTE_TRADED) + "SELECT * FROM traded"

CANDIDATE_TOKENS_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TRADED, CTE_CANDIDATES) + \
    "SELECT * FROM candidates"

TIGHT_ACTIVITY_CANDIDATES_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TX) + """
SELECT v.blockchain, v.address, v.bytecode_len, a.tx_count, a.unique_callers
FROM verified v JOIN tx_act a USING (blockchain, address)
WHERE v.bytecode_len >= 2000 AND a.tx_count >= 5 AND a.unique_callers >= 5"""

MIDDLE_ACTIVITY_CANDIDATES_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TX) + """
SELECT v.blockchain, v.address, a.tx_count, a.unique_callers
FROM verified v JOIN tx_act a USING (blockchain, address)
WHERE a.tx_count >= 5 AND a.unique_callers >= 5"""

BROAD_ACTIVITY_CANDIDATES_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TX) + """
SELECT v.blockchain, v.address, a.tx_count
FROM verified v JOIN tx_act a USING (blockchain, address) WHERE a.tx_count >= 5"""

TX_ACTIVITY_SQL = _with(CTE_TX) + "SELECT * FROM tx_act"

TOKEN_INFLOW_SQL = _with(CTE_INFLOW) + "SELECT * FROM inflow"

FUNDED_CONTRACTS_SQL = _with(CTE_INFLOW) + """
SELECT i.* FROM inflow i WHERE i.token_inflow_usd > 1000
  AND EXISTS (SELECT 1 FROM source_registry r WHERE r.blockchain = i.blockchain AND r.address = i.address)"""

NATIVE_INFLOW_SQL = _with(CTE_NATIVE) + "SELECT * FROM native"

BYTECODE_FEATURES_SQL = _with(cte_code(100)) + "SELECT * FROM code"

_WINDOW_FEATURES_BODY = f"""
SELECT f.blockchain, f.address, c.bytecode_len, c.unique_byte_pairs,
       coalesce(a.tx_count, 0)::BIGINT AS tx_count, coalesce(a.unique_callers, 0)::BIGINT AS unique_callers,
       coalesce(a.avg_gas, 0.0) AS avg_gas, f.token_transfer_count, f.distinct_tokens,
       f.token_inflow_usd + coalesce(n.native_inflow, 0) * {NATIVE_PRICE.format(c='f.blockchain')} AS total_tvl_usd,
       CASE WHEN f.token_inflow_usd + coalesce(n.native_inflow, 0) * {NATIVE_PRICE.format(c='f.blockchain')} > 0
            THEN log10(f.token_inflow_usd + coalesce(n.native_inflow, 0) * {NATIVE_PRICE.format(c='f.blockchain')} + 1)
            ELSE 0.0 END AS log_tvl
FROM inflow f JOIN code c USING (blockchain, address)
LEFT JOIN tx_act a USING (blockchain, address) LEFT JOIN native n USING (blockchain, address)
WHERE f.token_inflow_usd > 1000
  AND EXISTS (SELECT 1 FROM source_registry r WHERE r.blockchain = f.blockchain AND r.address = f.address)"""
CTE_WINDOW_FEATURES = "wf AS (" + _WINDOW_FEATURES_BODY + ")"

WINDOW_FEATURES_SQL = _with(CTE_INFLOW, cte_code(100), CTE_TX, CTE_NATIVE) + _WINDOW_FEATURES_BODY

LABEL_SET_SQL = _with(CTE_LABELS) + "SELECT * FROM labels"

NEGATIVE_SAMPLE_SQL = _with(CTE_INFLOW, cte_code(100), CTE_TX, CTE_NATIVE, CTE_WINDOW_FEATURES,
                            CTE_LABELS) + """
SELECT blockchain, address, bytecode_len, unique_byte_pairs, tx_count, unique_callers, avg_gas,
       token_transfer_count, distinct_tokens, total_tvl_usd, log_tvl FROM (
  SELECT w.*, row_number() OVER (PARTITION BY w.blockchain ORDER BY w.address) AS rn
  FROM wf w WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.blockchain = w.blockchain
                              AND l.address = w.address)) WHERE rn <= 2000"""

POINT_IN_TIME_FEATURES_SQL = _with(CTE_LABELS, cte_code(None)) + f"""
, tx AS (
  SELECT l.blockchain, l.address, count(*)::BIGINT AS tx_count,
         count(DISTINCT t."from")::BIGINT AS unique_callers, avg(t.gas_used) AS avg_gas
  FROM labels l JOIN (SELECT DISTINCT blockchain, hash, "to", "from", gas_used, block_number
                      FROM transactions) t
    ON t.blockchain = l.blockchain AND t."to" = l.address AND t.block_number <= l.block_number
  GROUP BY 1, 2),
tr AS (
  SELECT l.blockchain, l.address, sum(t.amount_usd) AS usd, count(*)::BIGINT AS n,
         count(DISTINCT t.contract_address)::BIGINT AS tokens
  FROM labels l JOIN (SELECT DISTINCT blockchain, tx_hash, evt_index, "to", contract_address,
                             amount_usd, block_number FROM token_transfers WHERE amount_usd > 0) t
    ON t.blockchain = l.blockchain AND t."to" = l.address AND t.block_number <= l.block_number
  GROUP BY 1, 2),
na AS (
  SELECT l.blockchain, l.address, sum(t.v) / 1e18 AS native_inflow
  FROM labels l JOIN (SELECT DISTINCT blockchain, tx_hash, trace_address, "to",
                             TRY_CAST(value AS DOUBLE) AS v, block_number
                      FROM traces WHERE success AND TRY_CAST(value AS DOUBLE) > 0) t
    ON t.blockchain = l.blockchain AND t."to" = l.address AND t.block_number <= l.block_number
  GROUP BY 1, 2),
j AS (
  SELECT l.blockchain, l.address, l.block_number, coalesce(c.bytecode_len, 0) AS bytecode_len,
         coalesce(c.unique_byte_pairs, 0) AS unique_byte_pairs, coalesce(tx.tx_count, 0) AS tx_count,
         coalesce(tx.unique_callers, 0) AS unique_callers, coalesce(tx.avg_gas, 0.0) AS avg_gas,
         coalesce(tr.n, 0) AS token_transfer_count, coalesce(tr.tokens, 0) AS distinct_tokens,
         coalesce(tr.usd, 0) + coalesce(na.native_inflow, 0) * {NATIVE_PRICE.format(c='l.blockchain')} AS total_tvl_usd
  FROM labels l LEFT JOIN code c USING (blockchain, address) LEFT JOIN tx USING (blockchain, address)
  LEFT JOIN tr USING (blockchain, address) LEFT JOIN na USING (blockchain, address))
SELECT blockchain, address, block_number, bytecode_len::INTEGER AS bytecode_len,
       unique_byte_pairs::INTEGER AS unique_byte_pairs, tx_count::BIGINT AS tx_count,
       unique_callers::BIGINT AS unique_callers, avg_gas, token_transfer_count::BIGINT AS token_transfer_count,
       distinct_tokens::BIGINT AS distinct_tokens, total_tvl_usd,
       CASE WHEN total_tvl_usd > 0 THEN log10(total_tvl_usd + 1) ELSE 0.0 END AS log_tvl
FROM j"""

TOKEN_INTERFACE_FLAGS_SQL = _with(CTE_IFACE) + "SELECT * FROM iface"

CONTRACT_FLAGS_SQL = _with(CTE_IFACE, CTE_TRADED) + """
SELECT k.blockchain, k.address,
       EXISTS (SELECT 1 FROM source_registry r WHERE r.blockchain = k.blockchain AND r.address = k.address) AS is_verified,
       coalesce((SELECT i.is_erc20 FROM iface i WHERE i.blockchain = k.blockchain AND i.address = k.address), false) AS is_erc20,
       EXISTS (SELECT 1 FROM traded t WHERE t.blockchain = k.blockchain AND t.token_address = k.address) AS was_traded
FROM (SELECT DISTINCT blockchain, address FROM creations) k"""

TOKEN_POSITIVES_SQL = _with(CTE_LABELS, CTE_IFACE) + """
SELECT l.* FROM labels l WHERE EXISTS (SELECT 1 FROM iface i WHERE i.blockchain = l.blockchain
                                       AND i.address = l.address AND i.is_erc20)"""

V2_PAIR_REGISTRY_SQL = """
SELECT DISTINCT blockchain, pool, token0, token1 FROM dex_pools WHERE version = '2'"""

_LIQ = (CTE_DEPLOYED, CTE_VERIFIED, CTE_TRADED, CTE_CANDIDATES, CTE_QUOTES, CTE_DEC, CTE_QPOOLS)

QUOTE_POOLS_SQL = _with(*_LIQ) + \
    "SELECT blockchain, pool, version, candidate_token, quote_token FROM qpools"

LATEST_RESERVES_SQL = _with(CTE_RESERVES) + "SELECT * FROM reserves"

QUOTE_PRICES_SQL = _with(CTE_QUOTES, CTE_QPRICES) + "SELECT * FROM qprices"

V2_LIQUIDITY_SQL = _with(*_LIQ, CTE_RESERVES, CTE_QPRICES, CTE_V2) + "SELECT * FROM v2"

V3_LIQUIDITY_SQL = _with(*_LIQ, CTE_V3) + "SELECT * FROM v3"

TOTAL_LIQUIDITY_SQL = _with(*_LIQ, CTE_RESERVES, CTE_QPRICES, CTE_V2, CTE_V3, CTE_TOTAL) + \
    "SELECT * FROM total"

LIQUIDITY_FILTER_SQL = _with(*_LIQ, CTE_RESERVES, CTE_QPRICES, CTE_V2, CTE_V3, CTE_TOTAL) + """
SELECT t.* FROM total t JOIN candidates c USING (blockchain, address) WHERE t.liquidity_usd >= 1000"""

CTE_PAB = """oriented AS (
  SELECT blockchain, pool, project, version, fee, created_block, token0 AS token, token1 AS other,
         true AS token_is_0 FROM dex_pools WHERE version IN ('2', '3')
  UNION ALL
  SELECT blockchain, pool, project, version, fee, created_block, token1, token0, false
  FROM dex_pools WHERE version IN ('2', '3')),
pab AS (
  SELECT blockchain, address, block_number, pool, project, version, fee, quote_token, token_is_0 FROM (
    SELECT l.blockchain, l.address, l.block_number, o.pool, o.project, o.version, o.fee,
           o.other AS quote_token, o.token_is_0,
           row_number() OVER (PARTITION BY l.blockchain, l.address, o.pool
                              ORDER BY o.project, o.version, o.fee, o.other) AS rn
    FROM labels l JOIN oriented o ON o.blockchain = l.blockchain AND o.token = l.address
    JOIN quotes q ON q.blockchain = o.blockchain AND q.quote_token = o.other
    WHERE o.created_block <= l.block_number) WHERE rn = 1)"""
CTE_QPAB = """qpab AS (
  SELECT l.blockchain, l.address, q.quote_token, q.quote_role,
         CASE WHEN q.quote_role = 'stable' THEN 1.0 ELSE (
           SELECT p.price FROM token_prices p
           WHERE p.blockchain = q.blockchain AND p.contract_address = q.quote_token
             AND CAST(timezone('UTC', p.timestamp) AS DATE) <= l.incident_date
           ORDER BY p.timestamp DESC LIMIT 1) END AS quote_usd
  FROM labels l JOIN quotes q ON q.blockchain = l.blockchain)"""


def _state_at(kind: str) -> str:
    return f"""st AS (
  SELECT * FROM (
    SELECT p.blockchain, p.address, p.pool, u.reserve0, u.reserve1, u.sqrt_price_x96,
           row_number() OVER (PARTITION BY p.blockchain, p.address, p.pool
                              ORDER BY u.block_number DESC, u.evt_index DESC) AS rn
    FROM pab p JOIN pool_updates u ON u.blockchain = p.blockchain AND u.pool = p.pool
    WHERE u.kind = '{kind}' AND u.block_number <= p.block_number) WHERE rn = 1)"""


POOLS_AT_BLOCK_SQL = _with(CTE_LABELS, CTE_QUOTES, CTE_PAB) + """
SELECT blockchain, address, block_number, pool, project, version, fee, quote_token FROM pab"""

QUOTE_PRICE_AT_BLOCK_SQL = _with(CTE_LABELS, CTE_QUOTES, CTE_QPAB) + "SELECT * FROM qpab"

CTE_V2_AT = """v2b AS (
  SELECT p.blockchain, p.address, p.pool,
         coalesce(2 * TRY_CAST(CASE WHEN p.token_is_0 THEN s.reserve1 ELSE s.reserve0 END AS DOUBLE)
                  / pow(10, d.decimals) * qp.quote_usd, 0.0) AS liquidity_usd
  FROM pab p
  LEFT JOIN st s ON s.blockchain = p.blockchain AND s.address = p.address AND s.pool = p.pool
  LEFT JOIN dec d ON d.blockchain = p.blockchain AND d.token = p.quote_token
  LEFT JOIN qpab qp ON qp.blockchain = p.blockchain AND qp.address = p.address AND qp.quote_token = p.quote_token
  WHERE p.version = '2')"""
CTE_V3_AT = """v3j AS (
  SELECT p.blockchain, p.address, p.pool, p.token_is_0, qp.quote_usd,
         TRY_CAST(s.reserve0 AS DOUBLE) / pow(10, d0.decimals) AS bal0,
         TRY_CAST(s.reserve1 AS DOUBLE) / pow(10, d1.decimals) AS bal1,
         pow(TRY_CAST(s.sqrt_price_x96 AS DOUBLE) / pow(2, 96), 2) * pow(10, d0.decimals - d1.decimals) AS p01
  FROM pab p
  LEFT JOIN st s ON s.blockchain = p.blockchain AND s.address = p.address AND s.pool = p.pool
  LEFT JOIN dec d0 ON d0.blockchain = p.blockchain
       AND d0.token = CASE WHEN p.token_is_0 THEN p.address ELSE p.quote_token END
  LEFT JOIN dec d1 ON d1.blockchain = p.blockchain
       AND d1.token = CASE WHEN p.token_is_0 THEN p.quote_token ELSE p.address END
  LEFT JOIN qpab qp ON qp.blockchain = p.blockchain AND qp.address = p.address AND qp.quote_token = p.quote_token
  WHERE p.version = '3'),
v3b AS (
  SELECT blockchain, address, pool,
         coalesce(CASE WHEN p01 > 0 THEN
           (CASE WHEN token_is_0 THEN bal1 + bal0 * p01 ELSE bal0 + bal1 * (1.0 / p01) END) * quote_usd
         END, 0.0) AS liquidity_usd
  FROM v3j)"""

V2_VALUE_AT_BLOCK_SQL = _with(CTE_LABELS, CTE_QUOTES, CTE_DEC, CTE_PAB, CTE_QPAB, _state_at("sync"),
                              CTE_V2_AT) + "SELECT * FROM v2b"

V3_VALUE_AT_BLOCK_SQL = _with(CTE_LABELS, CTE_QUOTES, CTE_DEC, CTE_PAB, CTE_QPAB, _state_at("state"),
                              CTE_V3_AT) + "SELECT * FROM v3b"

INFLOW_PROXY_FILTER_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TRADED, CTE_CANDIDATES, CTE_INFLOW,
                                CTE_NATIVE) + f"""
SELECT * FROM (
  SELECT c.blockchain, c.address,
         coalesce(i.token_inflow_usd, 0) + coalesce(n.native_inflow, 0) * {NATIVE_PRICE.format(c='c.blockchain')} AS total_tvl_usd
  FROM candidates c LEFT JOIN inflow i USING (blockchain, address)
  LEFT JOIN native n USING (blockchain, address)) WHERE total_tvl_usd >= 1000"""

CURATE_EVENT_TABLES_SQL = r"""
WITH t AS (
  SELECT 'transactions' AS table_name, count(*)::BIGINT AS rows_read,
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND ("to" IS NULL OR regexp_full_match("to", '0x[0-9a-f]{40}'))
      AND coalesce(regexp_full_match(value, '[0-9]+'), false)))::BIGINT AS rows_malformed,
    count(DISTINCT (blockchain, hash)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND ("to" IS NULL OR regexp_full_match("to", '0x[0-9a-f]{40}'))
      AND coalesce(regexp_full_match(value, '[0-9]+'), false))::BIGINT AS kept
  FROM transactions
  UNION ALL
  SELECT 'traces', count(*),
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("to", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(value, '[0-9]+'), false))),
    count(DISTINCT (blockchain, tx_hash, trace_address)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("to", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(value, '[0-9]+'), false))
  FROM traces
  UNION ALL
  SELECT 'token_transfers', count(*),
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(contract_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("to", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(amount_raw, '[0-9]+'), false))),
    count(DISTINCT (blockchain, tx_hash, evt_index)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(contract_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("from", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match("to", '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(amount_raw, '[0-9]+'), false))
  FROM token_transfers
  UNION ALL
  SELECT 'dex_trades', count(*),
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(pool, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_bought_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_sold_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_bought_amount_raw, '[0-9]+'), false)
      AND coalesce(regexp_full_match(token_sold_amount_raw, '[0-9]+'), false))),
    count(DISTINCT (blockchain, tx_hash, evt_index)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(pool, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_bought_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_sold_address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(token_bought_amount_raw, '[0-9]+'), false)
      AND coalesce(regexp_full_match(token_sold_amount_raw, '[0-9]+'), false))
  FROM dex_trades
  UNION ALL
  SELECT 'pool_updates', count(*),
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(pool, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(reserve0, '[0-9]+'), false)
      AND coalesce(regexp_full_match(reserve1, '[0-9]+'), false)
      AND (sqrt_price_x96 IS NULL OR regexp_full_match(sqrt_price_x96, '[0-9]+')))),
    count(DISTINCT (blockchain, pool, block_number, evt_index)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(pool, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(reserve0, '[0-9]+'), false)
      AND coalesce(regexp_full_match(reserve1, '[0-9]+'), false)
      AND (sqrt_price_x96 IS NULL OR regexp_full_match(sqrt_price_x96, '[0-9]+')))
  FROM pool_updates
  UNION ALL
  SELECT 'creations', count(*),
    count(*) FILTER (WHERE NOT (coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(creator, '0x[0-9a-f]{40}'), false))),
    count(DISTINCT (blockchain, address, tx_hash)) FILTER (WHERE coalesce(blockchain IN ('ethereum', 'bnb'), false)
      AND coalesce(regexp_full_match(address, '0x[0-9a-f]{40}'), false)
      AND coalesce(regexp_full_match(creator, '0x[0-9a-f]{40}'), false))
  FROM creations)
SELECT table_name, rows_read, rows_malformed, (rows_read - rows_malformed - kept)::BIGINT AS duplicates,
       kept AS rows_kept FROM t"""

# Composite score of the stored tree plus the five weighted terms.
_SCORE = """
  tree_score
  + 0.20 * CASE WHEN avg_gas > 0 THEN log10(avg_gas) END / 6
  + 0.10 * unique_byte_pairs / 256
  + 0.08 * log10(unique_callers + 1) / 6
  + 0.05 * log_tvl / 12
  - 0.03 * log10(tx_count + 1) / 8"""
_TREE = """(CASE WHEN coalesce(was_traded::INTEGER, 0) <= 0.5 THEN 0.0
       WHEN coalesce(is_erc20::INTEGER, 0) <= 0.5 THEN
         CASE WHEN coalesce(avg_gas, 0) <= 59392.35 THEN 0.995565 ELSE 1.0 END
       ELSE CASE WHEN coalesce(unique_callers, 0) <= 8045.5 THEN 0.985423 ELSE 0.0 END END)::DOUBLE"""
CTE_SCORED = f"""flags AS (
  SELECT k.blockchain, k.address,
         coalesce((SELECT i.is_erc20 FROM iface i WHERE i.blockchain = k.blockchain AND i.address = k.address), false) AS is_erc20,
         EXISTS (SELECT 1 FROM traded t WHERE t.blockchain = k.blockchain AND t.token_address = k.address) AS was_traded
  FROM wf k),
treed AS (
  SELECT w.*, coalesce(f.is_erc20, false) AS is_erc20, coalesce(f.was_traded, false) AS was_traded
  FROM wf w LEFT JOIN flags f USING (blockchain, address)),
scored AS (
  SELECT *, {_SCORE} AS exploit_score FROM (SELECT *, {_TREE} AS tree_score FROM treed))"""
_SCORE_BASE = (CTE_INFLOW, cte_code(100), CTE_TX, CTE_NATIVE, CTE_WINDOW_FEATURES, CTE_IFACE,
               CTE_TRADED, CTE_SCORED)

TREE_SCORE_SQL = _with(*_SCORE_BASE) + "SELECT blockchain, address, tree_score FROM scored"

SCORE_UNIVERSE_SQL = _with(*_SCORE_BASE) + \
    "SELECT blockchain, address, tree_score, exploit_score FROM scored"

TOP_CANDIDATES_SQL = _with(*_SCORE_BASE) + """
SELECT blockchain, rank::INTEGER AS rank, address, exploit_score, bytecode_len, unique_byte_pairs,
       tx_count, unique_callers, avg_gas, token_transfer_count, distinct_tokens, total_tvl_usd, log_tvl
FROM (SELECT *, row_number() OVER (PARTITION BY blockchain
                                   ORDER BY exploit_score DESC NULLS LAST, address) AS rank
      FROM scored) WHERE rank <= 5000"""

CTE_TARGET_ACTIVITY = """last_code AS (
  SELECT blockchain, address, octet_length(code)::INTEGER AS len, row_number() OVER (
           PARTITION BY blockchain, address ORDER BY block_number DESC, octet_length(code) DESC) AS rn
  FROM creations WHERE block_time >= TIMESTAMPTZ '2015-01-01 00:00:00+00'),
target_tx AS (
  SELECT l.blockchain, l.address, count(DISTINCT t.hash)::BIGINT AS tx_count,
         count(DISTINCT t."from")::BIGINT AS unique_callers
  FROM labels l JOIN transactions t
    ON t.blockchain = l.blockchain AND t."to" = l.address AND t.block_number <= l.block_number
  GROUP BY 1, 2),
targets AS (
  SELECT l.blockchain, l.address, l.block_number, l.incident_name,
         EXISTS (SELECT 1 FROM source_registry r JOIN creations k USING (blockchain, address)
                 WHERE r.blockchain = l.blockchain AND r.address = l.address) AS is_verified,
         coalesce(c.len, 0) AS bytecode_len, coalesce(x.tx_count, 0) AS tx_count,
         coalesce(x.unique_callers, 0) AS unique_callers
  FROM labels l
  LEFT JOIN last_code c ON c.blockchain = l.blockchain AND c.address = l.address AND c.rn = 1
  LEFT JOIN target_tx x ON x.blockchain = l.blockchain AND x.address = l.address)"""

MISSED_EXPLOITS_SQL = _with(CTE_LABELS, CTE_TARGET_ACTIVITY) + """
SELECT *, concat_ws('&', CASE WHEN NOT is_verified THEN 'verified' END,
                    CASE WHEN bytecode_len < 2000 THEN 'bytecode' END, CASE WHEN tx_count < 5 THEN 'tx' END,
                    CASE WHEN unique_callers < 5 THEN 'callers' END) AS failed,
       CASE WHEN is_verified AND tx_count >= 5 AND unique_callers >= 5 THEN 'middle'
            WHEN is_verified AND tx_count >= 5 THEN 'broad' END AS kept_by
FROM targets
WHERE NOT (is_verified AND bytecode_len >= 2000 AND tx_count >= 5 AND unique_callers >= 5)"""

FILTER_FRONTIER_SQL = _with(CTE_DEPLOYED, CTE_VERIFIED, CTE_TX, CTE_LABELS, CTE_TARGET_ACTIVITY) + """
, grid AS (
  SELECT * FROM (SELECT DISTINCT blockchain FROM creations),
    (SELECT unnest([0, 500, 2000, 5000, 10000]) AS min_code),
    (SELECT unnest([0, 1, 5, 20, 100, 1000]) AS min_tx), (SELECT unnest([0, 2, 5, 20, 100]) AS min_callers)),
universe AS (
  SELECT v.blockchain, coalesce(v.bytecode_len, 0) AS code, coalesce(a.tx_count, 0) AS tx,
         coalesce(a.unique_callers, 0) AS callers
  FROM verified v LEFT JOIN tx_act a ON a.blockchain = v.blockchain AND a.address = v.address),
counted AS (
  SELECT g.*,
    (SELECT count(*) FROM universe u WHERE u.blockchain = g.blockchain AND u.code >= g.min_code
       AND u.tx >= g.min_tx AND u.callers >= g.min_callers)::BIGINT AS candidates,
    (SELECT count(*) FROM targets t WHERE t.blockchain = g.blockchain AND t.is_verified
       AND t.bytecode_len >= g.min_code AND t.tx_count >= g.min_tx
       AND t.unique_callers >= g.min_callers)::BIGINT AS positive_hits,
    (SELECT count(*) FROM targets t WHERE t.blockchain = g.blockchain)::BIGINT AS positive_total
  FROM grid g)
SELECT *, CASE WHEN positive_total > 0 THEN positive_hits / positive_total END AS recall,
       positive_hits > 0 AND NOT EXISTS (
         SELECT 1 FROM counted o WHERE o.blockchain = c.blockchain
           AND o.positive_hits >= c.positive_hits AND o.candidates <= c.candidates
           AND (o.positive_hits > c.positive_hits OR o.candidates < c.candidates)) AS on_frontier
FROM counted c"""

V3_TICK_LIQUIDITY_SQL = _with(CTE_QUOTES, CTE_QPRICES, CTE_DEC) + """
, own AS (
  SELECT p.blockchain, p.pool, min(q.quote_token) AS quote_token, bool_or(q.quote_token = p.token0) AS quote_is_0
  FROM (SELECT DISTINCT blockchain, pool, token0, token1 FROM dex_pools WHERE version = '3') p
  JOIN quotes q ON q.blockchain = p.blockchain AND q.quote_token IN (p.token0, p.token1)
  GROUP BY 1, 2 HAVING count(DISTINCT q.quote_token) = 1),
price AS (
  SELECT blockchain, pool, TRY_CAST(sqrt_price_x96 AS DOUBLE) / pow(2, 96) AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, pool ORDER BY block_number DESC, evt_index DESC) AS rn
    FROM pool_updates WHERE kind = 'state' AND block_time < TIMESTAMPTZ '2025-10-04 00:00:00+00')
  WHERE rn = 1 AND TRY_CAST(sqrt_price_x96 AS DOUBLE) > 0),
positions AS (
  SELECT blockchain, pool, pow(1.0001, tick_lower / 2) AS a, pow(1.0001, tick_upper / 2) AS b,
         sum(CASE kind WHEN 'mint' THEN 1 ELSE -1 END * liquidity::HUGEINT)::DECIMAL(38, 0) AS l
  FROM (SELECT DISTINCT * FROM liquidity_events WHERE block_time < TIMESTAMPTZ '2025-10-04 00:00:00+00')
  GROUP BY blockchain, pool, tick_lower, tick_upper),
held AS (
  SELECT s.blockchain, s.pool, s.s, coalesce(sum(r.l), 0)::DECIMAL(38, 0) AS active_liquidity,
         coalesce(sum(r.l::DOUBLE * (1 / s.s - 1 / r.b)), 0) AS x, coalesce(sum(r.l::DOUBLE * (s.s - r.a)), 0) AS y
  FROM price s LEFT JOIN positions r
    ON r.blockchain = s.blockchain AND r.pool = s.pool AND r.a <= s.s AND s.s < r.b
  GROUP BY 1, 2, 3)
SELECT o.blockchain, o.pool, o.quote_token, h.active_liquidity,
       CASE WHEN o.quote_is_0 THEN h.x + h.y / (h.s * h.s) ELSE h.y + h.x * h.s * h.s END
         / pow(10, d.decimals) * p.price AS in_range_usd
FROM own o JOIN held h ON h.blockchain = o.blockchain AND h.pool = o.pool
LEFT JOIN dec d ON d.blockchain = o.blockchain AND d.token = o.quote_token
LEFT JOIN qprices p ON p.blockchain = o.blockchain AND p.quote_token = o.quote_token"""

AUDIT_LEAD_TIME_SQL = _with(CTE_LABELS) + """
, code AS (
  SELECT c.blockchain, c.address, min(c.block_time) AS moment FROM creations c
  WHERE c.block_time >= '2020-01-01' AND c.block_time < '2026-04-01' AND octet_length(c.code) >= 2000 GROUP BY 1, 2),
listed AS (SELECT blockchain, address, min(verified_at) AS moment FROM source_registry GROUP BY 1, 2),
tx AS (SELECT DISTINCT blockchain, hash, "to" AS address, "from" AS sender, block_time AS moment FROM transactions
       WHERE block_time >= '2020-01-01' AND block_time < '2026-04-01'),
fifth_tx AS (SELECT blockchain, address, moment FROM tx
             QUALIFY row_number() OVER (PARTITION BY blockchain, address ORDER BY moment) = 5),
fifth_sender AS (SELECT blockchain, address, moment FROM (SELECT blockchain, address, sender, min(moment) AS moment FROM tx GROUP BY 1, 2, 3)
                 QUALIFY row_number() OVER (PARTITION BY blockchain, address ORDER BY moment) = 5),
entered AS (
  SELECT blockchain, address, greatest(code.moment, listed.moment, fifth_tx.moment, fifth_sender.moment) AS entered_at
  FROM code JOIN listed USING (blockchain, address) JOIN fifth_tx USING (blockchain, address)
  JOIN fifth_sender USING (blockchain, address))
SELECT l.blockchain, l.address, l.incident_date, e.entered_at,
       date_diff('day', e.entered_at::DATE, l.incident_date) AS lead_days,
       (SELECT count(*) FROM entered q WHERE q.blockchain = l.blockchain AND q.entered_at < l.incident_date::TIMESTAMP) AS queue_size
FROM labels l LEFT JOIN entered e ON e.blockchain = l.blockchain AND e.address = l.address"""

# Amounts are summed in three parts of 26 digits, and the first two carry over.
CTE_HELD = """moves AS (
  SELECT DISTINCT blockchain, tx_hash, evt_index, contract_address AS token, lpad(amount_raw, 78, '0') AS amount, "from", "to"
  FROM token_transfers WHERE block_time < '2025-10-04'),
sides AS (SELECT blockchain, "to" AS address, token, amount, 1 AS sign FROM moves
          UNION ALL SELECT blockchain, "from", token, amount, -1 FROM moves),
sums AS (
  SELECT blockchain, address, token, 100000000000000000000000000::HUGEINT AS w,
         sum(sign * substr(amount, 53, 26)::HUGEINT)::HUGEINT AS a, sum(sign * substr(amount, 27, 26)::HUGEINT)::HUGEINT AS b,
         sum(sign * substr(amount, 1, 26)::HUGEINT)::HUGEINT AS c
  FROM sides GROUP BY 1, 2, 3),
carried AS (SELECT *, ((a % w) + w) % w AS a0, b + (a - ((a % w) + w) % w) // w AS b1 FROM sums),
balances AS (
  SELECT blockchain, address, token, a0::DOUBLE + (((b1 % w) + w) % w)::DOUBLE * 1e26 + (c + (b1 - ((b1 % w) + w) % w) // w)::DOUBLE * 1e52
           AS balance
  FROM carried WHERE c + (b1 - ((b1 % w) + w) % w) // w >= 0),
worths AS (
  SELECT b.blockchain, b.address, b.token, b.balance / pow(10, t.decimals) * p.price AS worth
  FROM balances b
  LEFT JOIN (SELECT DISTINCT blockchain, contract_address, decimals FROM tokens) t
    ON t.blockchain = b.blockchain AND t.contract_address = b.token
  LEFT JOIN (SELECT DISTINCT blockchain, contract_address, price FROM token_prices WHERE timestamp = '2025-10-03') p
    ON p.blockchain = b.blockchain AND p.contract_address = b.token
  WHERE b.balance > 0),
held AS (
  SELECT blockchain, address, coalesce(sum(worth), 0) AS held_usd, count(*) AS token_count, count(*) - count(worth) AS unpriced_count,
         (list(token ORDER BY worth DESC, token) FILTER (worth IS NOT NULL))[1] AS top_token
  FROM worths w WHERE EXISTS (SELECT 1 FROM source_registry r WHERE r.blockchain = w.blockchain AND r.address = w.address)
  GROUP BY 1, 2)"""

HELD_VALUE_SQL = _with(CTE_HELD) + "SELECT * FROM held"

EXPOSED_CALLERS_SQL = _with(CTE_LABELS, CTE_HELD) + """
SELECT c.blockchain, c."from" AS address, c."to" AS target_address, count(*) AS call_count,
       bool_or(c.call_type = 'delegatecall') AS runs_its_code, max(c.block_time) AS last_call_time,
       coalesce(any_value(h.held_usd), 0) AS held_usd
FROM (SELECT DISTINCT * FROM traces WHERE success AND call_type <> 'create') c
JOIN labels l ON l.blockchain = c.blockchain AND l.address = c."to" AND c.block_number > l.block_number
LEFT JOIN held h ON h.blockchain = c.blockchain AND h.address = c."from"
WHERE c."from" <> c."to" AND EXISTS (SELECT 1 FROM source_registry r WHERE r.blockchain = c.blockchain AND r.address = c."from")
GROUP BY 1, 2, 3"""

SHARED_CODE_QUEUE_SQL = "WITH RECURSIVE " + ", ".join([CTE_DEPLOYED, CTE_VERIFIED, CTE_TX]) + """
, last AS (
  SELECT blockchain, address, hex(code) AS code FROM creations
  QUALIFY row_number() OVER (PARTITION BY blockchain, address ORDER BY block_number DESC, octet_length(code) DESC, code DESC) = 1),
known AS (
  SELECT blockchain, address, CASE WHEN regexp_full_match(code, '363D3D373D3D3D363D73[0-9A-F]{40}5AF43D82803E903D91602B57FD5BF3')
                                   THEN '0x' || lower(substr(code, 21, 40)) END AS next
  FROM last),
steps AS (
  SELECT blockchain, address, next, 1 AS n FROM known WHERE next IS NOT NULL
  UNION ALL
  SELECT s.blockchain, s.address, k.next, s.n + 1 FROM steps s JOIN known k ON k.blockchain = s.blockchain AND k.address = s.next
  WHERE k.next IS NOT NULL AND s.n < 50),
roots AS (
  SELECT s.blockchain, s.address, k.address AS root FROM steps s
  JOIN known k ON k.blockchain = s.blockchain AND k.address = s.next AND k.next IS NULL),
members AS (SELECT * FROM roots UNION ALL SELECT blockchain, address, address FROM known WHERE next IS NULL),
pooled AS (
  SELECT m.blockchain, m.root AS address, count(DISTINCT t.hash) AS tx_count, count(DISTINCT t."from") AS unique_callers
  FROM members m JOIN transactions t ON t.blockchain = m.blockchain AND t."to" = m.address
  WHERE t.block_time >= '2020-01-01' AND t.block_time < '2026-04-01' GROUP BY 1, 2)
SELECT v.blockchain, v.address, v.bytecode_len, (SELECT count(*) FROM roots r WHERE r.blockchain = v.blockchain AND r.root = v.address) AS proxy_count,
       p.tx_count, p.unique_callers, NOT coalesce(a.tx_count >= 5 AND a.unique_callers >= 5, false) AS newly_found
FROM verified v JOIN pooled p USING (blockchain, address) LEFT JOIN tx_act a USING (blockchain, address)
WHERE v.bytecode_len >= 2000 AND p.tx_count >= 5 AND p.unique_callers >= 5"""

ORACLE_SQL: dict[str, str] = {
    "deployed_contracts": DEPLOYED_CONTRACTS_SQL,
    "missed_exploits": MISSED_EXPLOITS_SQL,
    "filter_frontier": FILTER_FRONTIER_SQL,
    "v3_tick_liquidity": V3_TICK_LIQUIDITY_SQL,
    "verified_contracts": VERIFIED_CONTRACTS_SQL,
    "verified_tokens": VERIFIED_TOKENS_SQL,
    "traded_tokens": TRADED_TOKENS_SQL,
    "candidate_tokens": CANDIDATE_TOKENS_SQL,
    "tight_activity_candidates": TIGHT_ACTIVITY_CANDIDATES_SQL,
    "middle_activity_candidates": MIDDLE_ACTIVITY_CANDIDATES_SQL,
    "broad_activity_candidates": BROAD_ACTIVITY_CANDIDATES_SQL,
    "tx_activity": TX_ACTIVITY_SQL,
    "token_inflow": TOKEN_INFLOW_SQL,
    "funded_contracts": FUNDED_CONTRACTS_SQL,
    "native_inflow": NATIVE_INFLOW_SQL,
    "bytecode_features": BYTECODE_FEATURES_SQL,
    "window_features": WINDOW_FEATURES_SQL,
    "negative_sample": NEGATIVE_SAMPLE_SQL,
    "point_in_time_features": POINT_IN_TIME_FEATURES_SQL,
    "label_set": LABEL_SET_SQL,
    "token_interface_flags": TOKEN_INTERFACE_FLAGS_SQL,
    "contract_flags": CONTRACT_FLAGS_SQL,
    "token_positives": TOKEN_POSITIVES_SQL,
    "v2_pair_registry": V2_PAIR_REGISTRY_SQL,
    "quote_pools": QUOTE_POOLS_SQL,
    "latest_reserves": LATEST_RESERVES_SQL,
    "quote_prices": QUOTE_PRICES_SQL,
    "v2_liquidity": V2_LIQUIDITY_SQL,
    "v3_liquidity": V3_LIQUIDITY_SQL,
    "total_liquidity": TOTAL_LIQUIDITY_SQL,
    "liquidity_filter": LIQUIDITY_FILTER_SQL,
    "pools_at_block": POOLS_AT_BLOCK_SQL,
    "quote_price_at_block": QUOTE_PRICE_AT_BLOCK_SQL,
    "v2_value_at_block": V2_VALUE_AT_BLOCK_SQL,
    "v3_value_at_block": V3_VALUE_AT_BLOCK_SQL,
    "inflow_proxy_filter": INFLOW_PROXY_FILTER_SQL,
    "curate_event_tables": CURATE_EVENT_TABLES_SQL,
    "tree_score": TREE_SCORE_SQL,
    "score_universe": SCORE_UNIVERSE_SQL,
    "top_candidates": TOP_CANDIDATES_SQL,
    "exploit_score_queue": TOP_CANDIDATES_SQL,
    "activity_stream": TX_ACTIVITY_SQL,
    "inflow_stream": TOKEN_INFLOW_SQL,
    "features_upsert": WINDOW_FEATURES_SQL,
    "labels_upsert": LABEL_SET_SQL,
}
