-- Snapshot decision per unprocessed transfer: unknown party and null values give no row,
-- then inactive (-2), then insufficient available funds (-1), else accepted (1).
WITH m AS (
    SELECT DISTINCT msg_id, raw FROM messages
), j AS (
    SELECT msg_id, CAST(raw AS JSON) AS j FROM m
    WHERE json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.type') = 'VARCHAR'
      AND json_extract_string(raw, '$.type') = 'transaction'
      AND list_has_all(json_keys(raw), ['origin_accounts_id', 'destination_accounts_id', 'memo', 'transfer_value',
                                        'time_stamp', 'status'])
), f AS (
    SELECT msg_id,
           json_type(j, '$.origin_accounts_id') AS o_t, json_extract_string(j, '$.origin_accounts_id') AS o_s,
           json_type(j, '$.destination_accounts_id') AS d_t,
           json_extract_string(j, '$.destination_accounts_id') AS d_s,
           json_type(j, '$.memo') AS m_t, json_extract_string(j, '$.memo') AS m_s,
           json_type(j, '$.transfer_value') AS v_t, json_extract_string(j, '$.transfer_value') AS v_s,
           json_type(j, '$.time_stamp') AS ts_t, json_extract_string(j, '$.time_stamp') AS ts_s,
           json_type(j, '$.status') AS s_t, TRY_CAST(json_extract_string(j, '$.status') AS DOUBLE) AS s_d
    FROM j
), p AS (
    SELECT msg_id,
           CASE WHEN o_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o_s AS BIGINT)
                WHEN o_t = 'VARCHAR' AND regexp_full_match(o_s, '[0-9]+') THEN TRY_CAST(o_s AS BIGINT) END AS origin,
           CASE WHEN d_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(d_s AS BIGINT)
                WHEN d_t = 'VARCHAR' AND regexp_full_match(d_s, '[0-9]+') THEN TRY_CAST(d_s AS BIGINT) END AS dest,
           CASE WHEN m_t = 'VARCHAR' THEN m_s END AS memo,
           TRY_CAST(round(CASE WHEN v_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(v_s AS DECIMAL(38, 18))
                               WHEN v_t = 'VARCHAR' THEN TRY_CAST(trim(v_s) AS DECIMAL(38, 18)) END, 2)
                    AS DECIMAL(18, 2)) AS amount,
           CASE WHEN ts_t = 'VARCHAR'
                 AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(replace(ts_s, 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS time_stamp,
           CASE WHEN s_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(s_d) AND s_d = floor(s_d)
                 AND abs(s_d) <= 2147483647 THEN CAST(s_d AS INTEGER) END AS status
    FROM f
)
SELECT p.msg_id, p.origin AS origin_account, p.dest AS destination_account, p.memo,
       p.amount AS transfer_value, p.time_stamp,
       CASE WHEN NOT coalesce(o.active, false) OR NOT coalesce(d.active, false) THEN -2
            WHEN (CASE WHEN o.credit_limit IS NOT NULL AND o.credit_limit <> 0 THEN o.balance - o.credit_limit
                       ELSE o.balance END) < p.amount THEN -1
            ELSE 1 END AS status
FROM p JOIN accounts o ON o.id = p.origin JOIN accounts d ON d.id = p.dest
WHERE p.status = 0
  AND (NOT coalesce(o.active, false) OR NOT coalesce(d.active, false)
       OR (p.amount IS NOT NULL AND o.balance IS NOT NULL))
