-- Snapshot decision per unprocessed loan repayment, checks in order: account type (-5), funds (-1),
-- account active (-2), loan active (-2), overpayment (-6); unknown account or loan and null values give no row.
WITH m AS (
    SELECT DISTINCT msg_id, raw FROM messages
), j AS (
    SELECT msg_id, CAST(raw AS JSON) AS j FROM m
    WHERE json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.type') = 'VARCHAR'
      AND json_extract_string(raw, '$.type') = 'loan_payment'
      AND list_has_all(json_keys(raw), ['loan_id', 'account_id', 'amount', 'time_stamp', 'status'])
), f AS (
    SELECT msg_id,
           json_type(j, '$.loan_id') AS l_t, json_extract_string(j, '$.loan_id') AS l_s,
           json_type(j, '$.account_id') AS a_t, json_extract_string(j, '$.account_id') AS a_s,
           json_type(j, '$.amount') AS v_t, json_extract_string(j, '$.amount') AS v_s,
           json_type(j, '$.time_stamp') AS ts_t, json_extract_string(j, '$.time_stamp') AS ts_s,
           json_type(j, '$.status') AS s_t, TRY_CAST(json_extract_string(j, '$.status') AS DOUBLE) AS s_d
    FROM j
), p AS (
    SELECT msg_id,
           CASE WHEN l_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(l_s AS BIGINT)
                WHEN l_t = 'VARCHAR' AND regexp_full_match(l_s, '[0-9]+') THEN TRY_CAST(l_s AS BIGINT) END AS loan_id,
           CASE WHEN a_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(a_s AS BIGINT)
                WHEN a_t = 'VARCHAR' AND regexp_full_match(a_s, '[0-9]+') THEN TRY_CAST(a_s AS BIGINT) END
               AS account_id,
           TRY_CAST(round(CASE WHEN v_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(v_s AS DECIMAL(38, 18))
                               WHEN v_t = 'VARCHAR' THEN TRY_CAST(trim(v_s) AS DECIMAL(38, 18)) END, 2)
                    AS DECIMAL(18, 2)) AS amount,
           CASE WHEN ts_t = 'VARCHAR'
                 AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(replace(ts_s, 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS date_time,
           CASE WHEN s_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(s_d) AND s_d = floor(s_d)
                 AND abs(s_d) <= 2147483647 THEN CAST(s_d AS INTEGER) END AS status
    FROM f
), d AS (
    SELECT p.*,
           CASE WHEN a.account_type IS NULL OR a.account_type NOT IN ('Savings', 'Checking') THEN -5
                WHEN p.amount IS NULL OR a.balance IS NULL THEN NULL
                WHEN a.balance < p.amount THEN -1
                WHEN NOT coalesce(a.active, false) THEN -2
                WHEN l.id IS NULL THEN NULL
                WHEN NOT coalesce(l.active, false) THEN -2
                WHEN l.balance IS NULL THEN NULL
                WHEN p.amount > -l.balance THEN -6
                ELSE 1 END AS decided
    FROM p JOIN accounts a ON a.id = p.account_id LEFT JOIN loans l ON l.id = p.loan_id
    WHERE p.status = 0
)
SELECT msg_id, loan_id, account_id, amount, date_time, decided AS status FROM d WHERE decided IS NOT NULL
