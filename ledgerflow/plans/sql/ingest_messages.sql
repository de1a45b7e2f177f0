-- Routing outcome per message: its type when it is a JSON object with a known type and all required keys.
WITH m AS (
    SELECT DISTINCT msg_id, raw FROM messages
), j AS (
    SELECT msg_id, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN CAST(raw AS JSON) END AS j
    FROM m
), t AS (
    SELECT msg_id, j, json_type(j, '$.type') AS tt,
           CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS tv,
           json_keys(j) AS ks
    FROM j
), r AS (
    SELECT msg_id, tv,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN tt IS NULL THEN 'no_type'
                WHEN tv IS NULL OR tv NOT IN ('transaction', 'card_transaction', 'loan_payment', 'stock')
                    THEN 'unknown_type'
                WHEN NOT list_has_all(ks, CASE tv
                    WHEN 'transaction' THEN ['origin_accounts_id', 'destination_accounts_id', 'memo',
                                             'transfer_value', 'time_stamp', 'status']
                    WHEN 'card_transaction' THEN ['card_num', 'merchant_account_id', 'memo', 'transfer_value',
                                                  'pin', 'cvc1', 'cvc2', 'location', 'time_stamp', 'status']
                    WHEN 'loan_payment' THEN ['loan_id', 'account_id', 'amount', 'time_stamp', 'status']
                    ELSE ['ticker', 'name', 'price', 'market_cap', 'volume', 'high', 'low', 'timestamp',
                          'volatility', 'percent_change', 'status'] END) THEN 'missing_keys'
           END AS reason
    FROM t
)
SELECT msg_id, CASE WHEN reason IS NULL THEN tv ELSE 'dead_letter' END AS flow, reason FROM r
