-- Fraud claims per reason and ledger status: claims, payments, outcomes and disputed money.
WITH d AS (
    SELECT d.reason, t.status AS ledger_status, d.card_txn_id, d.confirmed_fraud, t.transfer_value
    FROM card_disputes d LEFT JOIN card_transactions t ON t.id = d.card_txn_id
), p AS (
    SELECT reason, ledger_status, card_txn_id,
           count(*) AS n,
           count(*) FILTER (WHERE confirmed_fraud) AS c,
           count(*) FILTER (WHERE NOT confirmed_fraud) AS r,
           count(*) FILTER (WHERE confirmed_fraud IS NULL) AS pe,
           any_value(transfer_value) AS v
    FROM d GROUP BY reason, ledger_status, card_txn_id
)
SELECT reason, ledger_status,
       CAST(sum(n) AS BIGINT) AS disputes, count(*) AS payments, CAST(sum(c) AS BIGINT) AS confirmed,
       CAST(sum(r) AS BIGINT) AS rejected, CAST(sum(pe) AS BIGINT) AS pending,
       CAST(sum(v) AS DECIMAL(28, 2)) AS amount
FROM p GROUP BY reason, ledger_status
