-- Per card in the ledger: volume, accepted and declined rows, accepted money, foreign use, first and last use.
SELECT card_num,
       count(*) AS payments,
       count(*) FILTER (WHERE status = 1) AS accepted,
       count(*) FILTER (WHERE status <> 1) AS declined,
       CAST(sum(transfer_value) FILTER (WHERE status = 1) AS DECIMAL(28, 2)) AS accepted_amount,
       count(*) FILTER (WHERE location IS DISTINCT FROM 'US') AS "foreign",
       min(time_stamp) AS first_seen,
       max(time_stamp) AS last_seen
FROM card_transactions
WHERE card_num IS NOT NULL
GROUP BY card_num
