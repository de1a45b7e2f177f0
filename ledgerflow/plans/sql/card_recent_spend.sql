-- Per card: ledger money after the ledger's latest time minus three days.
SELECT card_num,
       CAST(sum(transfer_value) FILTER (
           WHERE time_stamp > (SELECT max(time_stamp) FROM card_transactions) - INTERVAL 3 DAY) AS DECIMAL(28, 2))
           AS recent
FROM card_transactions
WHERE card_num IS NOT NULL
GROUP BY card_num
