-- Per card: ledger money between 33 and 3 days before the ledger's latest time, both ends included.
SELECT card_num,
       CAST(sum(transfer_value) FILTER (
           WHERE time_stamp >= (SELECT max(time_stamp) FROM card_transactions) - INTERVAL 33 DAY
             AND time_stamp <= (SELECT max(time_stamp) FROM card_transactions) - INTERVAL 3 DAY) AS DECIMAL(28, 2))
           AS baseline
FROM card_transactions
WHERE card_num IS NOT NULL
GROUP BY card_num
