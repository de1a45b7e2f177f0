-- The ten merchants with the most accepted card money, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY amount DESC, merchant_account_id) AS INTEGER) AS rank,
       merchant_account_id, amount, payments
FROM (SELECT merchant_account_id, CAST(sum(transfer_value) AS DECIMAL(28, 2)) AS amount, count(*) AS payments
      FROM card_transactions
      WHERE status = 1 AND merchant_account_id IS NOT NULL AND transfer_value IS NOT NULL
      GROUP BY merchant_account_id)
ORDER BY amount DESC, merchant_account_id
LIMIT 10
