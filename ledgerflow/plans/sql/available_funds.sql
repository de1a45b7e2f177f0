-- Spendable funds per account: balance minus a non-zero credit limit, else the balance.
SELECT id,
       CAST(CASE WHEN credit_limit IS NOT NULL AND credit_limit <> 0 THEN balance - credit_limit ELSE balance END
            AS DECIMAL(19, 2)) AS available
FROM accounts
