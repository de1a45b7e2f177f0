-- State rows that would corrupt lookups: repeated keys, dangling references, unreadable expiry dates.
SELECT DISTINCT * FROM (
    SELECT 'accounts' AS table_name, id AS row_key, 'repeated_key' AS reason
    FROM accounts GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'cards', card_num, 'repeated_key' FROM cards GROUP BY card_num HAVING count(*) > 1
    UNION ALL
    SELECT 'loans', id, 'repeated_key' FROM loans GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'users', id, 'repeated_key' FROM users GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'accounts', a.id, 'missing_owner' FROM accounts a WHERE a.users_id NOT IN (SELECT id FROM users)
    UNION ALL
    SELECT 'loans', l.id, 'missing_owner' FROM loans l WHERE l.users_id NOT IN (SELECT id FROM users)
    UNION ALL
    SELECT 'cards', c.card_num, 'missing_account' FROM cards c WHERE c.account_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT 'cards', card_num, 'bad_expiry' FROM cards
    WHERE exp_date IS NOT NULL AND exp_date <> ''
      AND (NOT regexp_full_match(exp_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
           OR TRY_CAST(substr(exp_date, 1, 10) AS DATE) IS NULL)
)
