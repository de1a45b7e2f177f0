-- Owner display name and email per account.
SELECT a.id AS account_id,
       u.id IS NOT NULL AS owner_found,
       CASE WHEN u.id IS NULL OR (u.first_name IS NULL AND u.last_name IS NULL) THEN NULL
            ELSE concat_ws(' ', u.first_name, u.last_name) END AS full_name,
       u.email AS email
FROM accounts a LEFT JOIN users u ON u.id = a.users_id
