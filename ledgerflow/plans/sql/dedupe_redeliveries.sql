-- One row per sequence number with the number of delivered copies.
SELECT msg_id, any_value(partition_key) AS partition_key, any_value(arrived_at) AS arrived_at,
       any_value(raw) AS raw, count(*) AS copies
FROM messages GROUP BY msg_id
