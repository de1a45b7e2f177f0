-- Payload texts carried by two or more distinct sequence numbers.
WITH m AS (SELECT DISTINCT msg_id, arrived_at, raw FROM messages)
SELECT min(msg_id) AS first_msg_id, count(*) AS msg_ids, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival, raw
FROM m GROUP BY raw HAVING count(*) >= 2
