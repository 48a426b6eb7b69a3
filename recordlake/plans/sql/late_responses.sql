-- Replies landing more than an hour after their request.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
SELECT response_id, run_id, key, floor(date_diff('microsecond', requested_at, landed_at) / 1000000)::BIGINT AS delay_s
FROM r WHERE date_diff('microsecond', requested_at, landed_at) > 3600000000
