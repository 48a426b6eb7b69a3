-- response_id values stored more than once.
SELECT response_id, count(*) AS n_copies FROM api_responses GROUP BY 1 HAVING count(*) >= 2
