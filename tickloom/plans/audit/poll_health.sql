SELECT requested_symbol, date_trunc('hour', fetched_at) AS hour_start, count(*) AS poll_count,
       count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome IN ('bad_body', 'bad_price')) AS unusable,
       count(*) FILTER (outcome = 'ok') AS good_count,
       good_count / poll_count AS good_share
FROM checked_responses
GROUP BY requested_symbol, hour_start
