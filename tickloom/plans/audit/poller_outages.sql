WITH polls AS (
    SELECT *, outcome IN ('no_response', 'http_error') AS failed,
           count(*) FILTER (NOT failed) OVER in_turn AS successes,
           lead(fetched_at) OVER in_turn AS next_poll,
           row_number() OVER in_turn AS place
    FROM checked_responses
    WINDOW in_turn AS (PARTITION BY poller_id ORDER BY fetched_at, response_id)
)
SELECT poller_id, first(response_id ORDER BY place) AS first_response_id, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS failed_polls, last(next_poll ORDER BY place) AS recovered_at
FROM polls
WHERE failed
GROUP BY poller_id, successes
HAVING failed_polls >= 3
