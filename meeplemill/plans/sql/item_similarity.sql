-- uses: request_likes, content_vectors
WITH pairs AS (
    SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS requests
    FROM request_likes a JOIN request_likes b ON a.request_id = b.request_id AND a.game_id < b.game_id
    GROUP BY ALL
)
SELECT game_a, game_b, requests, coalesce(sum(a.value * b.value), 0) AS similarity
FROM pairs
LEFT JOIN content_vectors a ON a.game_id = game_a
LEFT JOIN content_vectors b ON b.game_id = game_b AND b.position = a.position
GROUP BY ALL
