-- uses: request_likes, content_vectors
SELECT request_id, position, sum(value) / max(n) AS value
FROM request_likes JOIN content_vectors USING (game_id)
GROUP BY request_id, position
