-- uses: candidate_popularity, request_profiles
WITH directions AS (
    SELECT request_id, position, value / sqrt(sum(value * value) OVER (PARTITION BY request_id)) AS share
    FROM request_profiles
), cosines AS (
    SELECT request_id, game_id, sum(share * value) AS cosine
    FROM directions JOIN content_vectors USING (position)
    GROUP BY ALL
)
SELECT * EXCLUDE (cosine), coalesce(cosine, 0) AS content_score
FROM candidate_popularity LEFT JOIN cosines USING (request_id, game_id)
