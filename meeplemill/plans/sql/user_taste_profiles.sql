-- uses: content_vectors, clean_ratings
WITH likes AS (
    SELECT username, game_id, count(*) OVER (PARTITION BY username) AS n
    FROM clean_ratings
    WHERE rating >= 7
), profiles AS (
    SELECT username, position, sum(value) / max(n) AS weight
    FROM likes JOIN content_vectors USING (game_id)
    GROUP BY ALL
)
SELECT username,
    (row_number() OVER (PARTITION BY username ORDER BY round(weight, 6) DESC, position))::INTEGER AS rank,
    family, tag, weight
FROM profiles JOIN tag_positions USING (position)
QUALIFY rank <= 5
