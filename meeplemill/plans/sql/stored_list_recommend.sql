-- uses: scan_liked_lists, content_vectors
WITH likes AS (
    SELECT DISTINCT list_id, game_id
    FROM (SELECT list_id, unnest(liked_game_ids) AS game_id FROM scan_liked_lists)
    SEMI JOIN unique_games USING (game_id)
), directions AS (
    SELECT list_id, position, sum(value) / sqrt(sum(sum(value) ** 2) OVER (PARTITION BY list_id)) AS share
    FROM likes JOIN content_vectors USING (game_id)
    GROUP BY list_id, position
), cosines AS (
    SELECT list_id, game_id, sum(share * value) AS cosine
    FROM directions JOIN content_vectors USING (position)
    GROUP BY ALL
), candidates AS (
    SELECT list_id, game_id
    FROM (SELECT DISTINCT list_id FROM likes), unique_games
    WHERE 2 BETWEEN min_players AND max_players AND playing_time <= 90
    EXCEPT SELECT * FROM likes
)
SELECT list_id,
    (row_number() OVER (PARTITION BY list_id ORDER BY round(coalesce(cosine, 0), 6) DESC, game_id))::INTEGER AS rank,
    game_id, coalesce(cosine, 0) AS content_score
FROM candidates LEFT JOIN cosines USING (list_id, game_id)
QUALIFY rank <= 10
