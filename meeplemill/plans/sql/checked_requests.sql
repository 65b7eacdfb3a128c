-- uses: unique_games
WITH filled AS (
    SELECT DISTINCT request_id, liked_game_ids, coalesce(players, 2) AS players,
        coalesce(max_duration_minutes, 90) AS max_duration_minutes, coalesce(mode, 'any') AS mode,
        coalesce(top_k, 10) AS top_k
    FROM recommend_requests
), fields AS (
    SELECT *, list_filter([
        CASE WHEN liked_game_ids IS NULL OR len(liked_game_ids) NOT BETWEEN 1 AND 50
            OR list_count(liked_game_ids) < len(liked_game_ids) THEN 'liked_game_ids' END,
        CASE WHEN players NOT BETWEEN 1 AND 20 THEN 'players' END,
        CASE WHEN max_duration_minutes NOT BETWEEN 15 AND 600 THEN 'max_duration_minutes' END,
        CASE WHEN mode NOT IN ('cooperative', 'competitive', 'any') THEN 'mode' END,
        CASE WHEN top_k NOT BETWEEN 1 AND 50 THEN 'top_k' END
    ], lambda x: x IS NOT NULL) AS failing
    FROM filled
), strangers AS (
    SELECT request_id, list(DISTINCT game_id ORDER BY game_id) AS invalid_game_ids
    FROM (SELECT request_id, unnest(liked_game_ids) AS game_id FROM fields WHERE len(failing) = 0)
    ANTI JOIN unique_games USING (game_id)
    GROUP BY request_id
)
SELECT * EXCLUDE (failing), if(invalid_game_ids IS NULL, failing, ['unknown_games']) AS errors
FROM fields LEFT JOIN strangers USING (request_id)
