-- uses: clean_games, clean_ratings
SELECT check_name, observed, minimum::BIGINT AS minimum, observed >= minimum AS passed
FROM (
    SELECT 'games' AS check_name, count(*) AS observed, 20000 AS minimum FROM clean_games
    UNION ALL
    SELECT 'two_player_games', count(*), 1 FROM clean_games WHERE 2 BETWEEN min_players AND max_players
    UNION ALL SELECT 'ratings', count(*), 1 FROM clean_ratings
    UNION ALL SELECT 'rated_games', count(DISTINCT game_id), 1001 FROM clean_ratings
)
