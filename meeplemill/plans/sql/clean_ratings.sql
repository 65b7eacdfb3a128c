-- uses: dedup_ratings, clean_games
SELECT *, rating / 10 AS implicit_strength
FROM dedup_ratings
WHERE game_id IN (SELECT game_id FROM clean_games)
