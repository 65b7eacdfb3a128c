-- uses: clean_games, typed_reviews
WITH faults AS (
    SELECT *, CASE WHEN coalesce(username, '') = '' THEN 'no_user'
        WHEN game_id IS NULL THEN 'bad_id'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN game_id NOT IN (SELECT game_id FROM clean_games) THEN 'unknown_game' END AS fault
    FROM typed_reviews
), numbered AS (
    SELECT fault, row_number() OVER (PARTITION BY fault, username, game_id) AS place FROM faults
)
SELECT 'games_raw' AS table_name, outcome, count(*) AS row_count FROM typed_games GROUP BY ALL
UNION ALL
SELECT 'reviews_raw', coalesce(fault, if(place = 1, 'kept', 'duplicate')), count(*)
FROM numbered
GROUP BY ALL
