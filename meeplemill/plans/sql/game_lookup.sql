-- uses: clean_games
SELECT (row_number() OVER (ORDER BY min(place)))::INTEGER AS position, game_id,
    arg_max(name, place) AS name
FROM (
    SELECT *, row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id, row_no) AS place
    FROM clean_games
)
WHERE place <= 5000
GROUP BY game_id
