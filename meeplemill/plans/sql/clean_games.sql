-- uses: typed_games
SELECT game_id, name,
    least(greatest(coalesce(min_players, 1), 1), 20) AS min_players,
    least(greatest(coalesce(max_players, 1), 1), 20) AS max_players,
    playing_time,
    coalesce(min_play_time, playing_time) AS min_play_time,
    coalesce(max_play_time, playing_time) AS max_play_time,
    avg_weight, avg_rating, bayes_average, num_ratings, year_published, mechanics, categories,
    list_contains(mechanics, 'Cooperative Game') AS is_cooperative, designers, publishers, row_no
FROM typed_games
WHERE outcome = 'kept'
