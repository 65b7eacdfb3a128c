-- uses: typed_games
SELECT row_no, min_players AS stated_min_players, max_players AS stated_max_players,
    least(greatest(coalesce(min_players, 1), 1), 20) AS min_players,
    least(greatest(coalesce(max_players, 1), 1), 20) AS max_players
FROM typed_games
