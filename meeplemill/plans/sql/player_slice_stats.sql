-- uses: clean_games
SELECT players::INTEGER AS players, count(game_id) AS games,
    count(*) FILTER (is_cooperative) AS cooperative_games,
    count(game_id) / nullif((SELECT count(*) FROM clean_games), 0) AS share,
    avg(playing_time) AS mean_playing_time
FROM range(1, 21) sizes(players) LEFT JOIN clean_games ON players BETWEEN min_players AND max_players
GROUP BY players
