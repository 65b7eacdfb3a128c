-- uses: clean_games
SELECT column_name, edge::INTEGER AS bin_start, (edge + 1)::INTEGER AS bin_end, (
    SELECT count(*) FROM clean_games
    WHERE if(column_name = 'min_players', min_players, max_players) BETWEEN edge AND if(edge = 10, 11, edge)
) AS games
FROM (VALUES ('min_players'), ('max_players')) names(column_name), range(1, 11) edges(edge)
