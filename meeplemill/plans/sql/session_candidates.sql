-- uses: request_games
SELECT request_id, count(*) FILTER (seated) AS fit_players, count(*) FILTER (in_time) AS fit_duration,
    count(*) FILTER (in_mode) AS fit_mode, count(*) FILTER (in_mode AND NOT liked) AS candidates
FROM request_games
GROUP BY request_id
