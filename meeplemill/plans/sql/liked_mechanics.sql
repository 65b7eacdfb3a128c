-- uses: request_likes
SELECT request_id, flatten(list(mechanics)) AS liked,
    'fits ' || players || if(players = 1, ' player', ' players') AS fit
FROM request_likes JOIN unique_games USING (game_id) JOIN checked_requests USING (request_id)
GROUP BY request_id, players
