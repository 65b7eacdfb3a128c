-- uses: request_games
SELECT request_id, game_id FROM request_games WHERE in_mode AND liked
