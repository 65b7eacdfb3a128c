-- uses: checked_requests
SELECT request_id, invalid_game_ids FROM checked_requests WHERE invalid_game_ids IS NOT NULL
