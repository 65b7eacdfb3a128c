-- uses: typed_games
SELECT row_no, game_id, name, year_published FROM typed_games WHERE game_id IS NOT NULL AND name <> ''
