-- uses: typed_games
SELECT row_no, mechanics, list_contains(mechanics, 'Cooperative Game') AS is_cooperative
FROM typed_games
