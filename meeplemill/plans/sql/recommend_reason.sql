-- uses: content_rank, liked_mechanics
SELECT request_id, rank, game_id, list_sort(list_intersect(mechanics, liked)) AS shared_mechanics,
    concat_ws('; ', if(len(shared_mechanics) > 0, 'Similar mechanics to liked games', NULL), fit,
        if(playing_time > 0, 'takes ' || playing_time || ' minutes', NULL)) AS reason
FROM content_rank JOIN liked_mechanics USING (request_id) JOIN unique_games USING (game_id)
