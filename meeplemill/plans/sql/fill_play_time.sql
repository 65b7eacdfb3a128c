-- uses: typed_games
SELECT row_no, min_play_time AS stated_min_play_time, max_play_time AS stated_max_play_time,
    coalesce(min_play_time, playing_time) AS min_play_time,
    coalesce(max_play_time, playing_time) AS max_play_time
FROM typed_games
