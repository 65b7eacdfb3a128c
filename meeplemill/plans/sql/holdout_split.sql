-- uses: clean_ratings
SELECT username, game_id, rating,
    if(('0x' || md5('42:' || username || ':' || game_id)[:15])::BIGINT % 5 = 0, 'test', 'train') AS side
FROM clean_ratings
