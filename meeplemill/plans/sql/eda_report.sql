-- uses: matrix_sparsity, player_slice_stats
SELECT 'games_rows' AS metric, count(*)::DOUBLE AS value FROM games_raw
UNION ALL SELECT 'review_rows', reviews FROM matrix_sparsity WHERE scope = 'all'
UNION ALL SELECT 'review_users', users FROM matrix_sparsity WHERE scope = 'all'
UNION ALL SELECT 'review_games', games FROM matrix_sparsity WHERE scope = 'all'
UNION ALL SELECT 'sparsity_all', sparsity FROM matrix_sparsity WHERE scope = 'all'
UNION ALL SELECT 'catalog_reviews', reviews FROM matrix_sparsity WHERE scope = 'catalog'
UNION ALL SELECT 'catalog_share', share FROM matrix_sparsity WHERE scope = 'catalog'
UNION ALL SELECT 'sparsity_catalog', sparsity FROM matrix_sparsity WHERE scope = 'catalog'
UNION ALL SELECT 'clean_games', count(*) FROM clean_games
UNION ALL SELECT 'distinct_games', count(DISTINCT game_id) FROM clean_games
UNION ALL SELECT 'cooperative_games', count(*) FROM clean_games WHERE is_cooperative
UNION ALL SELECT 'two_player_games', games FROM player_slice_stats WHERE players = 2
UNION ALL SELECT 'two_player_share', share FROM player_slice_stats WHERE players = 2
UNION ALL SELECT 'two_player_minutes', mean_playing_time FROM player_slice_stats WHERE players = 2
