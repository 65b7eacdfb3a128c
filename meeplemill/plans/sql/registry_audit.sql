-- uses: resolved_registry, unique_games
SELECT 'missing_file' AS finding, slug AS subject
FROM resolved_registry ANTI JOIN rulebook_files USING (filename)
UNION SELECT 'bad_slug', slug FROM resolved_registry
    WHERE regexp_matches(slug, '[\t-\r\x{85}\p{Z}]') OR slug <> lower(slug)
UNION SELECT 'unknown_game', slug FROM resolved_registry ANTI JOIN unique_games USING (game_id)
    WHERE game_id IS NOT NULL
UNION SELECT 'repeated_slug', slug FROM rulebook_registry WHERE slug <> '' GROUP BY slug HAVING count(*) > 1
UNION SELECT 'unregistered_file', filename FROM rulebook_files ANTI JOIN resolved_registry USING (filename)
UNION SELECT 'no_slug', entry_no::VARCHAR FROM rulebook_registry WHERE coalesce(slug, '') = ''
