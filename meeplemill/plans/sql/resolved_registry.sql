SELECT slug, coalesce(nullif(filename, ''), slug || '.pdf') AS filename, display_name, game_id
FROM rulebook_registry
WHERE slug <> ''
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY slug)
