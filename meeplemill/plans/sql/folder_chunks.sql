-- uses: folder_pages, resolved_registry
SELECT state, slug || ':' || page || ':' || (start // 450) AS chunk_id, slug AS game_slug,
    filename AS source_file, page, (start // 450)::INTEGER AS chunk_index,
    array_to_string(words[start + 1:start + 500], ' ') AS text,
    len(words[start + 1:start + 500])::INTEGER AS token_count,
    sha256(list_aggregate(words[start + 1:start + 500], 'string_agg', ' '))[:16] AS content_hash
FROM (
    SELECT * EXCLUDE (text), unnest(generate_series(0, greatest(len(words) - 51, 0), 450)) AS start
    FROM folder_pages
) JOIN resolved_registry USING (filename)
