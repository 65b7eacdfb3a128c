-- uses: folder_pages, resolved_registry
WITH later AS (
    SELECT version, slug, coalesce(nullif(filename, ''), slug || '.pdf') AS filename
    FROM registry_versions WHERE slug <> ''
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY version, slug)
), earlier AS (
    SELECT version AS previous, slug, filename AS old_filename FROM later
    UNION ALL SELECT NULL, slug, filename FROM resolved_registry
), steps AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous
    FROM (SELECT DISTINCT version FROM registry_versions)
), chunks AS (
    SELECT filename, page, start // 450 AS chunk_index,
        array_to_string(words[start + 1:start + 500], ' ') AS text
    FROM (
        SELECT filename, page, words, unnest(generate_series(0, greatest(len(words) - 51, 0), 450)) AS start
        FROM folder_pages WHERE state = 'earlier'
    )
)
SELECT version, later.slug || ':' || page || ':' || chunk_index AS chunk_id, later.slug AS game_slug,
    filename AS source_file, page, sha256(text)[:16] AS content_hash, sha256(content) AS file_sha256,
    list_unique(list_transform(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'),
        lambda term: ('0x' || md5(term)[:15])::BIGINT % 384))::INTEGER AS nonzero_slots,
    CASE WHEN old_filename IS NULL THEN 'added' WHEN old_filename = filename THEN 'kept'
        ELSE 'repointed' END AS action
FROM later JOIN steps USING (version) JOIN chunks USING (filename) JOIN rulebook_files USING (filename)
LEFT JOIN earlier ON earlier.slug = later.slug AND earlier.previous IS NOT DISTINCT FROM steps.previous
