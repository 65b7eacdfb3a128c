-- uses: folder_chunks
SELECT state, chunk_id, slot,
    count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY state, chunk_id)) AS weight
FROM (
    SELECT state, chunk_id, (('0x' || md5(term)[:15])::BIGINT % 384)::INTEGER AS slot
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM folder_chunks)
)
GROUP BY state, chunk_id, slot
