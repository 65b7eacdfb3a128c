SELECT filename, epoch_us(modified_at) / 1e6 AS mtime, sha256(content) AS sha256 FROM rulebook_files
