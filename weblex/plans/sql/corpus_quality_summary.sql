-- Per-work profile of raw lines.
SELECT work, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[\x00-\x20]+'))::BIGINT AS blank_lines,
       count(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS cr_lines,
       coalesce(sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+'))), 0)::BIGINT AS tokens,
       coalesce(max(length(line)), 0)::BIGINT AS max_chars
FROM corpus_lines GROUP BY work
