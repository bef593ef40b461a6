-- One row per token occurrence with its 0-based position in the line.
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[A-Za-z0-9_]+') AS toks
      FROM corpus_lines WHERE line IS NOT NULL)
