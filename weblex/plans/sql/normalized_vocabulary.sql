-- Whole entries, U+0000-U+0020 stripped at both ends, lower-cased, non-empty, distinct.
SELECT DISTINCT lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
FROM vocabulary
WHERE regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
