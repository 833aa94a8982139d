"""What the queries return, stated by brute force in DuckDB SQL. Tests compare the two."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

TEXT_MEASURES_SQL = f"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text FROM documents),
parts AS (
  SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
         [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
  FROM texts),
places AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts),
windows AS (
  SELECT doc_id, start, string_agg(word, ' ') OVER eight AS run FROM places
  WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
  QUALIFY count(*) OVER eight = 8),
repeats AS (
  SELECT doc_id, count(DISTINCT start + step) AS covered
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256,
       min(doc_id) OVER (PARTITION BY content) AS first_id
FROM texts
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE parts AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
  FROM documents),
places AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM places
  WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER five = 5 OR start = 1),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2),
links AS (
  SELECT shared.doc_id, other
  FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
