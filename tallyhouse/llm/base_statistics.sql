WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS parts,
    list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
      AS lines
  FROM documents
),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER five AS passage
  FROM words
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER five = 5
),
twice AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM twice)
SELECT doc_id, len(parts) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words
FROM split
