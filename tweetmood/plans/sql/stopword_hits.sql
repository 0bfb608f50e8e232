-- Training tokens (before removal) matched by each distinct stop word.
WITH toks AS (
  SELECT unnest(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    replace(lower(replace(text, chr(304), 'i' || chr(775))), chr(10), ''),
    'rt[ \t\n\x0B\f\r]+', '', 'g'),
    '[ \t\n\x0B\f\r]+@[A-Za-z0-9_]+', '', 'g'),
    '@[A-Za-z0-9_]+', '', 'g'),
    '[ \t\n\x0B\f\r]+#[A-Za-z0-9_]+', '', 'g'),
    '#[A-Za-z0-9_]+', '', 'g'),
    '(?:https?|http?)://[A-Za-z0-9_/%.-]+', '', 'g'),
    '(?:https?|http?)://[A-Za-z0-9_/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g'), '[^A-Za-z0-9_]+'), lambda t: regexp_full_match(t, '[a-zA-Z]+'))) AS word
  FROM train_tweets WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
), hits AS (SELECT word, count(*) AS hits FROM toks GROUP BY word)
SELECT w.word, coalesce(h.hits, 0)::BIGINT AS hits
FROM (SELECT DISTINCT word FROM stopwords) w LEFT JOIN hits h ON h.word = w.word
