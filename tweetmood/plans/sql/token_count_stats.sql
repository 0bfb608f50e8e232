-- Token counts per tweet by table and polarity, empty lists included.
WITH sw AS (SELECT coalesce(list(DISTINCT word) FILTER (WHERE word IS NOT NULL), []::VARCHAR[]) AS words FROM stopwords), both_tables AS (
  SELECT 'train_tweets' AS table_name, polarity, text FROM train_tweets WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
  UNION ALL
  SELECT 'test_tweets' AS table_name, polarity, text FROM test_tweets WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
), sized AS (
  SELECT table_name, polarity, len(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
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
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g'), '[^A-Za-z0-9_]+'), lambda t: regexp_full_match(t, '[a-zA-Z]+')), lambda t: NOT list_contains(sw.words, t))) AS n FROM both_tables, sw
)
SELECT table_name, polarity, count(*) AS rows, count(*) FILTER (WHERE n = 0) AS empty_rows,
       sum(n)::BIGINT AS tokens, sum(n) / count(*) AS mean_tokens, max(n)::INTEGER AS max_tokens
FROM sized GROUP BY table_name, polarity
