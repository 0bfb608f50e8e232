-- Valid training rows with their cleaned text.
SELECT id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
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
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g') AS cleaned
FROM train_tweets
WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
