-- Term counts per hash bucket for each valid training row (Murmur3 x86 32-bit, seed 42).
WITH sw AS (SELECT coalesce(list(DISTINCT word) FILTER (WHERE word IS NOT NULL), []::VARCHAR[]) AS words FROM stopwords), rows_ AS (
  SELECT row_number() OVER () AS rid, id, polarity, list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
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
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g'), '[^A-Za-z0-9_]+'), lambda t: regexp_full_match(t, '[a-zA-Z]+')), lambda t: NOT list_contains(sw.words, t)) AS tokens
  FROM train_tweets, sw WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
), toks AS (SELECT rid, unnest(tokens) AS term FROM rows_),
terms AS (SELECT DISTINCT term FROM toks),
blocks AS (
  SELECT term, length(term) AS n,
    list_concat(
      list_transform(range(length(term) // 4), lambda i:
        (ascii(substr(term, 4 * i + 1, 1)) + ascii(substr(term, 4 * i + 2, 1)) * 256
         + ascii(substr(term, 4 * i + 3, 1)) * 65536 + ascii(substr(term, 4 * i + 4, 1)) * 16777216)::UBIGINT),
      list_transform(range(length(term) - length(term) % 4, length(term)), lambda i: ascii(substr(term, i + 1, 1))::UBIGINT)
    ) AS b
  FROM terms
), mixed AS (
  SELECT term, n,
    list_transform(
      list_transform(
        list_transform(b, lambda x: (x * 3432918353::UBIGINT) % 4294967296::UBIGINT),
        lambda x: ((x << 15) | (x >> 17)) % 4294967296::UBIGINT),
      lambda x: (x * 461845907::UBIGINT) % 4294967296::UBIGINT) AS k
  FROM blocks
), reduced AS (
  SELECT term, n,
    list_reduce(k, lambda acc, x:
      ((((xor(acc, x) << 13) | (xor(acc, x) >> 19)) % 4294967296::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT,
      42::UBIGINT) AS h
  FROM mixed
), f1 AS (SELECT term, xor(h, n::UBIGINT) AS h FROM reduced),
f2 AS (SELECT term, (xor(h, h >> 16) * 2246822507::UBIGINT) % 4294967296::UBIGINT AS h FROM f1),
f3 AS (SELECT term, (xor(h, h >> 13) * 3266489909::UBIGINT) % 4294967296::UBIGINT AS h FROM f2),
f4 AS (SELECT term, xor(h, h >> 16) AS h FROM f3),
buckets AS (SELECT term, (h % 1048576)::INTEGER AS bucket FROM f4),
row_buckets AS (
  SELECT t.rid, b.bucket, count(*)::DOUBLE AS tf FROM toks t JOIN buckets b ON b.term = t.term GROUP BY t.rid, b.bucket
)
SELECT r.id, rb.bucket, rb.tf FROM row_buckets rb JOIN rows_ r ON r.rid = rb.rid
