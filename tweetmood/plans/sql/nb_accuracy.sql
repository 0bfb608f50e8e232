-- Naive Bayes hold-out accuracy over all valid test rows.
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
),
labels AS (SELECT polarity AS label, count(*) AS n_c FROM rows_ GROUP BY polarity),
totals AS (SELECT sum(n_c) AS n, count(*) AS k FROM labels),
sums AS (
  SELECT r.polarity AS label, rb.bucket, sum(rb.tf) AS s FROM row_buckets rb JOIN rows_ r ON r.rid = rb.rid
  GROUP BY r.polarity, rb.bucket
),
label_tokens AS (
  SELECT l.label, coalesce(sum(s.s), 0) AS n_tokens FROM labels l LEFT JOIN sums s ON s.label = l.label GROUP BY l.label
),
priors AS (
  SELECT l.label, ln((l.n_c + 0.1) / (t.n + t.k * 0.1)) AS log_prior, lt.n_tokens + 1048576 * 0.1 AS denom
  FROM labels l, totals t, label_tokens lt WHERE lt.label = l.label
),
seen AS (SELECT DISTINCT bucket FROM sums),
params AS (
  SELECT p.label, b.bucket, p.log_prior, ln((coalesce(s.s, 0) + 0.1) / p.denom) AS log_theta
  FROM priors p CROSS JOIN seen b LEFT JOIN sums s ON s.label = p.label AND s.bucket = b.bucket
), test_rows AS (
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
  FROM test_tweets, sw WHERE polarity IN (0, 2, 4) AND text IS NOT NULL
), test_toks AS (SELECT rid, unnest(tokens) AS term FROM test_rows),
test_terms AS (SELECT DISTINCT term FROM test_toks),
tblocks AS (
  SELECT term, length(term) AS n,
    list_concat(
      list_transform(range(length(term) // 4), lambda i:
        (ascii(substr(term, 4 * i + 1, 1)) + ascii(substr(term, 4 * i + 2, 1)) * 256
         + ascii(substr(term, 4 * i + 3, 1)) * 65536 + ascii(substr(term, 4 * i + 4, 1)) * 16777216)::UBIGINT),
      list_transform(range(length(term) - length(term) % 4, length(term)), lambda i: ascii(substr(term, i + 1, 1))::UBIGINT)
    ) AS b
  FROM test_terms
), tmixed AS (
  SELECT term, n,
    list_transform(
      list_transform(
        list_transform(b, lambda x: (x * 3432918353::UBIGINT) % 4294967296::UBIGINT),
        lambda x: ((x << 15) | (x >> 17)) % 4294967296::UBIGINT),
      lambda x: (x * 461845907::UBIGINT) % 4294967296::UBIGINT) AS k
  FROM tblocks
), treduced AS (
  SELECT term, n,
    list_reduce(k, lambda acc, x:
      ((((xor(acc, x) << 13) | (xor(acc, x) >> 19)) % 4294967296::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT,
      42::UBIGINT) AS h
  FROM tmixed
), tf1 AS (SELECT term, xor(h, n::UBIGINT) AS h FROM treduced),
tf2 AS (SELECT term, (xor(h, h >> 16) * 2246822507::UBIGINT) % 4294967296::UBIGINT AS h FROM tf1),
tf3 AS (SELECT term, (xor(h, h >> 13) * 3266489909::UBIGINT) % 4294967296::UBIGINT AS h FROM tf2),
tf4 AS (SELECT term, xor(h, h >> 16) AS h FROM tf3),
tbuckets AS (SELECT term, (h % 1048576)::INTEGER AS bucket FROM tf4),
test_buckets AS (
  SELECT t.rid, b.bucket, count(*)::DOUBLE AS tf FROM test_toks t JOIN tbuckets b ON b.term = t.term GROUP BY t.rid, b.bucket
),
scores AS (
  SELECT r.rid, p.label,
         p.log_prior + coalesce(sum(tb.tf * coalesce(pm.log_theta, ln(0.1 / p.denom))), 0) AS score
  FROM test_rows r CROSS JOIN priors p
  LEFT JOIN test_buckets tb ON tb.rid = r.rid
  LEFT JOIN params pm ON pm.label = p.label AND pm.bucket = tb.bucket
  GROUP BY r.rid, p.label, p.log_prior
),
best AS (SELECT rid, arg_max(label, score ORDER BY label DESC) AS label FROM scores GROUP BY rid),
predictions AS (
  SELECT r.id, r.polarity, b.label::DOUBLE AS prediction FROM test_rows r JOIN best b ON b.rid = r.rid
)
SELECT count(*) FILTER (WHERE prediction = polarity) AS correct, count(*) AS total,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE prediction = polarity) / count(*), 2)::DOUBLE END AS accuracy
FROM predictions
