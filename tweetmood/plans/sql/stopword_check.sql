-- Each stop-word line and whether it can equal a token.
SELECT word, coalesce(regexp_full_match(word, '[a-z]+'), false) AS can_match FROM stopwords
