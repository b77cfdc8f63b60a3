"""DuckDB reference queries for the corpus counts."""

_TOKENS_EXPR = r"""regexp_extract_all(text, '[^ \t\n\r\f,;.:!?"'']+')"""
_WORDS_SUBQUERY = f"(SELECT lang, unnest({_TOKENS_EXPR}) AS word FROM documents)"

WORD_COUNT = f"SELECT word, count(*) AS n FROM {_WORDS_SUBQUERY} GROUP BY word"

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS position, word, n
FROM ({WORD_COUNT}) QUALIFY position <= 50
"""

WORD_COUNT_LOWER = r"""
WITH counts AS (
    SELECT lower(piece) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x85\pZ]+')) AS piece FROM documents)
    GROUP BY word
), ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS place FROM counts)
SELECT word, n, if(place <= 20, place, NULL)::INT AS top_rank FROM ranked
"""

CHAR_FREQUENCIES = """
SELECT lang, symbol, count(*) AS n
FROM (SELECT lang, unnest(regexp_extract_all(text, '(?s).')) AS symbol FROM documents)
GROUP BY ALL
"""

TOKEN_LENGTH_PROFILE = f"""
SELECT lang, length(word)::INT AS word_length, count(*) AS n FROM {_WORDS_SUBQUERY} GROUP BY ALL
"""

MATCHING_END_TOKENS = f"""
SELECT doc_id, len(words) AS n_words,
       len([w FOR w IN words IF length(w) >= 2 AND left(w, 1) = right(w, 1)]) AS n_matching
FROM (SELECT doc_id, coalesce({_TOKENS_EXPR}, []) AS words FROM documents)
"""
