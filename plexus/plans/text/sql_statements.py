"""Plain SQL statements of what the article text queries return (DuckDB dialect)."""

CLEAN_CTE = r"""
cleaned AS (
    SELECT doc_id,
           lower(regexp_replace(regexp_replace(text, '[\r\n0-9"'']', '', 'g'),
                                '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
               AS clean_text,
           category
    FROM articles WHERE text IS NOT NULL
),
docs AS (
    SELECT doc_id, regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}') AS terms FROM cleaned
),
counts AS (
    SELECT doc_id, term, count(*) AS n
    FROM (SELECT doc_id, unnest(terms) AS term FROM docs) GROUP BY doc_id, term
),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
ndocs AS (SELECT count(*) AS n_docs FROM docs)
"""

CLEAN_ARTICLE_TEXT_SQL = f"WITH {CLEAN_CTE} SELECT doc_id, clean_text, category FROM cleaned"

ARTICLE_CLASS_COUNTS_SQL = "SELECT category, count(*) AS n_articles FROM articles GROUP BY category"

LABEL_DICTIONARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY first_doc) - 1 AS INTEGER) AS code
FROM (SELECT category, min(doc_id) AS first_doc FROM articles
      WHERE text IS NOT NULL AND category IS NOT NULL GROUP BY category)
ORDER BY code"""

TOKENIZE_ARTICLES_SQL = r"""
SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens
FROM articles WHERE text IS NOT NULL"""

ARTICLE_NGRAMS_SQL = r"""
SELECT doc_id,
       list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngrams
FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t
      FROM articles WHERE text IS NOT NULL)"""

TERM_COUNTS_SQL = f"WITH {CLEAN_CTE} SELECT doc_id, term, n FROM counts"

TERM_DOCUMENT_FREQUENCY_SQL = f"WITH {CLEAN_CTE} SELECT term, df, n_docs FROM dfs, ndocs"

TFIDF_WEIGHTS_SQL = f"""WITH {CLEAN_CTE},
raw AS (
    SELECT c.doc_id, c.term, c.n * (ln((1.0 + n_docs) / (1.0 + d.df)) + 1.0) AS w
    FROM counts c JOIN dfs d ON d.term = c.term, ndocs
)
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw"""

SECTION_KEYWORDS_SQL = r"""
WITH docs AS (
    SELECT category, list_distinct(regexp_extract_all(lower(regexp_replace(text, '[\r\n0-9"'']', '', 'g')),
                                                      '[\p{L}\p{N}_]{2,}')) AS words
    FROM articles WHERE text IS NOT NULL AND category IS NOT NULL
),
sizes AS (SELECT category, count(*) AS size, sum(count(*)) OVER () AS n FROM docs GROUP BY category),
held AS (SELECT category, word, count(*) AS a FROM (SELECT category, unnest(words) AS word FROM docs) GROUP BY ALL),
cells AS (
    SELECT category, word, n, a, df - a AS b, size - a AS c, n - size - (df - a) AS d
    FROM (SELECT *, sum(a) OVER (PARTITION BY word) AS df FROM held) JOIN sizes USING (category)
    WHERE df >= 5
),
scored AS (
    SELECT category, word, a, b, n::DOUBLE * (a * d - b * c)::DOUBLE * (a * d - b * c)::DOUBLE
           / ((a + b)::DOUBLE * (c + d)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE) AS score
    FROM cells WHERE a * d > b * c
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER) AS word_rank,
       word, CAST(a AS BIGINT) AS n_in, CAST(b AS BIGINT) AS n_out, score
FROM scored QUALIFY word_rank <= 10"""
