"""Plain SQL statements of what the news queries return (DuckDB dialect)."""

FEED_ARTICLES_CTE = r"""
docs AS (
    SELECT response_id, fetched_at,
           from_json(json_extract(body, '$.response.results'),
                     '[{"id": "VARCHAR", "sectionName": "VARCHAR", "webPublicationDate": "VARCHAR",
                        "fields": {"headline": "VARCHAR", "bodyText": "VARCHAR"}}]') AS results
    FROM feed_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
articles AS (
    SELECT response_id, fetched_at, CAST(pos AS INTEGER) AS pos,
           results[pos + 1].id AS article_id,
           results[pos + 1].sectionName AS section,
           results[pos + 1].fields.headline AS headline,
           results[pos + 1].fields.bodyText AS body,
           CASE WHEN regexp_full_match(results[pos + 1].webPublicationDate,
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(results[pos + 1].webPublicationDate, '%Y-%m-%dT%H:%M:%SZ') END
               AS published_at
    FROM (SELECT *, unnest(range(len(results))) AS pos FROM docs WHERE results IS NOT NULL)
),
codes AS (
    SELECT section, CAST(row_number() OVER (ORDER BY f_at, f_id, f_pos) - 1 AS INTEGER) AS code
    FROM (SELECT section, arg_min(fetched_at, (fetched_at, response_id, pos)) AS f_at,
                 arg_min(response_id, (fetched_at, response_id, pos)) AS f_id,
                 arg_min(pos, (fetched_at, response_id, pos)) AS f_pos
          FROM articles WHERE section IS NOT NULL GROUP BY section)
),
published AS (
    SELECT a.response_id, a.pos, CAST(c.code AS VARCHAR) || '||' || a.headline || a.body AS msg_value
    FROM articles a JOIN codes c ON c.section = a.section
    WHERE a.headline IS NOT NULL AND a.body IS NOT NULL
)
"""

DECODE_CTE = r"""
raw AS (
    SELECT topic, partition_id, msg_offset, TRY(decode(msg_value)) AS v, msg_value IS NULL AS is_null
    FROM messages
),
decoded AS (
    SELECT topic, partition_id, msg_offset,
           CASE WHEN topic = 'news-feed' THEN split_part(v, '||', 1)
                ELSE split_part(j, '||', 1) END AS category,
           CASE WHEN topic = 'news-feed' THEN substr(v, strpos(v, '||') + 2)
                ELSE split_part(j, '||', 2) || ' ' || substr(j, strpos(j, '||') + 2 + strpos(substr(j, strpos(j, '||') + 2), '||') + 1)
           END AS text
    FROM (SELECT *, CASE WHEN topic = 'news-feed-json' AND json_valid(v) AND json_type(v::JSON) = 'VARCHAR'
                         THEN v::JSON ->> '$' END AS j
          FROM raw WHERE v IS NOT NULL)
    WHERE (topic = 'news-feed' AND strpos(v, '||') > 0)
       OR (topic = 'news-feed-json' AND j IS NOT NULL AND strpos(substr(j, strpos(j, '||') + 2), '||') > 0
           AND strpos(j, '||') > 0)
)
"""

FEED_ARTICLES_SQL = f"""WITH {FEED_ARTICLES_CTE}
SELECT response_id, pos, article_id, section, headline, body, published_at FROM articles"""

SECTION_CODES_SQL = f"WITH {FEED_ARTICLES_CTE} SELECT section, code FROM codes"

PUBLISH_FEED_MESSAGES_SQL = f"WITH {FEED_ARTICLES_CTE} SELECT response_id, pos, msg_value FROM published"

NEWS_FEED_INGEST_SQL = f"""WITH {FEED_ARTICLES_CTE}
SELECT substr(msg_value, strpos(msg_value, '||') + 2) AS text, split_part(msg_value, '||', 1) AS category
FROM published"""

MERGE_FEED_ARTICLES_SQL = f"""WITH {FEED_ARTICLES_CTE}
SELECT article_id, section, headline, body, published_at, response_id
FROM (SELECT *, row_number() OVER (PARTITION BY article_id
                                   ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
      FROM articles WHERE article_id IS NOT NULL)
WHERE rn = 1"""

DECODE_MESSAGES_SQL = f"WITH {DECODE_CTE} SELECT topic, partition_id, msg_offset, category, text FROM decoded"

ARCHIVE_MESSAGES_SQL = f"WITH {DECODE_CTE} SELECT text, category FROM decoded"

MESSAGE_COUNT_SQL = "SELECT count(*) AS n_messages FROM messages"

REPLAY_TOPIC_SQL = f"""WITH {DECODE_CTE}
SELECT partition_id, msg_offset, category, text FROM decoded WHERE topic = 'news-feed' AND msg_offset >= 10"""

HOURLY_MESSAGE_COUNTS_SQL = f"""WITH {DECODE_CTE}
SELECT m.topic, date_trunc('hour', m.sent_at) AS hour_start, count(*) AS n_messages,
       count(*) - count(d.topic) AS n_undecodable
FROM messages m LEFT JOIN decoded d USING (topic, partition_id, msg_offset)
GROUP BY ALL"""

SECTION_TREND_SQL = f"""WITH {FEED_ARTICLES_CTE}
SELECT section, CAST(published_at AS DATE) AS day, count(*) AS n_articles
FROM articles WHERE section IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1, 2"""
