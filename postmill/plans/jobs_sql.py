"""DuckDB statements of the selection, capture, load, page, line and report jobs."""

from postmill.plans.wordcount_sql import VOCAB_CTE, current_sql, id_num, terms_cte, utc_date, week_start

_WEEK_WHERE = "lower(subreddit) = 'tickertalk' AND created_utc >= 1646524800 AND created_utc < 1647129600"
_SUB_COLS = (
    "id, subreddit, author, title, selftext, created_utc, retrieved_utc, num_comments, score, "
    "total_awards_received, link_flair_text"
)
_FLAT = "id, title, author, created_utc, num_comments, total_awards_received"

WINDOW_EXTRACT_SQL = f"SELECT {_SUB_COLS} FROM submissions WHERE {_WEEK_WHERE}"
JSONL_EXPORT_SQL = WINDOW_EXTRACT_SQL
CSV_EXPORT_SQL = f"SELECT {_FLAT} FROM submissions WHERE {_WEEK_WHERE}"
CSV_TO_PARQUET_SQL = CSV_EXPORT_SQL

EXCLUDE_BOTS_SQL = f"""SELECT {_SUB_COLS} FROM submissions
WHERE author IS NOT NULL AND NOT contains(author, 'AutoModerator')"""

PROJECT_WAREHOUSE_SQL = f"""SELECT id, title, author, num_comments, total_awards_received,
       {utc_date('created_utc')} AS submission_date FROM submissions"""

LATEST_CAPTURES_SQL = f"""SELECT c.*, n.captures FROM {current_sql('submissions')} c
JOIN (SELECT id, count(*) AS captures FROM submissions GROUP BY id) n USING (id)"""

ASSIGN_WEEKS_SQL = f"""SELECT id, created_utc, {week_start('created_utc')} AS window_start,
       {week_start('created_utc')} + 7 AS window_end FROM submissions"""

DECODE_IDS_SQL = f"""
SELECT 'submission' AS source, id, {id_num('id')} AS id_num,
       coalesce(regexp_full_match(id, '[0-9A-Za-z]{{1,12}}'), false) AS valid
FROM (SELECT DISTINCT id FROM submissions)
UNION ALL
SELECT 'comment' AS source, id, {id_num('id')} AS id_num,
       coalesce(regexp_full_match(id, '[0-9A-Za-z]{{1,12}}'), false) AS valid
FROM (SELECT DISTINCT id FROM comments)"""

_CANDIDATES = f"""cand AS (
  SELECT id, {id_num('id')} AS id_num, created_utc, author, title
  FROM {current_sql('submissions', _WEEK_WHERE)}
)"""

KEYSET_PAGE_SQL = f"""WITH {_CANDIDATES}
SELECT CAST(row_number() OVER (ORDER BY created_utc, id_num) AS INTEGER) AS rank, id, id_num, created_utc, author, title
FROM cand WHERE created_utc > 1646697600 OR (created_utc = 1646697600 AND id_num > 0)
ORDER BY created_utc, id_num LIMIT 1000"""

PAGED_EXTRACTION_SQL = f"""WITH {_CANDIDATES},
ranked AS (SELECT *, row_number() OVER (ORDER BY created_utc, id_num) AS r FROM cand)
SELECT CAST((r - 1) // 1000 + 1 AS INTEGER) AS page, CAST(r - 1000 * ((r - 1) // 1000) AS INTEGER) AS pos,
       id, id_num, created_utc, author, title FROM ranked"""

SORT_BY_ID_SQL = f"""WITH {_CANDIDATES}
SELECT CAST(row_number() OVER (ORDER BY id_num) AS INTEGER) AS rank, id, id_num, created_utc FROM cand"""

_LAKE_ROWS = f"""lake AS (
  SELECT lower(subreddit) AS subreddit, 'submission' AS mode, {week_start('created_utc')} AS window_start,
         {_FLAT}
  FROM {current_sql('submissions')}
)"""

LAKE_PUBLISH_SQL = f"""WITH {_LAKE_ROWS}
SELECT subreddit, mode, window_start, {_FLAT} FROM lake"""

EXTERNAL_TABLE_VIEW_SQL = f"""WITH {_LAKE_ROWS}
SELECT {_FLAT} FROM lake WHERE subreddit = 'tickertalk' AND window_start = DATE '2022-03-06'"""

INGEST_SUBMISSIONS_WINDOW_SQL = f"""
SELECT 'tickertalk' AS subreddit, 'submission' AS mode, DATE '2022-03-06' AS window_start, {_FLAT}
FROM {current_sql('submissions', _WEEK_WHERE)}"""

INGEST_COMMENTS_WINDOW_SQL = f"""
SELECT 'tickertalk' AS subreddit, 'comment' AS mode, DATE '2022-03-06' AS window_start,
       id, author, created_utc, body, total_awards_received
FROM {current_sql('comments', _WEEK_WHERE)}"""

_POSTS = "id, title, author, num_comments, total_awards_received, submission_date"

DELETE_DATE_RANGE_SQL = f"""SELECT {_POSTS} FROM posts_loaded
WHERE submission_date < DATE '2022-03-20' OR submission_date > DATE '2022-03-26'"""

LOAD_POSTS_WINDOW_SQL = f"""
SELECT {_POSTS} FROM posts_loaded
WHERE submission_date < DATE '2022-04-03' OR submission_date > DATE '2022-04-09'
UNION ALL
SELECT id, title, author, num_comments, total_awards_received, {utc_date('created_utc')} AS submission_date
FROM {current_sql('submissions', "lower(subreddit) = 'tickertalk' AND created_utc >= 1648944000 AND created_utc < 1649548800")}"""

LOAD_COMMENTS_WINDOW_SQL = f"""
SELECT id, author, body, total_awards_received, {utc_date('created_utc')} AS comment_date
FROM {current_sql('comments', _WEEK_WHERE)}"""

BACKFILL_POSTS_SQL = f"""
WITH tagged AS (
  SELECT s.*, f.subreddit AS feed_subreddit
  FROM submissions s JOIN feeds f
    ON f.mode = 'submission' AND lower(s.subreddit) = lower(f.subreddit)
   AND s.created_utc >= epoch(f.start_date) AND s.created_utc < epoch(f.end_date)
),
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_subreddit, id ORDER BY retrieved_utc DESC) AS _rn FROM tagged
  ) WHERE _rn = 1
)
SELECT feed_subreddit AS subreddit, id, title, author, num_comments, total_awards_received,
       {utc_date('created_utc')} AS submission_date
FROM cur"""

STREAM_INGEST_SUBMISSIONS_SQL = f"""
SELECT id, subreddit, author, title, created_utc, num_comments, total_awards_received,
       {week_start('created_utc')} AS window_start
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) AS _rn FROM submissions) WHERE _rn = 1"""

STREAM_INGEST_COMMENTS_SQL = f"""
SELECT id, link_id, subreddit, author, body, created_utc, total_awards_received,
       {week_start('created_utc')} AS window_start
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) AS _rn FROM comments) WHERE _rn = 1"""

# Feed windows: from start_date every 7 days while before end_date.
_FEED_WINDOWS = """fw AS (
  SELECT feed_id, subreddit, mode, CAST(w AS DATE) AS window_start, CAST(w AS DATE) + 7 AS window_end
  FROM feeds, unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 7 DAY)) AS t(w)
)"""

WINDOW_LABELS_SQL = f"""WITH {_FEED_WINDOWS}
SELECT feed_id, window_start, window_start + 6 AS window_last_day,
       CAST(epoch(window_start) AS BIGINT) AS start_utc, CAST(epoch(window_end) AS BIGINT) AS end_utc,
       lower(subreddit) || '/' || mode || '/' || strftime(window_start, '%Y-%m-%d') AS lake_key
FROM fw"""

FEED_WINDOWS_SQL = f"""WITH {_FEED_WINDOWS},
recs AS (
  SELECT 'submission' AS mode, id, lower(subreddit) AS k, created_utc FROM submissions
  UNION ALL
  SELECT 'comment' AS mode, id, lower(subreddit) AS k, created_utc FROM comments
)
SELECT fw.feed_id, fw.subreddit, fw.mode, fw.window_start, fw.window_end,
       CAST((SELECT count(DISTINCT id) FROM recs r
             WHERE r.mode = fw.mode AND r.k = lower(fw.subreddit)
               AND r.created_utc >= epoch(fw.window_start) AND r.created_utc < epoch(fw.window_end)) AS BIGINT) AS records
FROM fw"""

INGEST_CURSOR_SQL = f"""
WITH recs AS (
  SELECT 'submission' AS mode, lower(subreddit) AS subreddit, id, created_utc FROM submissions
  UNION ALL
  SELECT 'comment' AS mode, lower(subreddit) AS subreddit, id, created_utc FROM comments
)
SELECT subreddit, mode, max({id_num('id')}) AS max_id_num, max(created_utc) AS last_utc,
       max(created_utc) - 1 AS next_after, CAST(count(DISTINCT id) AS BIGINT) AS records
FROM recs GROUP BY subreddit, mode"""

DAILY_POST_ACTIVITY_SQL = f"""
SELECT lower(subreddit) AS subreddit, {utc_date('created_utc')} AS day,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS BIGINT) AS authors,
       CAST(count(*) FILTER (WHERE contains(author, 'AutoModerator')) AS BIGINT) AS bot_posts,
       CAST(sum(coalesce(num_comments, 0)) AS BIGINT) AS comments_reported,
       CAST(sum(coalesce(total_awards_received, 0)) AS BIGINT) AS awards
FROM {current_sql('submissions')} GROUP BY 1, 2"""

DAILY_COMMENT_ACTIVITY_SQL = f"""
SELECT lower(subreddit) AS subreddit, {utc_date('created_utc')} AS day,
       CAST(count(*) AS BIGINT) AS comments,
       CAST(count(DISTINCT link_id) AS BIGINT) AS threads,
       CAST(count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS BIGINT) AS authors,
       CAST(count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE starts_with(parent_id, 't3_')) AS BIGINT) AS top_level
FROM {current_sql('comments')} GROUP BY 1, 2"""

COMMENTS_PER_THREAD_SQL = f"""
WITH t AS (
  SELECT link_id, CAST(count(*) AS BIGINT) AS comments, min(created_utc) AS first_utc, max(created_utc) AS last_utc,
         CAST(count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS BIGINT) AS authors
  FROM {current_sql('comments')} GROUP BY link_id
),
p AS (SELECT 't3_' || id AS link_id, num_comments FROM {current_sql('submissions')})
SELECT t.link_id, comments, first_utc, last_utc, authors, p.num_comments AS reported
FROM t LEFT JOIN p USING (link_id)"""

POSTS_TABLE_RECONCILE_SQL = f"""
WITH days AS (SELECT DISTINCT submission_date AS d FROM posts_loaded),
src AS (
  SELECT id, num_comments FROM {current_sql('submissions', "lower(subreddit) = 'tickertalk'")}
  WHERE {utc_date('created_utc')} IN (SELECT d FROM days)
),
tab AS (SELECT id, count(*) AS in_table, max(num_comments) AS table_num_comments FROM posts_loaded GROUP BY id),
ids AS (SELECT id FROM tab UNION SELECT id FROM src)
SELECT ids.id, CAST(coalesce(tab.in_table, 0) AS BIGINT) AS in_table, tab.table_num_comments,
       src.num_comments AS source_num_comments,
       CASE WHEN src.id IS NULL THEN 'extra'
            WHEN coalesce(tab.in_table, 0) = 0 THEN 'missing'
            WHEN tab.in_table > 1 THEN 'duplicate'
            WHEN tab.table_num_comments IS DISTINCT FROM src.num_comments THEN 'stale'
            ELSE 'ok' END AS status
FROM ids LEFT JOIN tab USING (id) LEFT JOIN src USING (id)"""

WORDCOUNT_DUPLICATES_SQL = """
SELECT word, submission_date, CAST(count(*) AS BIGINT) AS copies, min(wordcount) AS min_count, max(wordcount) AS max_count
FROM wordcount_loaded GROUP BY word, submission_date HAVING count(*) > 1"""

WINDOWS_TO_RERUN_SQL = f"""
WITH r AS (
  SELECT lower(subreddit) AS subreddit, {week_start('created_utc')} AS window_start, id, retrieved_utc
  FROM submissions
)
SELECT subreddit, window_start, CAST(count(*) AS BIGINT) AS late_rows, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       max(retrieved_utc) AS max_retrieved_utc
FROM r WHERE retrieved_utc >= epoch(window_start + 7) + 86400
GROUP BY subreddit, window_start"""

# Response pages: usable bodies and their records.
_PAGE_RECORDS = """usable AS (
  SELECT * FROM response_pages
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' ELSE false END
),
elems AS (
  SELECT page_id, run_id, subreddit, mode, after_utc, before_utc, page, i + 1 AS pos,
         json_extract(body, '$.data[' || i || ']') AS r
  FROM usable, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS t(i)
),
recs AS (
  SELECT page_id, run_id, subreddit, mode, after_utc, before_utc, page, CAST(pos AS INTEGER) AS pos,
         json_extract_string(r, '$.id') AS id,
         CASE WHEN json_type(r, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.created_utc') AS BIGINT) END AS created_utc,
         json_extract_string(r, '$.author') AS author,
         CASE WHEN mode = 'submission' THEN json_extract_string(r, '$.title') ELSE json_extract_string(r, '$.body') END AS text,
         CASE WHEN mode = 'submission' AND json_type(r, '$.num_comments') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.num_comments') AS BIGINT) END AS num_comments,
         CASE WHEN json_type(r, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.total_awards_received') AS BIGINT) END AS total_awards_received
  FROM elems
)"""

UNWRAP_PAGES_SQL = f"""WITH {_PAGE_RECORDS}
SELECT page_id, run_id, page, pos, id, created_utc, author, text FROM recs"""

EXTRACT_FROM_PAGES_SQL = f"""WITH {_PAGE_RECORDS},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) AS _k FROM recs) WHERE _k = 1
)
SELECT run_id, subreddit, mode, page, pos, id, {id_num('id')} AS id_num, created_utc, author, text,
       num_comments, total_awards_received
FROM firsts WHERE created_utc >= after_utc AND created_utc < before_utc"""

_HIGH_WATER = f"""hw_in AS (SELECT run_id, page, pos, id, {id_num('id')} AS id_num, created_utc FROM recs),
visits AS (
  SELECT *, max(id_num) OVER (PARTITION BY run_id ORDER BY page, id_num, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM hw_in WHERE id_num IS NOT NULL
),
kept_hw AS (SELECT run_id, page, id, id_num, created_utc FROM visits WHERE id_num > 0 AND (seen IS NULL OR id_num > seen))"""

HIGH_WATER_FILTER_SQL = f"""WITH {_PAGE_RECORDS},
{_HIGH_WATER}
SELECT * FROM kept_hw"""

EXTRACTION_RUN_REPORT_SQL = f"""WITH {_PAGE_RECORDS},
{_HIGH_WATER},
req AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS failed,
         CAST(count(*) FILTER (WHERE status = 200 AND page_id NOT IN (SELECT page_id FROM usable)) AS BIGINT) AS broken
  FROM response_pages GROUP BY run_id
),
rc AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
  FROM recs GROUP BY run_id
),
outside AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS outside_window FROM (
    SELECT run_id, id, max(CASE WHEN created_utc IS NULL OR created_utc < after_utc OR created_utc >= before_utc THEN 1 ELSE 0 END) AS o
    FROM recs WHERE id IS NOT NULL GROUP BY run_id, id
  ) WHERE o = 1 GROUP BY run_id
),
hw AS (SELECT run_id, CAST(count(*) AS BIGINT) AS kept_high_water FROM kept_hw GROUP BY run_id)
SELECT req.run_id, requests, failed, broken, coalesce(records, 0) AS records, coalesce(distinct_ids, 0) AS distinct_ids,
       coalesce(records, 0) - coalesce(distinct_ids, 0) AS repeated,
       coalesce(kept_high_water, 0) AS kept_high_water,
       coalesce(distinct_ids, 0) - coalesce(kept_high_water, 0) AS lost_high_water,
       coalesce(outside_window, 0) AS outside_window
FROM req LEFT JOIN rc USING (run_id) LEFT JOIN hw USING (run_id) LEFT JOIN outside USING (run_id)"""

# Landed JSON Lines: status per line.
_LINES = """l AS (
  SELECT line_id, file, line, split_part(file, '/', 2) AS community, split_part(file, '/', 3) AS mode,
         try_strptime(split_part(file, '/', 4), '%Y-%m-%d')::DATE AS window_start,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
  FROM record_lines
),
req AS (
  SELECT * FROM (VALUES
    ('submission', 'id', 's'), ('submission', 'title', 's'), ('submission', 'author', 's'),
    ('submission', 'created_utc', 'i'), ('submission', 'num_comments', 'i'), ('submission', 'total_awards_received', 'i'),
    ('comment', 'id', 's'), ('comment', 'author', 's'), ('comment', 'created_utc', 'i'), ('comment', 'body', 's'),
    ('comment', 'total_awards_received', 'i')) AS t(mode, k, kind)
),
vals AS (
  SELECT l.line_id, req.kind,
         CASE WHEN l.obj THEN json_type(l.line, '$.' || req.k) END AS t,
         CASE WHEN l.obj THEN json_extract_string(l.line, '$.' || req.k) END AS v
  FROM l JOIN req ON req.mode = l.mode WHERE l.obj
),
checks AS (
  SELECT line_id,
         bool_and(CASE WHEN t IS NULL THEN true
                       WHEN kind = 's' THEN t IN ('VARCHAR', 'NULL')
                       WHEN t = 'NULL' THEN true
                       WHEN t = 'VARCHAR' THEN regexp_full_match(v, '[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                       ELSE t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(v AS DOUBLE) = floor(try_cast(v AS DOUBLE)) AND try_cast(v AS BIGINT) IS NOT NULL
                  END) AS types_ok,
         bool_and(t IS NOT NULL) AS keys_ok
  FROM vals GROUP BY line_id
),
st AS (
  SELECT l.*, CASE WHEN NOT coalesce(l.obj, false) OR checks.line_id IS NULL OR NOT checks.types_ok THEN 'malformed'
                   WHEN NOT checks.keys_ok THEN 'missing_key' ELSE 'ok' END AS status
  FROM l LEFT JOIN checks USING (line_id)
),
okl AS (SELECT * REPLACE (CASE WHEN status = 'ok' THEN line END AS line) FROM st),
parsed AS (
  SELECT line_id, file, community, mode, window_start, status,
         CASE WHEN status = 'ok' THEN json_extract_string(line, '$.id') END AS id,
         CASE WHEN status = 'ok' THEN json_extract_string(line, '$.author') END AS author,
         CASE WHEN status = 'ok' THEN CAST(json_extract_string(line, '$.created_utc') AS BIGINT) END AS created_utc,
         CASE WHEN status = 'ok' AND mode = 'submission' THEN json_extract_string(line, '$.title') END AS title,
         CASE WHEN status = 'ok' AND mode = 'comment' THEN json_extract_string(line, '$.body') END AS body,
         CASE WHEN status = 'ok' AND mode = 'submission' THEN CAST(json_extract_string(line, '$.num_comments') AS BIGINT) END AS num_comments,
         CASE WHEN status = 'ok' THEN CAST(json_extract_string(line, '$.total_awards_received') AS BIGINT) END AS total_awards_received,
         CASE WHEN status = 'ok' THEN json_extract_string(line, '$.subreddit') END AS subreddit
  FROM okl
)"""

JSONL_PARSE_SQL = f"""WITH {_LINES}
SELECT line_id, mode, status, id, author, created_utc, title, body, num_comments, total_awards_received FROM parsed"""

LAND_JSON_LINES_SQL = f"""WITH {_LINES}
SELECT mode, window_start, subreddit, id, author, created_utc, title, body, num_comments, total_awards_received
FROM (SELECT *, row_number() OVER (PARTITION BY mode, id ORDER BY line_id) AS _k FROM parsed WHERE status = 'ok')
WHERE _k = 1"""

TICKER_MENTIONS_BY_DAY_SQL = f"""
WITH people AS (
  SELECT id, lower(subreddit) AS subreddit, {utc_date('created_utc')} AS day, coalesce(title, '') AS title
  FROM {current_sql('submissions')}
  WHERE author IS NOT NULL AND NOT contains(author, 'AutoModerator')
),
tags AS (
  SELECT id, subreddit, day, upper(unnest(regexp_extract_all(replace(title, '$', ' $'), '\\$([A-Za-z]{{1,5}})(?:[^A-Za-z]|$)', 1))) AS ticker
  FROM people
)
SELECT subreddit, day, ticker, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT id) AS BIGINT) AS posts
FROM tags GROUP BY subreddit, day, ticker"""

# Landed weeks: valid records inside their path's week, once per id.
CATCH_UP_FROM_LANDING_SQL = f"""WITH {_LINES},
weekly AS (
  SELECT line_id, lower(community) AS subreddit, mode, window_start, id, author, created_utc,
         CASE WHEN mode = 'submission' THEN title ELSE body END AS text
  FROM parsed
  WHERE status = 'ok' AND id IS NOT NULL AND created_utc >= epoch(window_start) AND created_utc < epoch(window_start + 7)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subreddit, mode, window_start, id ORDER BY line_id) AS _k FROM weekly)
  WHERE _k = 1
),
kept AS (
  SELECT * EXCLUDE (_t) FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, mode, window_start, text ORDER BY created_utc, {id_num('id')}) AS _t
    FROM firsts WHERE author IS NOT NULL AND NOT contains(author, 'AutoModerator')
  ) WHERE _t = 1
),
{terms_cte('kept', ['subreddit', 'mode', 'window_start', 'id'], 'text')},
texts AS (
  SELECT subreddit, mode, window_start, id, {utc_date('kept.created_utc')} AS day, terms
  FROM kept JOIN terms_of USING (subreddit, mode, window_start, id)
),
{VOCAB_CTE.format(g='subreddit, mode, window_start')}
SELECT subreddit, mode, window_start, word, CAST(count(*) AS BIGINT) AS wordcount, day
FROM occ SEMI JOIN vocab USING (subreddit, mode, window_start, word)
GROUP BY subreddit, mode, window_start, word, day"""

REPLAY_EXTRACTION_RUNS_SQL = f"""WITH {_PAGE_RECORDS},
runs AS (
  SELECT run_id, lower(any_value(subreddit)) AS subreddit, any_value(mode) AS mode, any_value(after_utc) AS after_utc, max(fetched_at) AS finished
  FROM response_pages GROUP BY run_id
  HAVING count(*) FILTER (WHERE status = 200) > 0
     AND count(*) FILTER (WHERE status = 200 AND page_id NOT IN (SELECT page_id FROM usable)) = 0
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subreddit, mode, after_utc ORDER BY finished DESC, run_id DESC) AS _r FROM runs)
  WHERE _r = 1
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) AS _k FROM recs) WHERE _k = 1
)
SELECT last.subreddit, last.mode, last.after_utc, id, run_id, created_utc, author, text, num_comments, total_awards_received
FROM firsts JOIN last USING (run_id)
WHERE created_utc >= firsts.after_utc AND created_utc < before_utc"""

COMMENT_REPLY_TREES_SQL = f"""WITH RECURSIVE
cur AS {current_sql('comments')},
edge AS (SELECT c.id, p.id AS parent FROM cur c JOIN cur p ON c.parent_id = 't1_' || p.id),
above(id, anc) AS (
  SELECT id, parent FROM edge
  UNION
  SELECT a.id, e.parent FROM above a JOIN edge e ON e.id = a.anc
),
line AS (SELECT id, anc FROM above UNION SELECT id, id FROM cur),
top AS (
  SELECT line.id, max(CASE WHEN starts_with(c.parent_id, 't3_') THEN c.id END) AS top_id, count(*) AS depth
  FROM line JOIN cur c ON c.id = line.anc GROUP BY line.id
),
direct AS (SELECT parent AS id, count(*) AS n FROM edge WHERE id <> parent GROUP BY parent),
below AS (SELECT anc AS id, count(*) AS n FROM above WHERE id <> anc GROUP BY anc)
SELECT cur.id, cur.link_id, CASE WHEN top_id IS NOT NULL THEN depth END AS depth, top_id,
       CAST(coalesce(direct.n, 0) AS BIGINT) AS replies, CAST(coalesce(below.n, 0) AS BIGINT) AS descendants
FROM cur JOIN top USING (id) LEFT JOIN direct USING (id) LEFT JOIN below USING (id)"""

ERASE_DELETED_POSTS_SQL = f"""SELECT {_POSTS} FROM posts_loaded
WHERE id NOT IN (SELECT id FROM {current_sql('submissions')} WHERE author = '[deleted]')"""

AUTHOR_RETENTION_WEEKLY_SQL = f"""
WITH active AS (
  SELECT DISTINCT lower(subreddit) AS subreddit, author, {week_start('created_utc')} AS week
  FROM (SELECT subreddit, author, created_utc FROM submissions UNION ALL SELECT subreddit, author, created_utc FROM comments)
  WHERE author IS NOT NULL AND author <> '[deleted]' AND NOT contains(author, 'AutoModerator')
),
first AS (SELECT subreddit, author, min(week) AS first_week FROM active GROUP BY subreddit, author),
counts AS (
  SELECT subreddit, first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS authors
  FROM active JOIN first USING (subreddit, author) GROUP BY ALL
)
SELECT c.*, c.authors / (SELECT count(*) FROM first f WHERE f.subreddit = c.subreddit AND f.first_week = c.first_week) AS share
FROM counts c"""

LANDING_QUALITY_REPORT_SQL = f"""WITH {_LINES},
w AS (
  SELECT *, lower(community) AS sub, epoch(window_start) AS a,
         coalesce(created_utc >= epoch(window_start) AND created_utc < epoch(window_start) + 604800, false) AS inside,
         row_number() OVER (PARTITION BY lower(community), mode, window_start, status, id ORDER BY line_id) AS nth
  FROM parsed
),
times AS (
  SELECT sub, mode, window_start, created_utc AS t FROM w WHERE status = 'ok' AND inside
  UNION ALL SELECT DISTINCT sub, mode, window_start, a FROM w
  UNION ALL SELECT DISTINCT sub, mode, window_start, a + 604800 FROM w
),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY sub, mode, window_start ORDER BY t) AS gap FROM times)
SELECT sub AS subreddit, mode, window_start, count(*) AS lines,
       count(*) FILTER (WHERE status = 'malformed') AS malformed, count(*) FILTER (WHERE status = 'missing_key') AS missing_key,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'ok' AND id IS NOT NULL AND nth > 1) AS repeated,
       count(*) FILTER (WHERE status = 'ok' AND NOT inside) AS outside,
       (SELECT CAST(max(gap) AS BIGINT) FROM gaps g WHERE g.sub = w.sub AND g.mode = w.mode AND g.window_start = w.window_start) AS longest_gap
FROM w GROUP BY sub, mode, window_start"""

STATEMENTS = {
    "erase_deleted_posts": ERASE_DELETED_POSTS_SQL,
    "author_retention_weekly": AUTHOR_RETENTION_WEEKLY_SQL,
    "landing_quality_report": LANDING_QUALITY_REPORT_SQL,
    "catch_up_from_landing": CATCH_UP_FROM_LANDING_SQL,
    "replay_extraction_runs": REPLAY_EXTRACTION_RUNS_SQL,
    "comment_reply_trees": COMMENT_REPLY_TREES_SQL,
    "ticker_mentions_by_day": TICKER_MENTIONS_BY_DAY_SQL,
    "window_extract": WINDOW_EXTRACT_SQL,
    "jsonl_export": JSONL_EXPORT_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "csv_to_parquet": CSV_TO_PARQUET_SQL,
    "exclude_bots": EXCLUDE_BOTS_SQL,
    "project_warehouse": PROJECT_WAREHOUSE_SQL,
    "latest_captures": LATEST_CAPTURES_SQL,
    "assign_weeks": ASSIGN_WEEKS_SQL,
    "decode_ids": DECODE_IDS_SQL,
    "keyset_page": KEYSET_PAGE_SQL,
    "paged_extraction": PAGED_EXTRACTION_SQL,
    "sort_by_id": SORT_BY_ID_SQL,
    "lake_publish": LAKE_PUBLISH_SQL,
    "external_table_view": EXTERNAL_TABLE_VIEW_SQL,
    "ingest_submissions_window": INGEST_SUBMISSIONS_WINDOW_SQL,
    "ingest_comments_window": INGEST_COMMENTS_WINDOW_SQL,
    "delete_date_range": DELETE_DATE_RANGE_SQL,
    "load_posts_window": LOAD_POSTS_WINDOW_SQL,
    "load_comments_window": LOAD_COMMENTS_WINDOW_SQL,
    "backfill_posts": BACKFILL_POSTS_SQL,
    "stream_ingest_submissions": STREAM_INGEST_SUBMISSIONS_SQL,
    "stream_ingest_comments": STREAM_INGEST_COMMENTS_SQL,
    "window_labels": WINDOW_LABELS_SQL,
    "feed_windows": FEED_WINDOWS_SQL,
    "ingest_cursor": INGEST_CURSOR_SQL,
    "daily_post_activity": DAILY_POST_ACTIVITY_SQL,
    "daily_comment_activity": DAILY_COMMENT_ACTIVITY_SQL,
    "comments_per_thread": COMMENTS_PER_THREAD_SQL,
    "posts_table_reconcile": POSTS_TABLE_RECONCILE_SQL,
    "wordcount_duplicates": WORDCOUNT_DUPLICATES_SQL,
    "windows_to_rerun": WINDOWS_TO_RERUN_SQL,
    "unwrap_pages": UNWRAP_PAGES_SQL,
    "extract_from_pages": EXTRACT_FROM_PAGES_SQL,
    "high_water_filter": HIGH_WATER_FILTER_SQL,
    "extraction_run_report": EXTRACTION_RUN_REPORT_SQL,
    "jsonl_parse": JSONL_PARSE_SQL,
    "land_json_lines": LAND_JSON_LINES_SQL,
}
