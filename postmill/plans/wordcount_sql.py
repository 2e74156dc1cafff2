"""DuckDB statements of the term jobs, over views named like the archive tables.

Tests run them next to the Spark jobs and compare rows. They restate the rules
plainly (window functions, joins on exploded tokens) rather than mirroring the
Spark plan, so a shared mistake is unlikely.
"""

# Base-36 value of an id; null unless 1 to 12 digits 0-9 / a-z (any case).
ID_NUM_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9A-Za-z]{{1,12}}') THEN "
    "list_reduce(list_transform(string_split(lower({c}), ''), "
    "lambda ch: CAST(instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1 AS BIGINT)), "
    "lambda acc, d: acc * 36 + d) END"
)

# UTC calendar date of Unix seconds.
UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"

# Sunday on or before a date.
WEEK_START_SQL = "({d} - CAST(dayofweek({d}) AS INTEGER))"


def id_num(c: str) -> str:
    return ID_NUM_SQL.format(c=c)


def utc_date(c: str) -> str:
    return UTC_DATE_SQL.format(c=c)


def week_start(c: str) -> str:
    return WEEK_START_SQL.format(d=utc_date(c))


# Normalized tokens of a text: white-space pieces, lower-cased (a capital
# sigma ending a word takes the final form, as in the full Unicode mapping),
# stripped of everything but letters and '+', empty ones dropped.
NORMALIZED_SQL = """list_filter(
      list_transform(
        list_filter(regexp_split_to_array(coalesce({text}, ''), '[ \\t\\n\\r\\f\\v]+'), lambda p: p <> ''),
        lambda p: regexp_replace(lower(regexp_replace(p, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g')), '[^\\p{{L}}+]', '', 'g')),
      lambda p: p <> '')"""

# Terms of the texts in relation {src} (key columns {keys}, text {text}):
# lemmas by join, stop words by anti-join, unigrams then adjacent pairs.
# Output relation {out}: {keys}, norm, lemmas, cleaned, terms.
TERMS_CTE = """
_pieces AS (
  SELECT {keys}, {normalized} AS toks FROM {src}
),
_tok AS (
  SELECT {keys}, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM _pieces
),
_lem AS (
  SELECT {tkeys}, _tok.pos, coalesce(lemmas.lemma, _tok.tok) AS tok
  FROM _tok LEFT JOIN lemmas ON lemmas.form = _tok.tok
),
_lems AS (
  SELECT {keys}, list(tok ORDER BY pos) AS toks FROM _lem GROUP BY {keys}
),
_clean AS (
  SELECT {keys}, list(tok ORDER BY pos) AS toks FROM _lem
  WHERE lower(tok) NOT IN (SELECT lower(word) FROM stopwords)
  GROUP BY {keys}
),
_terms AS (
  SELECT {pkeys}, _pieces.toks AS norm, coalesce(_lems.toks, []::VARCHAR[]) AS lemmas,
         coalesce(_clean.toks, []::VARCHAR[]) AS toks
  FROM _pieces LEFT JOIN _lems USING ({keys}) LEFT JOIN _clean USING ({keys})
),
{out} AS (
  SELECT {keys}, norm, lemmas, toks AS cleaned,
         list_concat(toks, list_transform(range(1, len(toks)), lambda i: toks[i] || '_' || toks[i + 1])) AS terms
  FROM _terms
)"""


def terms_cte(src: str, keys: list[str], text: str, out: str = "terms_of") -> str:
    return TERMS_CTE.format(
        src=src,
        keys=", ".join(keys),
        tkeys=", ".join(f"_tok.{k}" for k in keys),
        pkeys=", ".join(f"_pieces.{k}" for k in keys),
        normalized=NORMALIZED_SQL.format(text=text),
        out=out,
    )


def current_sql(table: str, where: str = "") -> str:
    """Current capture per id (greatest retrieved_utc) of the rows matching ``where``."""
    cond = f"WHERE {where}" if where else ""
    return f"""(SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS _rn FROM {table} {cond}
  ) WHERE _rn = 1)"""


def kept_cte(table: str, text: str, where: str, window_start: str) -> str:
    """Relation ``kept``: current captures, bots dropped, one row per
    (community, window, exact text), the earliest by (created_utc, id_num)."""
    return f"""
humans AS (
  SELECT id, lower(subreddit) AS subreddit, author, {text}, created_utc, {id_num('id')} AS id_num,
         {window_start} AS window_start
  FROM {current_sql(table, where)} AS cur
  WHERE author IS NOT NULL AND NOT contains(author, 'AutoModerator')
),
kept AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, window_start, {text} ORDER BY created_utc, id_num) AS _k
    FROM humans
  ) WHERE _k = 1
)"""


def _window_where(community: str, start: int, end: int) -> str:
    return f"lower(subreddit) = '{community}' AND created_utc >= {start} AND created_utc < {end}"


def _week_of(start: int) -> str:
    return f"(DATE '1970-01-01' + CAST({start} // 86400 AS INTEGER))"


def window_texts_cte(table: str, text: str, community: str, start: int, end: int) -> str:
    """Relations kept, terms_of and texts (id, window_start, day, terms) of one window."""
    return f"""{kept_cte(table, text, _window_where(community, start, end), _week_of(start))},
{terms_cte('kept', ['id'], text)},
texts AS (
  SELECT kept.id, kept.window_start, {utc_date('kept.created_utc')} AS day, terms
  FROM kept JOIN terms_of USING (id)
)"""


# Vocabulary of relation texts (group columns {g}): doc and term frequency,
# at least 3 texts, at most 262,144 terms by frequency then word.
VOCAB_CTE = """
occ AS (SELECT {g}, id, day, unnest(terms) AS word FROM texts),
stats AS (
  SELECT {g}, word, count(DISTINCT id) AS doc_freq, count(*) AS term_freq FROM occ GROUP BY {g}, word
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {g} ORDER BY term_freq DESC, word) AS rnk
  FROM stats WHERE doc_freq >= 3
),
vocab AS (SELECT * FROM ranked WHERE rnk <= 262144)"""


def wordcount_sql(table: str, text: str, day_col: str, community: str, start: int, end: int) -> str:
    return f"""
WITH {window_texts_cte(table, text, community, start, end)},
{VOCAB_CTE.format(g='window_start')}
SELECT word, CAST(count(*) AS BIGINT) AS wordcount, day AS {day_col}
FROM occ SEMI JOIN vocab USING (window_start, word)
GROUP BY word, day
"""


WEEK = (1646524800, 1647129600)
LOAD_WEEK = (1648944000, 1649548800)

# Flagship: tickertalk submissions, week of 2022-03-06.
WORDCOUNT_BY_DATE_SQL = wordcount_sql("submissions", "title", "submission_date", "tickertalk", *WEEK)

# The same rules over comment bodies.
WORDCOUNT_COMMENTS_BY_DATE_SQL = wordcount_sql("comments", "body", "comment_date", "tickertalk", *WEEK)

# Feed weeks of submissions: every feed of mode 'submission', weeks from its
# start_date every 7 days before end_date.
# ``seen`` restricts the captures used.
def feed_texts_cte(seen: str = "true") -> str:
    return f"""
tagged AS (
  SELECT s.*, f.subreddit AS feed_subreddit,
         f.start_date + CAST(7 * floor(({utc_date('s.created_utc')} - f.start_date) / 7) AS INTEGER) AS feed_week
  FROM submissions s JOIN feeds f
    ON f.mode = 'submission' AND lower(s.subreddit) = lower(f.subreddit)
   AND {utc_date('s.created_utc')} >= f.start_date AND {utc_date('s.created_utc')} < f.end_date
   AND {seen}
),
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_subreddit, id ORDER BY retrieved_utc DESC) AS _rn FROM tagged
  ) WHERE _rn = 1
),
humans AS (
  SELECT id, feed_subreddit AS subreddit, author, title, created_utc, {id_num('id')} AS id_num, feed_week AS window_start
  FROM cur WHERE author IS NOT NULL AND NOT contains(author, 'AutoModerator')
),
kept AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, window_start, title ORDER BY created_utc, id_num) AS _k
    FROM humans
  ) WHERE _k = 1
),
{terms_cte('kept', ['subreddit', 'window_start', 'id'], 'title')},
texts AS (
  SELECT kept.subreddit, kept.window_start, kept.id, {utc_date('kept.created_utc')} AS day, terms
  FROM kept JOIN terms_of USING (subreddit, window_start, id)
)"""

def backfill_rows_cte(seen: str = "true") -> str:
    return f"""{feed_texts_cte(seen)},
{VOCAB_CTE.format(g='subreddit, window_start')},
backfill AS (
  SELECT subreddit, window_start, word, CAST(count(*) AS BIGINT) AS wordcount, day AS submission_date
  FROM occ SEMI JOIN vocab USING (subreddit, window_start, word)
  GROUP BY subreddit, window_start, word, day
)"""

BACKFILL_ROWS_CTE = backfill_rows_cte()

BACKFILL_WORDCOUNT_SQL = f"""WITH {BACKFILL_ROWS_CTE}
SELECT * FROM backfill"""

EXPORT_WORDCOUNT_SQL = f"""WITH {BACKFILL_ROWS_CTE}
SELECT format, subreddit || '_submission_wordcount' AS dataset, word, wordcount, submission_date
FROM backfill, (VALUES ('parquet'), ('csv')) AS f(format)"""

# What the captures archived one day after each week's end gave, against all.
_SEEN_IN_TIME = f"""s.retrieved_utc < epoch(f.start_date + CAST(7 * floor(({utc_date('s.created_utc')} - f.start_date) / 7) AS INTEGER) + 7) + 86400"""

CORRECT_WORDCOUNT_SQL = f"""WITH
before AS (WITH {backfill_rows_cte(_SEEN_IN_TIME)} SELECT * FROM backfill),
after AS (WITH {BACKFILL_ROWS_CTE} SELECT * FROM backfill)
SELECT feed_id, subreddit, window_start, word, submission_date,
       coalesce(before.wordcount, 0) AS old_count, coalesce(after.wordcount, 0) AS new_count
FROM before FULL JOIN after USING (subreddit, window_start, word, submission_date)
JOIN (SELECT feed_id, subreddit FROM feeds WHERE mode = 'submission') USING (subreddit)
WHERE coalesce(before.wordcount, 0) <> coalesce(after.wordcount, 0)"""

STREAM_WORDCOUNT_WINDOWS_SQL = f"""WITH {BACKFILL_ROWS_CTE}
SELECT * FROM backfill WHERE subreddit = 'tickertalk'"""

TERM_TREND_WEEKLY_SQL = f"""WITH {BACKFILL_ROWS_CTE},
weekly AS (
  SELECT window_start, word, CAST(sum(wordcount) AS BIGINT) AS weekly_count
  FROM backfill WHERE subreddit = 'tickertalk' GROUP BY window_start, word
),
start AS (SELECT min(start_date) AS start_date FROM feeds WHERE subreddit = 'tickertalk' AND mode = 'submission'),
trend AS (
  SELECT w.window_start, w.word, w.weekly_count,
         CASE WHEN w.window_start - 7 < (SELECT start_date FROM start) THEN NULL
              ELSE CAST(coalesce(p.weekly_count, 0) AS BIGINT) END AS prev_count
  FROM weekly w LEFT JOIN weekly p ON p.word = w.word AND p.window_start = w.window_start - 7
  WHERE w.weekly_count > 0
)
SELECT window_start, word, weekly_count, prev_count, weekly_count - prev_count AS change FROM trend"""


def _weekly_texts_cte(community: str | None) -> str:
    """Weekly kept titles of one community (or all) with their terms."""
    where = f"lower(subreddit) = '{community}'" if community else ""
    return f"""{kept_cte('submissions', 'title', where, week_start('created_utc'))},
{terms_cte('kept', ['id'], 'title')},
texts AS (
  SELECT kept.subreddit, kept.window_start, kept.id, {utc_date('kept.created_utc')} AS day, terms
  FROM kept JOIN terms_of USING (id)
)"""


VOCABULARY_SQL = f"""WITH {_weekly_texts_cte('tickertalk')},
{VOCAB_CTE.format(g='window_start')}
SELECT window_start, word, doc_freq, term_freq FROM stats WHERE doc_freq >= 3"""

TERM_ENGAGEMENT_WEEKLY_SQL = f"""WITH {_weekly_texts_cte(None)},
posts AS (
  SELECT subreddit, window_start, terms, coalesce(num_comments, 0) AS c, coalesce(total_awards_received, 0) AS a
  FROM texts JOIN (SELECT id, num_comments, total_awards_received FROM {current_sql('submissions')}) USING (id)
),
usual AS (SELECT subreddit, window_start, sum(c) / count(*) AS usual FROM posts GROUP BY ALL),
each AS (SELECT subreddit, window_start, unnest(list_distinct(terms)) AS word, c, a FROM posts)
SELECT subreddit, window_start, word, count(*) AS posts, CAST(sum(c) AS BIGINT) AS comments, CAST(sum(a) AS BIGINT) AS awards,
       CASE WHEN any_value(usual) > 0 THEN sum(c) / count(*) / any_value(usual) END AS lift
FROM each JOIN usual USING (subreddit, window_start)
GROUP BY subreddit, window_start, word HAVING count(*) >= 3"""

RELATED_WORDS_WEEKLY_SQL = f"""WITH {_weekly_texts_cte(None)},
said AS (SELECT subreddit, window_start, id, unnest(list_distinct(cleaned)) AS w FROM kept JOIN terms_of USING (id)),
n AS (SELECT subreddit, window_start, w, count(*) AS n FROM said GROUP BY ALL),
pairs AS (
  SELECT a.subreddit, a.window_start, a.w AS word_a, b.w AS word_b, count(*) AS posts
  FROM said a JOIN said b ON a.id = b.id AND a.w < b.w GROUP BY ALL HAVING count(*) >= 3
)
SELECT p.subreddit, p.window_start, word_a, word_b, posts,
       posts * (SELECT count(*) FROM kept k WHERE k.subreddit = p.subreddit AND k.window_start = p.window_start) / (na.n * nb.n) AS lift
FROM pairs p
JOIN n na ON na.subreddit = p.subreddit AND na.window_start = p.window_start AND na.w = word_a
JOIN n nb ON nb.subreddit = p.subreddit AND nb.window_start = p.window_start AND nb.w = word_b"""

TERM_COUNTS_BY_DATE_SQL = f"""WITH {_weekly_texts_cte(None)},
occ AS (SELECT subreddit, day, unnest(terms) AS word FROM texts)
SELECT subreddit, word, CAST(count(*) AS BIGINT) AS wordcount, day AS submission_date
FROM occ GROUP BY subreddit, word, day"""

DEDUP_TITLES_SQL = f"""WITH {kept_cte('submissions', 'title', '', week_start('created_utc'))}
SELECT subreddit, window_start, id, title, author, created_utc FROM kept"""

_ONE_WEEK = window_texts_cte("submissions", "title", "tickertalk", *WEEK)

VOCABULARY_TOP_K_SQL = f"""WITH {_ONE_WEEK},
{VOCAB_CTE.format(g='window_start')}
SELECT CAST(rnk AS INTEGER) AS rank, word, term_freq, doc_freq FROM vocab"""

VOCABULARY_FILTER_SQL = f"""WITH {_ONE_WEEK},
{VOCAB_CTE.format(g='window_start')},
pos_occ AS (
  SELECT id, window_start, unnest(terms) AS word, CAST(generate_subscripts(terms, 1) AS INTEGER) AS pos FROM texts
)
SELECT id, pos, word FROM pos_occ
WHERE word IN (SELECT word FROM stats WHERE doc_freq >= 3)"""

TOP_TERMS_BY_DAY_SQL = f"""WITH counts AS ({WORDCOUNT_BY_DATE_SQL})
SELECT submission_date, CAST(r AS INTEGER) AS rank, word, wordcount FROM (
  SELECT *, row_number() OVER (PARTITION BY submission_date ORDER BY wordcount DESC, word) AS r FROM counts
) WHERE r <= 10"""

TOKENS_BY_DATE_SQL = f"""WITH {_ONE_WEEK},
days AS (SELECT DISTINCT day FROM texts),
occ AS (SELECT day, unnest(terms) AS word FROM texts),
lists AS (SELECT day, list(word ORDER BY word) AS terms FROM occ GROUP BY day)
SELECT days.day AS submission_date, coalesce(lists.terms, []::VARCHAR[]) AS terms
FROM days LEFT JOIN lists USING (day)"""

COUNT_VECTORS_BY_DATE_SQL = f"""WITH {_ONE_WEEK},
{VOCAB_CTE.format(g='window_start')},
days AS (SELECT DISTINCT day FROM texts),
cells AS (
  SELECT day, CAST(v.rnk - 1 AS INTEGER) AS i, CAST(count(*) AS DOUBLE) AS c
  FROM occ JOIN vocab v USING (window_start, word) GROUP BY day, v.rnk
),
vecs AS (SELECT day, list(i ORDER BY i) AS indices, list(c ORDER BY i) AS counts FROM cells GROUP BY day)
SELECT days.day AS submission_date, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       coalesce(vecs.indices, []::INTEGER[]) AS indices, coalesce(vecs.counts, []::DOUBLE[]) AS counts
FROM days LEFT JOIN vecs USING (day)"""

# Text stages over each id's current title.
_CURRENT_TITLES = f"""cur AS {current_sql('submissions')},
{terms_cte('cur', ['id'], 'title')}"""

TEXT_NORMALIZE_SQL = f"""WITH {_CURRENT_TITLES}
SELECT id, norm AS tokens FROM terms_of"""

TEXT_LEMMATIZE_SQL = f"""WITH {_CURRENT_TITLES}
SELECT id, lemmas AS tokens FROM terms_of"""

TEXT_STOPWORDS_SQL = f"""WITH {_CURRENT_TITLES}
SELECT id, cleaned AS tokens FROM terms_of"""

TEXT_NGRAMS_SQL = f"""WITH {_CURRENT_TITLES}
SELECT id, terms FROM terms_of"""

TEXT_TERMS_SQL = f"""WITH {_CURRENT_TITLES}
SELECT terms_of.id, cur.created_utc, terms FROM terms_of JOIN cur USING (id)"""

# A piece split into leading punctuation, middle and trailing punctuation.
_PARTS = "'(?s)^(\\p{P}*)(.*?)(\\p{P}*)$'"

# Tokens with each leading and trailing punctuation mark split off.
TEXT_TOKENIZE_SQL = f"""WITH cur AS {current_sql('submissions')},
pieces AS (
  SELECT id, list_filter(regexp_split_to_array(coalesce(title, ''), '[ \\t\\n\\r\\f\\v]+'), lambda p: p <> '') AS ps
  FROM cur
)
SELECT id, flatten(list_transform(ps, lambda p: list_concat(list_concat(
    regexp_extract_all(regexp_extract(p, {_PARTS}, 1), '\\p{{P}}'),
    list_filter([regexp_extract(p, {_PARTS}, 2)], lambda m: m <> '')),
    regexp_extract_all(regexp_extract(p, {_PARTS}, 3), '\\p{{P}}')))) AS tokens
FROM pieces"""

# Term table after a refresh of the week of 2022-04-03.
REFRESH_WORDCOUNT_WINDOW_SQL = f"""
SELECT word, wordcount, submission_date FROM wordcount_loaded
WHERE submission_date < DATE '2022-04-03' OR submission_date > DATE '2022-04-09'
UNION ALL
({wordcount_sql('submissions', 'title', 'submission_date', 'tickertalk', *LOAD_WEEK)})"""

APPEND_WORDCOUNT_SQL = f"""
SELECT word, wordcount, submission_date FROM wordcount_loaded
UNION ALL
({WORDCOUNT_BY_DATE_SQL})"""

STATEMENTS = {
    "wordcount_by_date": WORDCOUNT_BY_DATE_SQL,
    "wordcount_comments_by_date": WORDCOUNT_COMMENTS_BY_DATE_SQL,
    "backfill_wordcount": BACKFILL_WORDCOUNT_SQL,
    "export_wordcount": EXPORT_WORDCOUNT_SQL,
    "correct_wordcount": CORRECT_WORDCOUNT_SQL,
    "stream_wordcount_windows": STREAM_WORDCOUNT_WINDOWS_SQL,
    "term_trend_weekly": TERM_TREND_WEEKLY_SQL,
    "vocabulary": VOCABULARY_SQL,
    "term_engagement_weekly": TERM_ENGAGEMENT_WEEKLY_SQL,
    "related_words_weekly": RELATED_WORDS_WEEKLY_SQL,
    "term_counts_by_date": TERM_COUNTS_BY_DATE_SQL,
    "dedup_titles": DEDUP_TITLES_SQL,
    "vocabulary_top_k": VOCABULARY_TOP_K_SQL,
    "vocabulary_filter": VOCABULARY_FILTER_SQL,
    "top_terms_by_day": TOP_TERMS_BY_DAY_SQL,
    "tokens_by_date": TOKENS_BY_DATE_SQL,
    "count_vectors_by_date": COUNT_VECTORS_BY_DATE_SQL,
    "text_tokenize": TEXT_TOKENIZE_SQL,
    "text_normalize": TEXT_NORMALIZE_SQL,
    "text_lemmatize": TEXT_LEMMATIZE_SQL,
    "text_stopwords": TEXT_STOPWORDS_SQL,
    "text_ngrams": TEXT_NGRAMS_SQL,
    "text_terms": TEXT_TERMS_SQL,
    "refresh_wordcount_window": REFRESH_WORDCOUNT_WINDOW_SQL,
    "append_wordcount": APPEND_WORDCOUNT_SQL,
}
