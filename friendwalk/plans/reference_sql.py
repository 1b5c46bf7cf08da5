"""Reference SQL of the table jobs, for DuckDB over the crawl's tables.

Each constant states what one job of ``friendwalk.plans.jobs`` (or of
``friendwalk.streaming.jobs``) returns, as SQL for DuckDB with the tables
registered as views under their names. The tests run both and compare rows.
The SQL is a specification, not an execution path: it is written for
clarity on small tables, and some of it (recursive searches) would not scale.

DuckDB's JSON reader accepts a key repeated within one object, which the
crawl treats as invalid JSON, so the SQL rejects repeated keys itself at the
two object levels a friend list is read from (the top level and member
``response``). It also writes numbers in its own notation, so the SQL agrees
with the jobs on whole numbers, the only numbers friend lists hold.

Jobs whose result depends on the run (merge times, approximate sketches,
URL encoding, the stub-driven fetch) have no entry here; their tests check
their contracts directly.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

# Topic records with a valid UTF-8 value, decoded to text.
_RECORDS = """
records AS (
    SELECT topic_name, topic_partition, msg_offset, msg_ts, msg_value,
           try(decode(msg_value)) AS id
    FROM id_messages
),
decoded AS (SELECT * FROM records WHERE id IS NOT NULL),
unique_records AS (
    SELECT DISTINCT topic_name, topic_partition, msg_offset, msg_ts, msg_value, id FROM records
)"""

# One row per fetch, its strict-JSON flag, its list and its outcome.
_FETCHES = """
fetches AS (SELECT DISTINCT * FROM friend_responses),
checked AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN
            CASE WHEN len(json_keys(body)) = len(list_distinct(json_keys(body)))
                  AND len(coalesce(json_keys(body, '$.response'), [])) = len(list_distinct(coalesce(json_keys(body, '$.response'), [])))
                 THEN true ELSE false END
        ELSE false END AS valid
    FROM fetches
),
parsed AS (
    SELECT *,
        CASE WHEN valid AND json_type(body, '$.response.items') = 'ARRAY' THEN
            list_transform(json_extract(body, '$.response.items[*]'),
                lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN json_extract_string(e, '$')
                                       WHEN 'NULL' THEN NULL ELSE e::VARCHAR END)
        END AS items
    FROM checked
),
outcomes AS (
    SELECT fetch_id, user_id, status, fetched_at, items,
        CASE WHEN status IS NULL THEN 'transport'
             WHEN status NOT BETWEEN 200 AND 399 THEN 'status'
             WHEN body IS NULL OR body = '' THEN 'no_body'
             WHEN contains(body, 'error') THEN 'service_error'
             WHEN NOT valid THEN 'bad_json'
             WHEN items IS NULL THEN 'no_list'
             ELSE 'accepted' END AS outcome
    FROM parsed
),
extracted AS (
    SELECT fetch_id, user_id, fetched_at, items FROM parsed
    WHERE status BETWEEN 200 AND 399 AND body IS NOT NULL AND NOT contains(body, 'error')
),
accepted AS (SELECT * FROM extracted WHERE items IS NOT NULL),
elements AS (
    SELECT fetch_id, user_id AS src, unnest(items) AS dst FROM accepted
),
edges AS (SELECT DISTINCT src, dst FROM elements WHERE dst IS NOT NULL)"""

_SEEDS = """
seeds AS (SELECT DISTINCT user_id AS id FROM seed_requests WHERE user_id IS NOT NULL)"""

# Breadth-first search from the seeds: one row per reached id with its depth,
# its smallest parent and its smallest nearest seed.
_BFS = """
bfs(id, depth, parent, seed) USING KEY (id) AS (
    SELECT id, 0, NULL::VARCHAR, id FROM seeds
    UNION
    SELECT e.dst, min(b.depth) + 1, min(b.id), min(b.seed)
    FROM bfs b JOIN edges e ON e.src = b.id
    WHERE e.dst NOT IN (SELECT id FROM recurring.bfs)
    GROUP BY e.dst
)"""


def _with(*parts: str, recursive: bool = False) -> str:
    head = "WITH RECURSIVE" if recursive else "WITH"
    return head + ",".join(parts) + "\n"


# ---------------------------------------------------------------- records and ids

DECODE_IDS_SQL = _with(_RECORDS) + "SELECT id FROM decoded"

FILTER_UNSEEN_SQL = _with(_RECORDS) + """
SELECT id FROM decoded WHERE id NOT IN (SELECT user_id FROM visited_ids)"""

UNION_ID_STREAMS_SQL = _with(_RECORDS) + """
SELECT id, topic_name AS origin FROM decoded
UNION ALL
SELECT user_id, 'seed_requests' FROM seed_requests WHERE user_id IS NOT NULL"""

_ORDERED_RECORDS = """
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY msg_ts, topic_name, topic_partition, msg_offset) AS k
    FROM unique_records WHERE id IS NOT NULL
)"""

COUNT_NEW_SQL = _with(_RECORDS, _ORDERED_RECORDS) + """
SELECT topic_name, count(*) AS n_records, count(*) FILTER (WHERE k = 1) AS n_new
FROM ordered GROUP BY topic_name"""

NEW_IDS_BY_HOUR_SQL = _with(_RECORDS, _ORDERED_RECORDS) + """
SELECT date_trunc('hour', msg_ts) AS hour, topic_name, count(*) AS n_records,
       count(*) FILTER (WHERE k = 1) AS n_new
FROM ordered GROUP BY ALL"""

FLAG_NEW_SQL = _with(_RECORDS, _ORDERED_RECORDS) + """
SELECT topic_name, topic_partition, msg_offset, id,
       CASE WHEN k = 1 AND id NOT IN (SELECT user_id FROM visited_ids) THEN 1 ELSE 0 END AS added
FROM ordered"""

PARTITION_IDS_SQL = _with(_RECORDS) + "SELECT DISTINCT id FROM decoded"

POP_IDS_SQL = _with(_RECORDS) + """
, members AS (SELECT DISTINCT id FROM decoded),
ranked AS (SELECT id, row_number() OVER (ORDER BY md5(id), id) AS k FROM members)
SELECT id, k <= 10 AS popped FROM ranked"""

PUBLISH_FRONTIER_SQL = _with(_RECORDS) + "SELECT DISTINCT id FROM decoded"

_VERDICTS = """
verdicts AS (
    SELECT request_id, user_id,
        CASE WHEN user_id IS NULL THEN 'null'
             WHEN NOT regexp_full_match(user_id, '[0-9]{1,20}') THEN 'invalid'
             WHEN row_number() OVER (PARTITION BY user_id ORDER BY requested_at, request_id) > 1
                 THEN 'repeat'
             ELSE 'ok' END AS verdict,
        coalesce(user_id IN (SELECT user_id FROM friend_responses), false) AS known
    FROM seed_requests
)"""

SEED_VALIDATION_SQL = _with(_VERDICTS) + "SELECT * FROM verdicts"

PUBLISH_SEEDS_SQL = _with(_VERDICTS) + """
SELECT DISTINCT user_id AS id FROM verdicts WHERE verdict IN ('ok', 'repeat')"""

INGEST_MESSAGES_SQL = _with(_RECORDS) + """
SELECT topic_name, topic_partition, msg_offset, id, msg_ts FROM unique_records
WHERE regexp_full_match(id, '[0-9]{1,20}')"""

STREAM_INGEST_MESSAGES_SQL = INGEST_MESSAGES_SQL

DEDUP_STREAM_SQL = PUBLISH_FRONTIER_SQL

# ---------------------------------------------------------------- topic checks

MESSAGE_VALUE_QUALITY_SQL = _with(_RECORDS) + """
SELECT topic_name, kind, count(*) AS n_records FROM (
    SELECT topic_name,
        CASE WHEN msg_value IS NULL THEN 'null'
             WHEN id IS NULL THEN 'not_utf8'
             WHEN octet_length(msg_value) = 0 THEN 'empty'
             WHEN regexp_matches(id, '^[ \\t\\r\\n]') OR regexp_matches(id, '[ \\t\\r\\n]$') THEN 'padded'
             WHEN regexp_full_match(id, '0[0-9]{1,19}') THEN 'leading_zero'
             WHEN regexp_full_match(id, '[0-9]{1,20}') THEN 'digits'
             ELSE 'other' END AS kind
    FROM unique_records
) GROUP BY topic_name, kind"""

TOP_MESSAGE_IDS_SQL = _with(_RECORDS) + """
SELECT row_number() OVER (ORDER BY n_records DESC, id) AS rank, id, n_records FROM (
    SELECT id, count(*) AS n_records FROM unique_records WHERE id IS NOT NULL GROUP BY id
) ORDER BY rank LIMIT 20"""

PARTITION_OFFSET_SUMMARY_SQL = _with(_RECORDS) + """
SELECT topic_name, topic_partition, count(*) AS n_records,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
       min(msg_ts) AS min_ts, max(msg_ts) AS max_ts
FROM unique_records GROUP BY topic_name, topic_partition"""

OFFSET_GAPS_SQL = _with(_RECORDS) + """
SELECT topic_name, topic_partition, prev + 1 AS gap_start, msg_offset - 1 AS gap_end FROM (
    SELECT topic_name, topic_partition, msg_offset,
           lag(msg_offset) OVER (PARTITION BY topic_name, topic_partition ORDER BY msg_offset) AS prev
    FROM unique_records
) WHERE msg_offset > prev + 1"""

LATE_MESSAGES_SQL = _with(_RECORDS) + """
SELECT topic_name, topic_partition, msg_offset, msg_ts,
       epoch_us(m) - epoch_us(msg_ts) AS lateness_us FROM (
    SELECT *, max(msg_ts) OVER (PARTITION BY topic_name, topic_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM unique_records
) WHERE m IS NOT NULL AND epoch_us(m) - epoch_us(msg_ts) > 60000000"""

# ---------------------------------------------------------------- captured fetches

FILTER_STATUS_SQL = "SELECT * FROM friend_responses WHERE status BETWEEN 200 AND 399"

FILTER_ERRORS_SQL = """
SELECT * FROM friend_responses WHERE body IS NOT NULL AND NOT contains(body, 'error')"""

FILTER_ERRORS_FIELD_SQL = """
SELECT fetch_id, user_id, url, status, body, failure, fetched_at, attempt, elapsed_ms
FROM friend_responses
WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
          CASE WHEN len(json_keys(body)) = len(list_distinct(json_keys(body)))
                AND len(coalesce(json_keys(body, '$.response'), [])) = len(list_distinct(coalesce(json_keys(body, '$.response'), [])))
                AND NOT list_contains(json_keys(body), 'error')
               THEN true ELSE false END
      ELSE false END"""

EXTRACT_ITEMS_SQL = _with(_FETCHES) + "SELECT fetch_id, user_id, items FROM extracted"

EXPLODE_NUMERIC_ITEMS_SQL = _with(_FETCHES) + """
SELECT fetch_id, src, try_cast(dst AS BIGINT) AS dst FROM elements
WHERE regexp_full_match(dst, '-?[0-9]{1,19}') AND try_cast(dst AS BIGINT) IS NOT NULL"""

LOOKUP_RESPONSES_SQL = _with(_RECORDS) + """
, fetches AS (SELECT DISTINCT fetch_id, user_id, status FROM friend_responses)
SELECT d.topic_name, d.topic_partition, d.msg_offset, d.id, f.fetch_id, f.status
FROM decoded d JOIN fetches f ON d.id = f.user_id"""

STREAM_LOOKUP_RESPONSES_SQL = LOOKUP_RESPONSES_SQL

RESPONSE_OUTCOMES_SQL = _with(_FETCHES) + """
SELECT fetch_id, user_id, status, outcome,
       CASE WHEN outcome = 'accepted' THEN len(items) END::INTEGER AS n_items
FROM outcomes"""

STREAM_RESPONSE_OUTCOMES_SQL = RESPONSE_OUTCOMES_SQL

INGEST_RESPONSES_SQL = _with(_FETCHES) + """
SELECT fetch_id, user_id, fetched_at, items FROM outcomes WHERE outcome = 'accepted'"""

OUTCOME_COUNTS_BY_HOUR_SQL = _with(_FETCHES) + """
SELECT date_trunc('hour', fetched_at) AS hour, outcome,
       count(*) AS n_fetches, count(DISTINCT user_id) AS n_users
FROM outcomes GROUP BY ALL"""

FETCH_ATTEMPT_SUMMARY_SQL = _with(_FETCHES) + """
SELECT user_id, count(DISTINCT fetch_id) AS n_fetches,
       count(*) FILTER (WHERE outcome = 'accepted') AS n_accepted,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome
FROM outcomes GROUP BY user_id"""

RETRY_CANDIDATES_SQL = _with(_FETCHES) + """
SELECT user_id, count(DISTINCT fetch_id) AS n_attempts, max(fetched_at) AS last_attempt_at
FROM outcomes GROUP BY user_id
HAVING bool_and(coalesce(outcome = 'transport' OR status = 429 OR status BETWEEN 500 AND 599, false))"""

DUPLICATE_CAPTURES_SQL = """
SELECT r.fetch_id, r.n_rows, d.n_distinct FROM
    (SELECT fetch_id, count(*) AS n_rows FROM friend_responses GROUP BY fetch_id HAVING count(*) > 1) r
    JOIN (SELECT fetch_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM friend_responses)
          GROUP BY fetch_id) d USING (fetch_id)"""

DECLARED_COUNT_MISMATCH_SQL = _with(_FETCHES) + """
, declared AS (
    SELECT a.fetch_id, a.user_id, len(a.items)::INTEGER AS n_items,
        CASE WHEN json_type(p.body, '$.response.count') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(p.body, '$.response.count') AS BIGINT) END AS declared
    FROM accepted a JOIN parsed p USING (fetch_id)
)
SELECT fetch_id, user_id, declared, n_items FROM declared
WHERE declared IS NULL OR declared <> n_items"""

LATEST_FRIEND_LISTS_SQL = _with(_FETCHES) + """
SELECT user_id, fetch_id, fetched_at, items, len(items)::INTEGER AS n_items FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, fetch_id DESC) AS k
    FROM accepted
) WHERE k = 1"""

_LIST_SETS = """
sets AS (
    SELECT user_id, fetch_id, fetched_at,
           list_distinct(list_filter(items, lambda x: x IS NOT NULL)) AS ids,
           row_number() OVER (PARTITION BY user_id ORDER BY fetched_at, fetch_id) AS k
    FROM accepted
),
pairs AS (
    SELECT n.user_id, n.fetch_id, n.fetched_at, p.fetch_id AS prev_fetch_id, n.ids, p.ids AS prev_ids
    FROM sets n JOIN sets p ON n.user_id = p.user_id AND n.k = p.k + 1
),
changes AS (
    SELECT user_id, fetch_id, fetched_at, prev_fetch_id, unnest(list_filter(ids, lambda x: NOT list_contains(prev_ids, x))) AS id,
           'added' AS change FROM pairs
    UNION ALL
    SELECT user_id, fetch_id, fetched_at, prev_fetch_id, unnest(list_filter(prev_ids, lambda x: NOT list_contains(ids, x))),
           'removed' FROM pairs
)"""

FRIEND_LIST_CHANGES_SQL = _with(_FETCHES, _LIST_SETS) + """
SELECT user_id, fetch_id, prev_fetch_id, id, change FROM changes"""

EDGE_CHURN_BY_DAY_SQL = _with(_FETCHES, _LIST_SETS) + """
SELECT fetched_at::DATE AS day, change, count(*) AS n_changes FROM changes GROUP BY ALL"""

FRIEND_LIST_HISTORY_SQL = _with(_FETCHES, _LIST_SETS) + """
, members AS (SELECT user_id, fetch_id, fetched_at, k, unnest(ids) AS id FROM sets),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY user_id, id ORDER BY k) AS run FROM members
),
spans AS (
    SELECT user_id, id, arg_min(fetch_id, k) AS from_fetch_id, min(fetched_at) AS valid_from,
           max(k) AS last_k
    FROM runs GROUP BY user_id, id, run
)
SELECT s.user_id, s.id, s.from_fetch_id, s.valid_from, n.fetched_at AS valid_to
FROM spans s LEFT JOIN sets n ON n.user_id = s.user_id AND n.k = s.last_k + 1"""

# ---------------------------------------------------------------- the graph

BUILD_EDGES_SQL = _with(_FETCHES) + "SELECT src, dst FROM edges"

DISTINCT_LISTED_IDS_SQL = _with(_FETCHES) + "SELECT DISTINCT dst AS id FROM edges"

OUT_DEGREE_SQL = _with(_FETCHES) + """
SELECT user_id, count(DISTINCT e) AS out_degree FROM (
    SELECT user_id, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS e FROM accepted
) GROUP BY user_id"""

IN_DEGREE_SQL = _with(_FETCHES) + "SELECT dst AS id, count(DISTINCT src) AS in_degree FROM edges GROUP BY dst"

TOP_LISTED_IDS_SQL = _with(_FETCHES) + """
SELECT row_number() OVER (ORDER BY in_degree DESC, id) AS rank, id, in_degree FROM (
    SELECT dst AS id, count(DISTINCT src) AS in_degree FROM edges GROUP BY dst
) ORDER BY rank LIMIT 100"""

MUTUAL_PAIRS_SQL = _with(_FETCHES) + """
SELECT e.src AS a, e.dst AS b FROM edges e JOIN edges r ON r.src = e.dst AND r.dst = e.src
WHERE e.src < e.dst"""

ONE_WAY_EDGES_SQL = _with(_FETCHES) + """
SELECT e.src, e.dst FROM edges e
WHERE e.src <> e.dst AND e.dst IN (SELECT user_id FROM accepted)
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.src = e.dst AND r.dst = e.src)"""

SELF_LISTED_SQL = _with(_FETCHES) + "SELECT DISTINCT src AS user_id FROM edges WHERE src = dst"

UNFETCHED_DISCOVERED_SQL = _with(_FETCHES) + """
SELECT DISTINCT dst AS id FROM edges WHERE dst NOT IN (SELECT user_id FROM friend_responses)"""

DANGLING_IDS_SQL = _with(_FETCHES) + """
SELECT user_id AS id, count(DISTINCT fetch_id) AS n_fetches,
       arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome
FROM outcomes WHERE user_id IN (SELECT dst FROM edges)
GROUP BY user_id HAVING count(*) FILTER (WHERE outcome = 'accepted') = 0"""

CONNECTED_COMPONENTS_SQL = _with(_FETCHES, """
links AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
cc(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT l.b, min(c.component)
    FROM cc c JOIN links l ON l.a = c.id JOIN recurring.cc r ON r.id = l.b
    GROUP BY l.b
    HAVING min(c.component) < min(r.component)
)""", recursive=True) + "SELECT id, component FROM cc"

# ---------------------------------------------------------------- crawls

CRAWL_BFS_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + "SELECT id, depth FROM bfs"

CRAWL_BFS_MAX_DEPTH_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + """
SELECT id, depth FROM bfs WHERE depth <= 2"""

LEVEL_SIZES_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + """
SELECT depth, count(*) AS n_ids FROM bfs GROUP BY depth"""

BFS_TREE_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + "SELECT id, depth, parent FROM bfs"

NEAREST_SEED_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + "SELECT id, seed, depth FROM bfs"

PENDING_FETCHES_SQL = _with(_FETCHES, _SEEDS, _BFS, recursive=True) + """
SELECT id, depth FROM bfs WHERE id NOT IN (SELECT user_id FROM friend_responses)"""

CRAWL_BFS_REFERENCE_SQL = _with(_FETCHES, _SEEDS, """
walk(id, depth) USING KEY (id) AS (
    SELECT DISTINCT e.dst, 1 FROM seeds s JOIN edges e ON e.src = s.id
    UNION
    SELECT e.dst, min(w.depth) + 1
    FROM walk w JOIN edges e ON e.src = w.id
    WHERE e.dst NOT IN (SELECT id FROM recurring.walk)
    GROUP BY e.dst
)""", recursive=True) + "SELECT id, depth FROM walk"

CRAWL_BFS_RESUME_SQL = _with(_FETCHES, _SEEDS, """
visited AS (SELECT DISTINCT user_id AS id FROM visited_ids WHERE user_id NOT IN (SELECT id FROM seeds)),
walk(id, depth) USING KEY (id) AS (
    SELECT id, 0 FROM seeds
    UNION
    SELECT e.dst, min(w.depth) + 1
    FROM walk w JOIN edges e ON e.src = w.id
    WHERE e.dst NOT IN (SELECT id FROM recurring.walk) AND e.dst NOT IN (SELECT id FROM visited)
    GROUP BY e.dst
)""", recursive=True) + "SELECT id, depth FROM walk"

REACH_PER_SEED_SQL = _with(_FETCHES, _SEEDS, """
reach(seed, id, depth) USING KEY (seed, id) AS (
    SELECT id, id, 0 FROM seeds
    UNION
    SELECT r.seed, e.dst, min(r.depth) + 1
    FROM reach r JOIN edges e ON e.src = r.id
    WHERE (r.seed, e.dst) NOT IN (SELECT (seed, id) FROM recurring.reach)
    GROUP BY r.seed, e.dst
)""", recursive=True) + """
SELECT seed, count(*) AS n_reached, max(depth)::INTEGER AS max_depth FROM reach GROUP BY seed"""

CRAWL_ONE_BATCH_SQL = _with(_RECORDS, _FETCHES) + """
SELECT DISTINCT dst AS id FROM edges
WHERE src IN (SELECT id FROM decoded) AND dst NOT IN (SELECT user_id FROM visited_ids)"""

CRAWL_STREAM_SQL = _with(_RECORDS, _FETCHES, """
saved AS (SELECT DISTINCT user_id AS id FROM visited_ids),
emitted(id) AS (
    SELECT e.dst FROM edges e WHERE e.src IN (SELECT id FROM decoded)
        AND e.dst NOT IN (SELECT id FROM saved)
    UNION
    SELECT e.dst FROM emitted m JOIN edges e ON e.src = m.id
    WHERE e.dst NOT IN (SELECT id FROM saved)
)""", recursive=True) + "SELECT id FROM emitted"

# ---------------------------------------------------------------- the visited set

COMPACT_VISITED_SQL = """
SELECT user_id, min(batch_id) AS batch_id,
       arg_min(added_at, (batch_id, added_at)) AS added_at,
       min(depth) AS depth, count(*) AS n_rows
FROM visited_ids GROUP BY user_id"""

VISITED_CONFLICTS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS min_batch, max(batch_id) AS max_batch,
       min(depth) AS min_depth, max(depth) AS max_depth
FROM visited_ids GROUP BY user_id HAVING count(*) > 1"""

NEW_IDS_PER_BATCH_SQL = """
SELECT batch_id, count(*) AS n_new FROM (
    SELECT user_id, min(batch_id) AS batch_id FROM visited_ids GROUP BY user_id
) GROUP BY batch_id"""

STREAM_MESSAGE_COUNTS_BY_MINUTE_SQL = _with(_RECORDS) + """
SELECT topic_name, date_trunc('minute', msg_ts) AS minute, count(*) AS n_records,
       count(DISTINCT msg_value) AS n_ids
FROM unique_records GROUP BY ALL"""


# ---------------------------------------------------------------- live crawl, standing, follow-up

SEED_TURNAROUND_SQL = _with(_FETCHES) + """
SELECT request_id, r.user_id, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id, min(fetched_at) AS answered_at,
       epoch_us(min(fetched_at)) - epoch_us(requested_at) AS wait_us
FROM (SELECT DISTINCT * FROM seed_requests) r
LEFT JOIN accepted a ON a.user_id = r.user_id AND a.fetched_at >= r.requested_at
GROUP BY request_id, r.user_id, requested_at"""

RECONCILE_CRAWL_SQL = _with(_RECORDS, _FETCHES) + """
SELECT DISTINCT user_id, CASE
    WHEN user_id IN (SELECT user_id FROM outcomes WHERE outcome = 'accepted' AND user_id IS NOT NULL) THEN 'expanded'
    WHEN user_id IN (SELECT user_id FROM outcomes WHERE user_id IS NOT NULL) THEN 'failed'
    WHEN user_id IN (SELECT id FROM decoded WHERE id IS NOT NULL) THEN 'waiting'
    ELSE 'lost' END AS stage
FROM visited_ids WHERE user_id IS NOT NULL"""

TRIANGLE_COUNTS_SQL = _with(_FETCHES, """
links AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
linked AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a),
triangles AS (
    SELECT x.a AS id, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b
    JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)""") + """
SELECT id, coalesce(l.n, 0) AS n_linked, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN l.n >= 2 THEN coalesce(t.n, 0) / (l.n * (l.n - 1) / 2) END AS clustering
FROM ids LEFT JOIN linked l USING (id) LEFT JOIN triangles t USING (id)"""


def all_reference_sql() -> dict[str, str]:
    """Every reference query by job name."""
    return {name[: -len("_SQL")].lower(): text for name, text in globals().items()
            if name.endswith("_SQL") and isinstance(text, str)}
