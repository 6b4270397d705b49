"""DuckDB SQL equivalents of the exact (non-approximate) contact queries at the default run date."""

CLEAN_LOG = """
log AS (
    SELECT DISTINCT ON (interaction_id) *, date_trunc('week', interaction_dttm)::DATE + 6 AS week
    FROM interactions
    WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND interaction_dttm IS NOT NULL
)"""

_IN_PERIOD = "week BETWEEN DATE '2025-10-12' AND DATE '2025-11-02'"

WEEKLY_INTERACTION_ROLLUP = f"""
WITH {CLEAN_LOG}
SELECT user_id, object_id, week AS report_dt, count(*) AS num_interactions,
       count(*) FILTER (interaction_type = 'meeting') AS num_meetings,
       count(*) FILTER (interaction_type = 'call') AS num_calls,
       count(*) FILTER (interaction_type = 'like') AS num_likes,
       count(*) FILTER (interaction_type = 'department') AS num_department,
       num_interactions - num_meetings - num_calls - num_likes - num_department AS num_other,
       sum(if(interaction_type = 'call', greatest(duration_sec, 0), 0))::BIGINT AS call_seconds,
       max(interaction_dttm) FILTER (interaction_type = 'call') AS max_call_dttm
FROM log GROUP BY 1, 2, 3
"""

WEEKLY_FACTS_LATE_UPSERT = f"""
WITH {CLEAN_LOG}
SELECT user_id, object_id, week AS report_dt, count(*) AS num_interactions,
       max(interaction_dttm) AS last_interaction_dttm,
       count(*) FILTER (loaded_dttm >= DATE '2025-10-27') AS added_interactions,
       CASE added_interactions WHEN 0 THEN 'unchanged' WHEN num_interactions THEN 'inserted'
            ELSE 'updated' END AS action
FROM log GROUP BY 1, 2, 3
"""

CONTACT_FEATURE_MART = f"""
WITH weekly AS ({WEEKLY_INTERACTION_ROLLUP}),
spine AS (
    SELECT user_id, object_id,
           unnest(generate_series(
               min(report_dt), least(max(report_dt) + 28, DATE '2025-11-03'), INTERVAL 7 DAY
           ))::DATE AS report_dt
    FROM weekly GROUP BY 1, 2
),
dense AS (
    SELECT user_id, object_id, report_dt,
           ((report_dt - DATE '2021-09-05') // 7 + 1)::INT AS week_num,
           coalesce(sum(num_meetings) OVER span, 0)::BIGINT AS meetings_4w,
           coalesce(sum(num_calls) OVER span, 0)::BIGINT AS calls_4w,
           coalesce(sum(num_likes) OVER span, 0)::BIGINT AS likes_4w,
           coalesce(sum(num_department) OVER span, 0)::BIGINT AS department_4w,
           coalesce(sum(num_interactions) OVER span, 0)::BIGINT AS total_4w,
           max(if(num_interactions > 0, report_dt, NULL)) OVER so_far AS active_dt,
           max(max_call_dttm) OVER so_far AS last_call
    FROM spine LEFT JOIN weekly USING (user_id, object_id, report_dt)
    WINDOW so_far AS (PARTITION BY user_id, object_id ORDER BY report_dt),
           span AS (PARTITION BY user_id, object_id ORDER BY report_dt ROWS 3 PRECEDING)
)
SELECT d.* EXCLUDE (active_dt, last_call),
       if(d.report_dt - d.active_dt <= 28, a.total_4w, NULL) AS carried_total_4w,
       d.last_call AS last_call_dttm, (d.report_dt - d.last_call::DATE)::INT AS days_after_last_call
FROM dense d
JOIN dense a ON a.user_id = d.user_id AND a.object_id = d.object_id AND a.report_dt = d.active_dt
"""

CONTACT_FEATURE_WEEKLY_REFRESH = CONTACT_FEATURE_MART


def _rebuild_as_of_sql(as_of_date: str) -> str:
    return f"""(
    WITH interactions AS (
        FROM main.interactions WHERE interaction_dttm < DATE '{as_of_date}' AND loaded_dttm < DATE '{as_of_date}'
    )
    FROM ({CONTACT_FEATURE_MART}) WHERE report_dt <= DATE '{as_of_date}'
)"""


CONTACT_MART_WEEKLY_REFRESH = f"""
WITH oldest AS {_rebuild_as_of_sql("2025-10-20")},
middle AS {_rebuild_as_of_sql("2025-10-27")},
newest AS {_rebuild_as_of_sql("2025-11-03")},
settled AS (FROM newest INTERSECT FROM middle)
SELECT *, DATE '2025-11-03' AS run_dt FROM (FROM newest EXCEPT FROM middle)
UNION ALL SELECT *, DATE '2025-10-27' FROM (FROM settled EXCEPT FROM oldest)
UNION ALL SELECT *, DATE '2025-10-20' FROM (FROM settled INTERSECT FROM oldest)
"""

FEATURES_AT_INTERACTION = f"""
WITH {CLEAN_LOG}
SELECT DISTINCT ON (interaction_id) interaction_id, l.user_id, l.object_id, interaction_dttm,
       f.report_dt::DATE AS feature_dt, meet_cnt_lm, call_cnt_lm
FROM log l LEFT JOIN features_p12 f
    ON f.user_id = l.user_id AND f.object_id = l.object_id
   AND interaction_dttm::DATE - f.report_dt::DATE BETWEEN 1 AND 35
ORDER BY interaction_id, f.report_dt DESC
"""

_ROLLING_WINDOWS = f"""{CLEAN_LOG},
spans AS (
    FROM (SELECT *, unnest([week, week + 7, week + 14, week + 21]) AS report_dt FROM log)
    WHERE report_dt <= DATE '2025-11-03'
)"""

EMPLOYEE_ROLLING_CONTACTS = f"""
WITH {_ROLLING_WINDOWS},
firsts AS (SELECT user_id, object_id, min(week) AS first_week FROM log GROUP BY ALL)
SELECT user_id, report_dt, count(*) AS interactions_4w, count(DISTINCT object_id) AS contacts_4w,
       count(DISTINCT object_id) FILTER (first_week >= report_dt - 21) AS new_contacts_4w
FROM spans JOIN firsts USING (user_id, object_id)
WHERE user_id <> object_id GROUP BY 1, 2
"""

# The exact distinct counts that approx_rolling_reach estimates.
EXACT_ROLLING_REACH = f"""
WITH {_ROLLING_WINDOWS}
SELECT report_dt, count(DISTINCT user_id) AS users_4w, count(DISTINCT object_id) AS objects_4w,
       count(DISTINCT (user_id, object_id)) AS pairs_4w
FROM spans GROUP BY 1
"""

TOP_CONTACTS_PER_EMPLOYEE = f"""
WITH {CLEAN_LOG},
pairs AS (
    SELECT user_id, object_id, count(*) AS n, max(interaction_dttm) AS latest
    FROM log WHERE {_IN_PERIOD} AND user_id <> object_id GROUP BY ALL
)
SELECT user_id, object_id,
       (rank() OVER (PARTITION BY user_id ORDER BY n DESC, latest DESC, object_id))::INT
           AS contact_rank,
       n AS num_interactions, n / sum(n) OVER (PARTITION BY user_id) AS share,
       (sum(n) OVER (PARTITION BY list_sort([user_id, object_id])) - n)::BIGINT
           AS reverse_interactions
FROM pairs QUALIFY contact_rank <= 10
"""

SHARED_CONTACT_SUGGESTIONS = f"""
WITH {CLEAN_LOG},
acted AS (SELECT DISTINCT user_id AS a, object_id AS b FROM log WHERE user_id <> object_id),
links AS (SELECT a, b FROM acted INTERSECT SELECT b, a FROM acted),
known AS (SELECT a, b FROM acted UNION SELECT b, a FROM acted),
shared AS (
    SELECT x.a, y.b, count(*) AS shared_contacts
    FROM links x JOIN links y ON y.a = x.b AND y.b <> x.a GROUP BY ALL
)
SELECT a AS user_id, b AS object_id,
       (rank() OVER (PARTITION BY a ORDER BY shared_contacts DESC, b))::INT AS suggestion_rank,
       shared_contacts
FROM shared ANTI JOIN known USING (a, b) QUALIFY suggestion_rank <= 10
"""

CONTACT_GROUPS = f"""
WITH RECURSIVE {CLEAN_LOG},
acted AS (SELECT DISTINCT user_id AS a, object_id AS b FROM log WHERE {_IN_PERIOD}),
links AS (SELECT x.* FROM acted x JOIN acted y ON y.a = x.b AND y.b = x.a),
reach(employee_id, other) AS (
    SELECT e, e FROM (SELECT unnest([a, b]) AS e FROM acted)
    UNION
    SELECT employee_id, b FROM reach JOIN links ON a = other
)
SELECT employee_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY 1
"""


def _page_rank_step_sql(step: int) -> str:
    return f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT employee_id,
           0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * (
               SELECT coalesce(sum(score), 0) FROM scores_{step}
               WHERE employee_id NOT IN (SELECT user_id FROM shares)
           )) / count(*) OVER () AS score
    FROM employees LEFT JOIN (
        SELECT object_id, sum(score * share) AS inflow
        FROM shares JOIN scores_{step} ON employee_id = user_id GROUP BY 1
    ) ON object_id = employee_id
)"""


CONTACT_INFLUENCE = f"""
WITH {CLEAN_LOG},
shares AS MATERIALIZED (
    SELECT user_id, object_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM log WHERE user_id <> object_id GROUP BY 1, 2
),
employees AS MATERIALIZED (SELECT DISTINCT unnest([user_id, object_id]) AS employee_id FROM shares),
scores_0 AS (SELECT employee_id, 1 / count(*) OVER () AS score FROM employees),
{",".join(map(_page_rank_step_sql, range(20)))}
FROM scores_20
"""
