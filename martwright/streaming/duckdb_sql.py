"""DuckDB reference queries for each streaming job's expected output after processing all input."""

from martwright.plans.activity.duckdb_sql import ROLLING_ACTIVITY_MART, WEEKLY_MEETINGS
from martwright.plans.contacts.duckdb_sql import CLEAN_LOG, WEEKLY_INTERACTION_ROLLUP
from martwright.plans.features.duckdb_sql import ALL_GROUPS_JOIN
from martwright.plans.resumes.duckdb_sql import RESUME_LANGUAGE_FILTER, RESUME_TRIAGE
from martwright.plans.reviews.duckdb_sql import SELECTED_REVIEWS

STREAM_WEEKLY_ROLLUP = f"""
SELECT user_id, object_id, report_dt, num_interactions, num_meetings, num_calls, max_call_dttm
FROM ({WEEKLY_INTERACTION_ROLLUP})
"""

STREAM_ROLLING_ACTIVITY = ROLLING_ACTIVITY_MART

STREAM_LAST_CALL = f"""
WITH {CLEAN_LOG}
SELECT DISTINCT ON (user_id, object_id) user_id, object_id, interaction_id AS last_call_id,
       interaction_dttm AS last_call_dttm, duration_sec AS last_duration_sec,
       (DATE '2025-11-03' - interaction_dttm::DATE)::INT AS days_after_last_call
FROM log WHERE interaction_type = 'call'
ORDER BY user_id, object_id, interaction_dttm DESC, interaction_id DESC
"""

STREAM_LAPSED_PAIRS = f"""
WITH {WEEKLY_MEETINGS}
SELECT user_id, object_id, week AS last_active_dt, week + 35 AS lapsed_dt,
       lead(week) OVER (PARTITION BY user_id, object_id ORDER BY week) AS returned_dt
FROM weekly
QUALIFY lapsed_dt <= DATE '2025-11-02' AND (returned_dt IS NULL OR returned_dt > lapsed_dt)
"""

STREAM_WIDE_FEATURES = f"""
SELECT user_id, object_id, report_dt::DATE AS report_dt, meet_cnt, like_cnt, dept_cnt, task_cnt,
       list_count(
           [features_p12.user_id, features_p3.user_id, features_p4.user_id, features_p5.user_id]
       )::INT AS groups_present
FROM {ALL_GROUPS_JOIN}
"""

STREAM_REVIEW_SELECTION = f"""
WITH {SELECTED_REVIEWS}
SELECT response_id AS review_id, object_id AS course_id, review_dttm FROM selected
"""

STREAM_RESUME_INTAKE = f"""
SELECT date_trunc('hour', fetched_dttm) AS hour_start, count(*) AS downloads,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'english') AS english,
       count(*) FILTER (status = 'error') AS errors
FROM resume_downloads JOIN ({RESUME_TRIAGE}) USING (download_id) GROUP BY 1
"""

STREAM_RESUME_FILTER = RESUME_LANGUAGE_FILTER
