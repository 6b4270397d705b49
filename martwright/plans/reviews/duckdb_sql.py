"""DuckDB SQL equivalents of the review queries, using the default run date."""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, or null if it does not round-trip."""
    parsed = f"try_cast({column} AS TIMESTAMP)"
    formatted = (
        f"strftime({parsed}, '%Y-%m-%d'), strftime({parsed}, '%Y-%m-%d %H:%M:%S')"
    )
    return f"CASE WHEN {column} IN ({formatted}) AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END"


DATED_REVIEWS = f"""
dated AS (
    SELECT *, {parse_timestamp_sql("response_date")} AS review_dttm,
           object_id IS NOT NULL AND length(comment) >= 7 AS usable,
           length(comment) >= 50 AS meaningful
    FROM course_reviews
)"""

_NEWEST_FIRST = "ORDER BY review_dttm DESC NULLS LAST, response_id DESC"


def _ranked_reviews_sql(run_date: str = "2025-11-03", predicate: str = "true") -> str:
    return f"""
    SELECT *, row_number() OVER newest AS rn,
           if(meaningful, count(*) FILTER (meaningful) OVER newest, 0) AS rn_2,
           count(*) OVER course AS n_usable,
           count(*) FILTER (meaningful) OVER course AS n_meaningful,
           count(*) FILTER (meaningful AND recent) OVER course AS n_recent
    FROM (
        SELECT *, coalesce(review_dttm >= DATE '{run_date}' - 150, false) AS recent
        FROM dated WHERE usable AND ({predicate})
    )
    WINDOW course AS (PARTITION BY object_id), newest AS (PARTITION BY object_id {_NEWEST_FIRST})"""


def _selected_reviews_sql(run_date: str = "2025-11-03", predicate: str = "true") -> str:
    return f"""
    SELECT * FROM ({_ranked_reviews_sql(run_date, predicate)}) JOIN course_catalog USING (object_id)
    WHERE n_meaningful >= 10 AND (recent OR n_recent < 10) AND rn_2 <= 500"""


def _snapshot(run_date: str) -> str:
    return _selected_reviews_sql(
        run_date, f"review_dttm IS NULL OR review_dttm < DATE '{run_date}'"
    )


SELECTED_REVIEWS = f"{DATED_REVIEWS}, selected AS ({_selected_reviews_sql()})"

# Omits the load timestamp, which differs between runs.
COURSE_REVIEW_MART = f"""
WITH {SELECTED_REVIEWS}
FROM (
    SELECT response_id, review_dttm, object_id, catalog, learning_status, object_name, category,
           competence, description_block, plus_tag, minus_tag,
           try_cast(rating::VARCHAR AS DECIMAL(28, 6)), event_form, event_id, event_name,
           {parse_timestamp_sql("event_start_date")}, {parse_timestamp_sql("event_finish_date")},
           person_fullname, person_id, comment, general_impression, practical_applicability,
           negative_tags, positive_tags, recomend, likes, dislikes, year(review_dttm)::INT
    FROM selected
) mart(
    review_id, review_dttm, course_id, course_type, course_status, course_nm, course_category_nm,
    course_competence_info, course_desc, course_sum_positive_tags_info,
    course_sum_negative_tags_info, course_rating_nval, event_form_nm, event_id, event_nm,
    event_start_dttm, event_finish_dttm, employee_full_name, employee_id, course_review_info,
    course_impression_nval, course_applicability_nval, review_negative_tags_info,
    review_positive_tags_info, recommend_info, review_like_cnt, review_dislike_cnt, review_year
)
"""

COURSE_REVIEW_MONTHLY_REFRESH = f"""
WITH {DATED_REVIEWS},
both_runs AS (
    SELECT *, 'removed' AS if_alone FROM ({_snapshot("2025-10-01")})
    UNION ALL
    SELECT *, 'added' FROM ({_snapshot("2025-11-03")})
)
SELECT response_id AS review_id, object_id AS course_id, year(review_dttm)::INT AS review_year,
       if(count(*) = 2, 'kept', min(if_alone)) AS change
FROM both_runs GROUP BY 1, 2, 3
"""

REVIEW_PROFILE = f"""
WITH {DATED_REVIEWS}
SELECT s.*, r.rn, r.rn_2, r.n_usable AS total_responses,
       r.meaningful::TINYINT AS is_meaningful_review, length(s.comment)::INT AS comment_length
FROM course_reviews s JOIN ({_ranked_reviews_sql()}) r ON r.response_id = s.response_id
"""

REVIEW_SELECTION_FLAGS = f"""
WITH {DATED_REVIEWS}
SELECT response_id, object_id, meaningful::TINYINT AS is_meaningful_review, rn_2,
       (recent AND rn_2 <= 500)::TINYINT AS include_flag, n_meaningful AS total_meaningful_review,
       greatest(include_flag, (n_recent < 10)::TINYINT) AS final_include_flag
FROM ({_ranked_reviews_sql()}) WHERE n_usable >= 10
"""

LATEST_REVIEWS_PER_COURSE = f"""
WITH {DATED_REVIEWS}
SELECT response_id, object_id, review_dttm, comment, rn_2 FROM ({_ranked_reviews_sql()}) WHERE rn_2 <= 500
"""

REVIEW_EXCLUSION_REASONS = f"""
WITH {DATED_REVIEWS}
SELECT d.response_id, d.object_id,
       CASE WHEN d.object_id IS NULL THEN 'no_course'
            WHEN d.comment IS NULL THEN 'no_comment'
            WHEN NOT d.usable THEN 'too_short'
            WHEN d.object_id NOT IN (SELECT object_id FROM course_catalog) THEN 'not_in_catalog'
            WHEN n_meaningful < 10 THEN 'small_course'
            WHEN NOT recent AND n_recent >= 10 THEN 'too_old'
            WHEN rn_2 > 500 THEN 'over_cap'
            ELSE 'selected' END AS outcome
FROM dated d LEFT JOIN ({_ranked_reviews_sql()}) r ON r.response_id = d.response_id
"""

COURSE_SELECTION_SUMMARY = f"""
WITH {SELECTED_REVIEWS},
courses AS (SELECT object_id FROM course_catalog UNION SELECT object_id FROM course_reviews),
sizes AS (SELECT DISTINCT object_id, n_usable, n_meaningful, n_recent FROM ({_ranked_reviews_sql()})),
kept AS (SELECT object_id, count(*) AS n_selected FROM selected GROUP BY 1)
SELECT object_id AS course_id, coalesce(n_usable, 0) AS usable_reviews,
       coalesce(n_meaningful, 0) AS meaningful_reviews,
       coalesce(n_recent, 0) AS recent_meaningful_reviews,
       coalesce(n_selected, 0) AS selected_reviews,
       CASE WHEN object_id NOT IN (SELECT object_id FROM course_catalog) THEN 'not_in_catalog'
            WHEN meaningful_reviews < 10 THEN 'too_few'
            WHEN recent_meaningful_reviews < 10 THEN 'fallback'
            ELSE 'recent' END AS outcome
FROM courses LEFT JOIN sizes USING (object_id) LEFT JOIN kept USING (object_id)
WHERE object_id IS NOT NULL
"""

REVIEW_SELECTION_BACKFILL = f"""
WITH {DATED_REVIEWS},
runs AS (
    SELECT unnest(generate_series(DATE '2020-03-01', DATE '2025-11-01', INTERVAL 1 MONTH))::DATE
               AS run_dt
),
seen AS (
    SELECT run_dt, object_id, meaningful, review_dttm >= run_dt - 150 AS recent
    FROM dated SEMI JOIN course_catalog USING (object_id) JOIN runs ON review_dttm < run_dt
    WHERE usable
)
SELECT run_dt, object_id AS course_id, count(*) FILTER (meaningful) AS meaningful_reviews,
       count(*) FILTER (meaningful AND recent) AS recent_meaningful_reviews,
       recent_meaningful_reviews < 10 AS is_fallback,
       if(is_fallback,
          least(meaningful_reviews, 500) + count(*) FILTER (NOT meaningful),
          least(recent_meaningful_reviews, 500) + count(*) FILTER (NOT meaningful AND recent)
       ) AS selected_reviews
FROM seen GROUP BY 1, 2 HAVING meaningful_reviews >= 10
"""

REVIEW_POLICY_COMPARISON = f"""
WITH {DATED_REVIEWS},
policies AS (
    SELECT *, unnest([5, 10, 20]) AS min_reviews
    FROM (SELECT *, unnest([100, 500, 1000]) AS cap
          FROM (SELECT unnest([90, 150, 365]) AS lookback_days))
),
judged AS (
    SELECT p.*, object_id, meaningful, review_dttm >= DATE '2025-11-03' - lookback_days AS recent
    FROM policies p LEFT JOIN (FROM dated SEMI JOIN course_catalog USING (object_id)) ON usable
),
courses AS (
    SELECT lookback_days, cap, min_reviews, object_id,
           count(*) FILTER (meaningful) >= min_reviews AS counted,
           count(*) FILTER (meaningful AND recent) < min_reviews AS fallback,
           if(fallback,
              least(count(*) FILTER (meaningful), cap) + count(*) FILTER (NOT meaningful),
              least(count(*) FILTER (meaningful AND recent), cap)
                  + count(*) FILTER (NOT meaningful AND recent)
           ) AS kept
    FROM judged GROUP BY 1, 2, 3, 4
)
SELECT lookback_days, cap, min_reviews, count(*) FILTER (counted) AS courses,
       count(*) FILTER (counted AND fallback) AS fallback_courses,
       coalesce(sum(kept) FILTER (counted), 0)::BIGINT AS selected_reviews
FROM courses GROUP BY 1, 2, 3
"""

_RECORD_COLUMNS = f"""
       object_name AS course_nm, description_block AS course_desc, count(*) AS review_count,
       max(review_dttm) AS newest_review_dttm,
       list(response_id {_NEWEST_FIRST}) AS review_ids, list(comment {_NEWEST_FIRST}) AS comments"""

COURSE_MODEL_INPUT = f"""
WITH {SELECTED_REVIEWS}
SELECT object_id AS course_id, {_RECORD_COLUMNS} FROM selected GROUP BY ALL
"""

COURSE_MODEL_INPUT_PAGES = f"""
WITH {SELECTED_REVIEWS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY object_id {_NEWEST_FIRST}) AS place FROM selected
)
SELECT object_id AS course_id, ((place + 199) // 200)::INT AS page_no, {_RECORD_COLUMNS}
FROM placed GROUP BY ALL
"""

COURSE_SCORE_SUMMARY = f"""
WITH {SELECTED_REVIEWS},
scores AS (
    SELECT object_id, response_id IN (SELECT response_id FROM selected) AS kept,
           if(general_impression BETWEEN 1 AND 5, general_impression, NULL) AS impression,
           if(practical_applicability BETWEEN 1 AND 5, practical_applicability, NULL) AS practical
    FROM course_reviews
)
SELECT object_id AS course_id, count(*) AS all_reviews, count(*) FILTER (kept) AS selected_reviews,
       avg(impression) AS all_impression, avg(impression) FILTER (kept) AS selected_impression,
       avg(practical) AS all_applicability, avg(practical) FILTER (kept) AS selected_applicability
FROM scores GROUP BY 1 HAVING bool_or(kept)
"""

COURSE_TAG_TOTALS = """
WITH pieces AS (
    SELECT response_id, object_id, 'positive' AS polarity,
           unnest(string_split(positive_tags, ';')) AS piece
    FROM course_reviews
    UNION ALL
    SELECT response_id, object_id, 'negative', unnest(string_split(negative_tags, ';'))
    FROM course_reviews
),
totals AS (
    SELECT object_id AS course_id, polarity, lower(trim(piece, ' ')) AS tag,
           count(DISTINCT response_id) AS reviews
    FROM pieces WHERE object_id IS NOT NULL AND trim(piece, ' ') <> '' GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY course_id, polarity ORDER BY reviews DESC, tag))::INT
              AS tag_rank
FROM totals
"""
