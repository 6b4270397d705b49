"""DuckDB SQL equivalents of the resume queries."""

_JOB_JSON_SCHEMA = """{
    "start": "VARCHAR", "end": "VARCHAR", "company": "VARCHAR", "company_id": "VARCHAR",
    "industry": "VARCHAR", "industries": ["VARCHAR"], "area": "VARCHAR", "company_url": "VARCHAR",
    "employer": {"id": "VARCHAR", "name": "VARCHAR", "url": "VARCHAR",
                 "alternate_url": "VARCHAR", "logo_urls": "VARCHAR"},
    "position": "VARCHAR", "description": "VARCHAR"}"""

_FULL_TEXT = """coalesce(array_to_string(list_filter(
    list_concat([title], flatten([[job.position, job.description] FOR job IN experience])),
    lambda part: part <> ''), ' '), '')"""


def _letter_counts_sql(expr: str) -> str:
    return f"""
    len(regexp_extract_all(lower({expr}), '[a-z]')) AS latin,
    len(regexp_extract_all(lower({expr}), '[а-яё]')) AS cyrillic"""


IS_ENGLISH = "(latin > 0 AND latin >= 4 * cyrillic)"
_LANG = f"CASE WHEN latin + cyrillic = 0 THEN 'unknown' WHEN {IS_ENGLISH} THEN 'eng' ELSE 'rus' END"
_IS_RESTRICTED_VACANCY = "vacancy_code IN (1003, 1004, 10012)"

READABLE_DOWNLOADS = f"""
documents AS (
    SELECT download_id, fetched_dttm, if(json_valid(payload), payload, NULL)::JSON AS doc
    FROM resume_downloads
),
parsed AS (
    SELECT download_id, fetched_dttm, doc ->> 'id' AS id, doc ->> 'last_name' AS last_name,
           doc ->> 'first_name' AS first_name, doc ->> 'middle_name' AS middle_name,
           doc ->> 'title' AS title,
           json_transform(doc -> 'experience', '[{_JOB_JSON_SCHEMA}]') AS experience
    FROM documents
    WHERE json_type(doc, '$.id') = 'VARCHAR'
      AND coalesce(json_type(doc, '$.experience'), 'NULL') IN ('NULL', 'ARRAY')
      AND list_has_all(['OBJECT'], json_type(doc, '$.experience[*]'))
),
readable AS (SELECT *, {_letter_counts_sql(_FULL_TEXT)} FROM parsed)"""

_VALID_HITS = """
hits AS (
    SELECT * REPLACE (owner_id::BIGINT AS owner_id, area_id::BIGINT AS area_id)
    FROM (SELECT DISTINCT * FROM search_hits)
    WHERE owner_id SIMILAR TO '[0-9]{1,18}' AND area_id SIMILAR TO '[0-9]{1,18}'
)"""

_SEARCH_CTES = f"""{READABLE_DOWNLOADS}, {_VALID_HITS},
english AS (SELECT DISTINCT id FROM readable WHERE {IS_ENGLISH})"""

_VERSIONS = f"""
versions AS (SELECT DISTINCT ON (id, saved_dttm) *, {_letter_counts_sql(_FULL_TEXT)} FROM resumes)"""

_JOB_LISTS = """
    [job.start FOR job IN experience] AS job_start,
    [job."end" FOR job IN experience] AS job_end,
    [job.company FOR job IN experience] AS job_company,
    [job.company_id FOR job IN experience] AS job_company_id,
    [job.industry FOR job IN experience] AS job_industry,
    [if(job.industries IS NULL, NULL, coalesce(array_to_string(job.industries, ';'), ''))
        FOR job IN experience] AS job_industries,
    [job.area FOR job IN experience] AS job_area,
    [job.company_url FOR job IN experience] AS job_company_url,
    [job.position FOR job IN experience] AS job_position,
    [job.description FOR job IN experience] AS job_description,
    [job.employer.id FOR job IN experience] AS employer_id,
    [job.employer.name FOR job IN experience] AS employer_name,
    [job.employer.url FOR job IN experience] AS employer_url,
    [job.employer.alternate_url FOR job IN experience] AS employer_alternate_url,
    [job.employer.logo_urls FOR job IN experience] AS employer_logo_urls"""

SEARCH_HITS_LOAD = f"WITH {_VALID_HITS} FROM hits"

RESUME_LANGUAGE_FILTER = f"""
WITH {_SEARCH_CTES}
FROM hits
EXCEPT ALL
FROM hits WHERE {_IS_RESTRICTED_VACANCY} AND resume_id IN (FROM english)
"""

RESUME_LOAD = (
    f"WITH {READABLE_DOWNLOADS} SELECT * EXCLUDE (experience), {_JOB_LISTS} FROM parsed"
)

RESUME_STORE_UPSERT = f"""
WITH {READABLE_DOWNLOADS},
versions AS (
    SELECT * RENAME (fetched_dttm AS version_dttm) FROM parsed
    UNION ALL BY NAME
    SELECT * RENAME (saved_dttm AS version_dttm) FROM resumes
)
SELECT DISTINCT ON (id) id, last_name, first_name, middle_name, title, {_JOB_LISTS}, version_dttm,
       CASE WHEN download_id IS NULL THEN 'unchanged'
            WHEN id IN (SELECT id FROM resumes) THEN 'updated' ELSE 'inserted' END AS action
FROM versions ORDER BY id, version_dttm DESC, download_id DESC NULLS LAST
"""

RESUME_TRIAGE = f"""
WITH {READABLE_DOWNLOADS}
SELECT download_id, id AS resume_id,
       CASE WHEN id IS NULL THEN 'error' WHEN {IS_ENGLISH} THEN 'english' ELSE 'accepted' END
           AS status
FROM resume_downloads LEFT JOIN readable USING (download_id)
"""

RESUMES_TO_FETCH = f"""
WITH {READABLE_DOWNLOADS}
SELECT resume_id, min(url) AS url, count(DISTINCT vacancy_code) AS vacancies,
       (SELECT max(saved_dttm) FROM resumes WHERE id = resume_id) AS last_saved_dttm
FROM search_hits
WHERE resume_id IS NOT NULL AND resume_id NOT IN (SELECT id FROM parsed)
GROUP BY resume_id
"""

EXCLUDED_SEARCH_HITS = f"""
WITH {_SEARCH_CTES}
SELECT *, (SELECT max(latin / nullif(latin + cyrillic, 0)) FROM readable WHERE id = resume_id)
              AS latin_share
FROM hits WHERE {_IS_RESTRICTED_VACANCY} AND resume_id IN (FROM english)
"""

VACANCY_LANGUAGE_SUMMARY = f"""
WITH {_SEARCH_CTES}
SELECT vacancy_code, count(*) AS hits, count(DISTINCT resume_id) AS found_resumes,
       count(DISTINCT resume_id) FILTER (resume_id NOT IN (SELECT id FROM parsed))
           AS unread_resumes,
       count(DISTINCT resume_id) FILTER (resume_id IN (FROM english)) AS english_resumes,
       count(DISTINCT resume_id) FILTER (
           ({_IS_RESTRICTED_VACANCY} AND resume_id IN (FROM english)) IS NOT TRUE
       ) AS kept_resumes
FROM hits GROUP BY vacancy_code
"""

VACANCY_CANDIDATES = f"""
WITH {_SEARCH_CTES}
SELECT DISTINCT ON (vacancy_code, resume_id) vacancy_code, resume_id, download_id, title,
       coalesce(len(experience), 0)::INT AS job_count, experience[1].position AS first_position
FROM hits JOIN parsed ON id = resume_id
WHERE vacancy_code IS NOT NULL AND NOT ({_IS_RESTRICTED_VACANCY} AND resume_id IN (FROM english))
ORDER BY vacancy_code, resume_id, fetched_dttm DESC, download_id DESC
"""

RESUME_TEXT = rf"""
SELECT id, saved_dttm, full_text, full_text SIMILAR TO '[\t-\r\x{{85}}\p{{Z}}]*' AS is_blank
FROM (SELECT *, {_FULL_TEXT} AS full_text FROM resumes)
"""

RESUME_ALPHABET_PROFILE = f"""
WITH {_VERSIONS}
SELECT id, saved_dttm, cyrillic AS cyrillic_letters, latin AS latin_letters,
       cyrillic + latin AS total_letters, cyrillic / nullif(total_letters, 0) AS cyrillic_share,
       latin / nullif(total_letters, 0) AS latin_share, {_LANG} AS lang
FROM versions
"""

RESUME_LANGUAGE_BY_MAJORITY = f"""
WITH {_VERSIONS}
SELECT id, saved_dttm, ['rus', 'unknown', 'eng'][sign(latin - cyrillic) + 2] AS lang,
       latin > cyrillic AS is_english,
       latin > cyrillic AND NOT {IS_ENGLISH} AS english_by_majority_only
FROM versions
"""

ENGLISH_RESUME_IDS = (
    f"WITH {_VERSIONS} SELECT DISTINCT id FROM versions WHERE {IS_ENGLISH}"
)

RESUME_JOB_ENTRIES = f"""
WITH {_VERSIONS},
jobs AS (
    SELECT id, saved_dttm, generate_subscripts(experience, 1)::INT AS job_no,
           unnest(experience) AS job
    FROM versions
),
counted AS (
    SELECT *, try_cast(job.start AS DATE) AS began, try_cast(job."end" AS DATE) AS ended,
           {_letter_counts_sql("concat(job.position, ' ', job.description)")}
    FROM jobs
)
SELECT id, saved_dttm, job_no, job.company AS company, job.employer.id AS employer_id,
       job.position AS position, if(began::VARCHAR = job.start, began, NULL) AS start_dt,
       if(ended::VARCHAR = job."end", ended, NULL) AS end_dt, {_LANG} AS lang
FROM counted
"""

LANGUAGE_THRESHOLD_SWEEP = f"""
WITH {_VERSIONS},
judged AS (
    SELECT pct::INT AS threshold_pct, checked_lang = 'en' AS english,
           latin + cyrillic > 0 AND 100 * latin >= pct * (latin + cyrillic) AS flagged
    FROM generate_series(50, 100, 5) thresholds(pct) LEFT JOIN versions ON checked_lang IS NOT NULL
)
SELECT threshold_pct, count(*) FILTER (flagged AND english) AS true_positives,
       count(*) FILTER (flagged AND NOT english) AS false_positives,
       count(*) FILTER (NOT flagged AND english) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT english) AS true_negatives,
       avg(english::INT) FILTER (flagged) AS precision, avg(flagged::INT) FILTER (english) AS recall
FROM judged GROUP BY 1
"""


def _parse_date_sql(expr: str) -> str:
    is_well_formed = (
        f"{expr} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND {expr} >= '0001'"
    )
    return f"if({is_well_formed}, try_cast({expr} AS DATE), NULL)"


CANDIDATE_EXPERIENCE = f"""
WITH newest AS (SELECT DISTINCT ON (id) * FROM resumes ORDER BY id, saved_dttm DESC),
dated AS (
    SELECT id, saved_dttm, {_parse_date_sql("job.start")} AS began, {_parse_date_sql('job."end"')} AS ended
    FROM (SELECT id, saved_dttm, unnest(experience) AS job FROM newest)
    WHERE began IS NOT NULL AND (job."end" IS NULL OR ended >= began)
),
worked AS (
    SELECT DISTINCT id, began + unnest(range(least(ended, saved_dttm::DATE) - began))::INT AS dt
    FROM dated
),
careers AS (
    SELECT id, count(*) AS total, min(dt) AS first_work_dt, max(dt) AS last_work_dt,
           coalesce(max(rest), 0)::INT AS longest_break_days
    FROM (SELECT *, dt - lag(dt) OVER (PARTITION BY id ORDER BY dt) - 1 AS rest FROM worked)
    GROUP BY id
)
SELECT id, saved_dttm, coalesce(len(experience), 0)::INT AS job_count,
       (job_count - coalesce(jobs, 0))::INT AS undated_jobs,
       coalesce(total, 0)::INT AS experience_days, first_work_dt, last_work_dt, longest_break_days
FROM newest
LEFT JOIN careers USING (id)
LEFT JOIN (SELECT id, count(*) AS jobs FROM dated GROUP BY id) USING (id)
"""
