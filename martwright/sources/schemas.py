"""Schema definitions for the input tables."""

from martwright.sources.layout import Field

PAIR_KEY = ("user_id", "object_id")
PAIR_WEEK_KEY = (*PAIR_KEY, "report_dt")

PAIR_FIELDS = (
    Field("user_id", "bigint", "Employee who acted"),
    Field("object_id", "bigint", "Colleague on the other side"),
)
REPORT_DT = Field("report_dt", "date", "Sunday that ends the report week")

INTERACTIONS = (
    Field(
        "interaction_id", "bigint", "Interaction; a repeated id is a repeated delivery"
    ),
    *PAIR_FIELDS,
    Field("interaction_type", "string", "Kind of contact, such as meeting or call"),
    Field("interaction_dttm", "timestamp_ntz", "When the contact took place"),
    Field("duration_sec", "int", "Length of a call or meeting in seconds"),
    Field("loaded_dttm", "timestamp_ntz", "Load that first brought the row"),
)

MEETINGS = (
    *PAIR_FIELDS,
    REPORT_DT,
    Field("num_meetings", "int", "Meetings in the week; negative for cancellations"),
    Field("loaded_dt", "date", "Load that brought the row"),
)

WEEKLY_CALLS = (
    *PAIR_FIELDS,
    REPORT_DT,
    Field("max_call_dttm", "timestamp_ntz", "Latest call reported in the week"),
)

# Feature group columns are named <channel>_<measure>, e.g. meet_cnt_lm.
_BASIC_MEASURES = (
    Field("cnt", "int", "contacts this week"),
    Field("cnt_lm", "bigint", "contacts in the last month"),
    Field("share", "double", "share of the employee's activity"),
)
FEATURE_MEASURES = (
    *_BASIC_MEASURES,
    Field("in_cnt", "int", "incoming contacts this week"),
    Field("days", "int", "active days this week"),
    Field("minutes", "int", "minutes spent this week"),
    Field("flag", "tinyint", "1 if active outside office hours"),
)
_FEATURE_KEY = (*PAIR_FIELDS, REPORT_DT._replace(type="timestamp_ntz"))
WEEK_NUM = Field("week_num", "int", "Number of the week since the mart began, from 1")


def _build_attribute_fields(
    channels: tuple[str, ...], measures: tuple[Field, ...]
) -> tuple[Field, ...]:
    return tuple(
        Field(f"{channel}_{name}", dtype, f"Channel {channel}: {comment}")
        for channel in channels
        for name, dtype, comment in measures
    )


FEATURE_ATTRIBUTES = {
    "features_p12": _build_attribute_fields(
        ("meet", "call", "chat", "mail"), FEATURE_MEASURES
    ),
    "features_p3": _build_attribute_fields(
        ("like", "reply", "thanks", "mention"), FEATURE_MEASURES
    ),
    "features_p4": _build_attribute_fields(
        ("dept", "project", "training", "club"), _BASIC_MEASURES
    ),
    "features_p5": _build_attribute_fields(
        ("task", "doc", "ticket", "approval"), FEATURE_MEASURES
    ),
}
FEATURE_GROUPS = tuple(FEATURE_ATTRIBUTES)

COURSE_REVIEWS = (
    Field("response_id", "bigint", "Review"),
    Field(
        "response_date", "string", "When the review was written, as the portal sent it"
    ),
    Field("object_id", "bigint", "Course"),
    Field("event_form", "string", "Format of the session attended"),
    Field("event_id", "bigint", "Session attended"),
    Field("event_name", "string", "Name of the session"),
    Field("event_start_date", "string", "Start of the session, as the portal sent it"),
    Field("event_finish_date", "string", "End of the session, as the portal sent it"),
    Field("person_fullname", "string", "Author's name; null if anonymous"),
    Field("person_id", "bigint", "Author's id on the learning portal"),
    Field("comment", "string", "Text of the review"),
    Field("general_impression", "int", "Overall score from 1 to 5"),
    Field("practical_applicability", "int", "Score for practical use from 1 to 5"),
    Field("negative_tags", "string", "Negative tags, separated by semicolons"),
    Field("positive_tags", "string", "Positive tags, separated by semicolons"),
    Field("recomend", "string", "Recommendation from 0 to 10, sometimes with words"),
    Field("likes", "int", "Votes for the review"),
    Field("dislikes", "int", "Votes against the review"),
)

COURSE_CATALOG = (
    Field("object_id", "bigint", "Course"),
    Field("catalog", "string", "Kind of course"),
    Field("learning_status", "string", "Whether the course is open or retired"),
    Field("object_name", "string", "Name of the course"),
    Field("category", "string", "Category of the course"),
    Field("competence", "string", "Skills that the course teaches"),
    Field("description_block", "string", "Description on the portal"),
    Field("plus_tag", "string", "The portal's own counts of positive tags"),
    Field("minus_tag", "string", "The portal's own counts of negative tags"),
    Field("rating", "double", "Rating on the portal, up to 5"),
)

SEARCH_HITS = (
    Field("resume_id", "string", "Resume that the search found"),
    Field("owner_id", "string", "Candidate"),
    Field("url", "string", "Link to the resume"),
    Field("url_w_contacts", "string", "Link to the resume with contact details"),
    Field("vacancy_code", "bigint", "Vacancy whose search found the resume"),
    Field("search_status", "string", "Whether the candidate is looking for work"),
    Field("area_id", "string", "Region"),
)

RESUME_DOWNLOADS = (
    Field("download_id", "bigint", "Download, numbered in order of arrival"),
    Field("fetched_dttm", "timestamp_ntz", "When the resume was downloaded"),
    Field("payload", "string", "The answer as received, normally a JSON object"),
)

_EMPLOYER_TYPE = (
    "struct<id:string,name:string,url:string,alternate_url:string,logo_urls:string>"
)
_JOB_TYPE = (
    "struct<`start`:string,`end`:string,company:string,company_id:string,industry:string,"
    f"industries:array<string>,area:string,company_url:string,employer:{_EMPLOYER_TYPE},"
    "position:string,description:string>"
)
RESUME_FIELDS = (
    Field("id", "string", "Resume"),
    Field("last_name", "string", "Candidate's last name"),
    Field("first_name", "string", "Candidate's first name"),
    Field("middle_name", "string", "Candidate's middle name"),
    Field("title", "string", "Job wanted"),
    Field("experience", f"array<{_JOB_TYPE}>", "Jobs held, in the order listed"),
)

RESUMES = (
    *RESUME_FIELDS,
    Field("saved_dttm", "timestamp_ntz", "When this version was stored"),
    Field("checked_lang", "string", "Language according to a recruiter, if checked"),
)

INPUT_SCHEMAS = {
    "interactions": INTERACTIONS,
    "meetings": MEETINGS,
    "weekly_calls": WEEKLY_CALLS,
    "features_p12": (*_FEATURE_KEY, WEEK_NUM, *FEATURE_ATTRIBUTES["features_p12"]),
    "features_p3": (*_FEATURE_KEY, *FEATURE_ATTRIBUTES["features_p3"]),
    "features_p4": (*_FEATURE_KEY, *FEATURE_ATTRIBUTES["features_p4"]),
    "features_p5": (*_FEATURE_KEY, *FEATURE_ATTRIBUTES["features_p5"]),
    "course_reviews": COURSE_REVIEWS,
    "course_catalog": COURSE_CATALOG,
    "search_hits": SEARCH_HITS,
    "resume_downloads": RESUME_DOWNLOADS,
    "resumes": RESUMES,
}
