"""Default job parameters, which callers can override."""

from datetime import date

# The job seeker's skills, which postings are matched against.
PROFILE = (
    "python",
    "sql",
    "etl",
    "data-engineering",
    "databricks",
    "apache-spark",
    "data-modeling",
    "data-warehousing",
    "azure",
    "data-governance",
    "git",
    "github",
    "pandas",
    "rest-api",
)

# Job title phrases for the target role and for the roles compared side by side.
ROLE = "Data Engineer"
ROLES = ("Data Engineer", "Analytics Engineer", "Data Platform Engineer")

# Pagination and request settings for the listing service.
PAGE_SIZE = 25
MAX_PAGES = 5
REQUEST_TIMEOUT_SECONDS = 60

# The updated profile used to rebuild reports, and the tables that depend on the profile.
REVISED_PROFILE = ("python", "sql", "git", "pandas")
PROFILE_REPORTS = ("job_matches", "skill_gaps", "recommendations")

# Postings last seen before this UTC date are archived.
EXPIRY_CUTOFF = date(2025, 6, 1)

# Models are trained on postings published before this UTC date and evaluated on the rest.
TRAINING_CUTOFF = date(2026, 3, 1)
