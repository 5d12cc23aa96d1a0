"""Declared schemas of the snapshot tables and the API event log.

Each table is an ordered list of (column, Spark simple type). Readers apply
these schemas instead of inferring, and ``load_snapshots`` checks files
against them.
"""

from __future__ import annotations

STAMPS_BOTH = [("created_at", "timestamp"), ("updated_at", "timestamp")]
STAMP_CREATED = [("created_at", "timestamp")]

TABLES: dict[str, list[tuple[str, str]]] = {
    "industries": [
        ("id", "int"), ("name", "string"), ("description", "string"),
        ("display_order", "int"), ("is_active", "boolean"),
    ] + STAMP_CREATED,
    "skills": [
        ("id", "int"), ("name", "string"), ("category", "string"), ("is_active", "boolean"),
    ] + STAMP_CREATED,
    "users": [
        ("id", "string"), ("email", "string"), ("phone", "string"), ("password_hash", "string"),
        ("role", "string"), ("status", "string"), ("email_verified", "boolean"),
        ("phone_verified", "boolean"), ("preferred_language", "string"),
    ] + STAMPS_BOTH,
    "user_profiles": [
        ("id", "string"), ("user_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("headline", "string"), ("summary", "string"), ("avatar_url", "string"),
        ("resume_url", "string"), ("location", "string"), ("date_of_birth", "date"),
        ("gender", "string"), ("phone", "string"), ("linkedin_url", "string"),
        ("github_url", "string"), ("portfolio_url", "string"),
        ("current_salary", "decimal(12,2)"), ("expected_salary", "decimal(12,2)"),
        ("notice_period_days", "int"), ("is_actively_looking", "boolean"),
        ("total_experience_years", "decimal(4,1)"), ("profile_completion", "int"),
        ("address", "string"), ("city", "string"), ("state", "string"), ("country", "string"),
        ("preferred_job_role", "string"), ("preferred_industry", "string"),
        ("preferred_location", "string"), ("preferred_job_type", "string"),
        ("preferred_work_mode", "string"), ("professional_summary", "string"),
        ("achievements", "string"), ("resume_template", "string"),
    ] + STAMPS_BOTH,
    "companies": [
        ("id", "string"), ("owner_id", "string"), ("name", "string"), ("description", "string"),
        ("website", "string"), ("logo_url", "string"), ("size", "string"),
        ("founded_year", "int"), ("industry_id", "int"), ("location", "string"),
        ("linkedin_url", "string"), ("is_active", "boolean"), ("is_verified", "boolean"),
        ("banner_url", "string"), ("email", "string"), ("hr_contact_number", "string"),
        ("address", "string"), ("landmark", "string"), ("city", "string"), ("state", "string"),
        ("country", "string"), ("postal_code", "string"), ("average_rating", "decimal(3,2)"),
        ("total_reviews", "int"),
    ] + STAMPS_BOTH,
    "jobs": [
        ("id", "string"), ("company_id", "string"), ("title", "string"),
        ("description", "string"), ("requirements", "string"), ("location", "string"),
        ("job_type", "string"), ("is_remote", "boolean"), ("experience_min", "int"),
        ("experience_max", "int"), ("salary_min", "decimal(12,2)"),
        ("salary_max", "decimal(12,2)"), ("salary_currency", "string"), ("industry_id", "int"),
        ("category_id", "int"), ("openings", "int"), ("status", "string"),
        ("is_featured", "boolean"), ("views", "bigint"), ("expires_at", "timestamp"),
    ] + STAMPS_BOTH,
    "job_applications": [
        ("id", "string"), ("candidate_id", "string"), ("job_id", "string"), ("status", "string"),
        ("cover_letter", "string"), ("employer_note", "string"), ("applied_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
    "company_reviews": [
        ("id", "string"), ("company_id", "string"), ("user_id", "string"),
        ("overall_rating", "int"), ("work_culture", "int"), ("salary_benefits", "int"),
        ("career_growth", "int"), ("management", "int"), ("work_life_balance", "int"),
        ("interview_experience", "int"), ("review_text", "string"),
        ("employer_response", "string"), ("employer_responded_at", "timestamp"),
        ("status", "string"),
    ] + STAMPS_BOTH,
    "candidate_skills": [
        ("id", "string"), ("user_id", "string"), ("skill_id", "int"),
        ("proficiency_level", "string"), ("years_of_experience", "decimal(4,1)"),
    ] + STAMP_CREATED,
    "candidate_experience": [
        ("id", "string"), ("user_id", "string"), ("candidate_id", "string"),
        ("company_name", "string"), ("job_title", "string"), ("location", "string"),
        ("start_date", "date"), ("end_date", "date"), ("is_current", "boolean"),
        ("is_currently_working", "boolean"), ("description", "string"),
        ("employment_type", "string"), ("responsibilities", "string"),
        ("skills_used", "string"),
    ] + STAMPS_BOTH,
    "payment_orders": [
        ("id", "string"), ("user_id", "string"), ("order_id", "string"), ("gateway", "string"),
        ("gateway_order_id", "string"), ("gateway_txn_id", "string"),
        ("gateway_status", "string"), ("amount", "decimal(12,2)"), ("currency", "string"),
        ("status", "string"), ("plan_id", "string"), ("credits", "int"),
        ("description", "string"),
    ] + STAMPS_BOTH,
    "api_events": [
        ("seq", "bigint"), ("received_at", "timestamp"), ("sent_at", "timestamp"),
        ("kind", "string"), ("actor_id", "string"), ("target_id", "string"),
        ("gateway", "string"), ("body", "map<string,string>"),
    ],
    "section_events": [
        ("seq", "bigint"), ("received_at", "timestamp"), ("section", "string"), ("op", "string"),
        ("actor_id", "string"), ("target_id", "string"), ("body", "map<string,string>"),
    ],
    "job_categories": [
        ("id", "int"), ("name", "string"), ("description", "string"), ("display_order", "int"),
        ("is_active", "boolean"), ("created_at", "timestamp"),
    ],
    "candidate_education": [
        ("id", "string"), ("user_id", "string"), ("candidate_id", "string"),
        ("institution", "string"), ("institution_name", "string"), ("degree", "string"),
        ("field_of_study", "string"), ("highest_qualification", "string"),
        ("university_college", "string"), ("start_year", "int"), ("end_year", "int"),
        ("passing_year", "int"), ("start_date", "date"), ("end_date", "date"),
        ("is_current", "boolean"), ("is_currently_studying", "boolean"), ("grade", "string"),
        ("percentage_cgpa", "string"), ("grade_percentage", "decimal(5,2)"),
        ("created_at", "timestamp"),
    ],
    "resume_entries": [
        ("id", "string"), ("section", "string"), ("user_id", "string"),
        ("candidate_id", "string"), ("name", "string"), ("certification_name", "string"),
        ("issuing_organization", "string"), ("issue_date", "date"), ("expiry_date", "date"),
        ("credential_url", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
        ("language", "string"), ("proficiency_level", "string"), ("project_name", "string"),
        ("description", "string"), ("technologies_used", "string"), ("project_url", "string"),
    ],
}

# The eleven snapshot tables; api_events is the append-only log.
SNAPSHOT_TABLES = [
    "users", "user_profiles", "industries", "skills", "companies", "jobs",
    "job_applications", "company_reviews", "candidate_skills", "candidate_experience",
    "payment_orders",
]


def ddl(table: str) -> str:
    """Spark DDL string of a table's declared schema."""
    return ", ".join(f"`{name}` {kind}" for name, kind in TABLES[table])


def columns(table: str) -> list[str]:
    return [name for name, _ in TABLES[table]]
