"""Create, update and delete requests for a candidate's resume sections
(experience, education, certifications, languages, projects).

Whether a request counts depends on the rows that earlier requests left: a row can
only be changed by its owner while it exists, an id can be taken once, and a user
has each language once.  No row or user is replayed on its own for that.  All
requests are first taken to count, and then judged together against what the
others leave before them, until no verdict changes.  A verdict depends on earlier
requests alone, so what is stable equals a replay one by one; a few passes are
enough unless verdicts hang on each other in long chains.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.ordering import before_each
from hirelake.functions.values import as_bool, as_date, as_int, body
from hirelake.plans.outputs import materialize, write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import distinct_events


class Section(NamedTuple):
    """Where a section's rows are stored, the column that names a row, and the fields
    that a request replaces."""
    table: str
    name: str
    fields: list[str]


SECTIONS = {
    "experience": Section("candidate_experience", "company_name", [
        "company_name", "job_title", "employment_type", "location", "start_date", "end_date", "is_current",
        "description", "responsibilities", "skills_used"]),
    "education": Section("candidate_education", "institution", [
        "institution", "university_college", "degree", "highest_qualification", "field_of_study", "start_year",
        "end_year", "passing_year", "is_current", "grade", "percentage_cgpa"]),
    "certifications": Section("resume_entries", "name", [
        "name", "issuing_organization", "issue_date", "expiry_date", "credential_url"]),
    "languages": Section("resume_entries", "language", ["language", "proficiency_level"]),
    "projects": Section("resume_entries", "project_name", [
        "project_name", "description", "technologies_used", "project_url"]),
}
# Education fields that are taken from another one where they are empty.
OTHER_SPELLING = {
    "institution": "university_college", "university_college": "institution", "end_year": "passing_year",
    "passing_year": "end_year", "grade": "percentage_cgpa", "percentage_cgpa": "grade", "degree": "highest_qualification"}
# The only text kept as it is, empty or not, is that of these sections' other fields.
KEEPS_EMPTY_TEXT = {"experience", "education"}


def field_value(section: str, field: str) -> Column:
    """A section's field as a request's body gives it, typed; unusable text is NULL."""
    text = body(field)
    if section == "education" and field in OTHER_SPELLING:
        text = F.coalesce(F.nullif(text, F.lit("")), F.nullif(body(OTHER_SPELLING[field]), F.lit("")))
    elif section not in KEEPS_EMPTY_TEXT:
        text = F.nullif(text, F.lit(""))
    typed = {"date": as_date, "year": as_int, "current": as_bool}.get(field.rsplit("_", 1)[-1])
    return typed(text) if typed else text


SECTION_TABLES = ["candidate_experience", "candidate_education", "resume_entries"]


def _by_section(values: dict[str, Column | str]) -> Column:
    """The value for a row's ``section``; NULL for other sections."""
    return F.coalesce(*[F.when(F.col("section") == name, value) for name, value in values.items()])


def section_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """section, id, user_id and name of every row of the five sections."""
    parts = []
    for name, (table, label, _) in SECTIONS.items():
        rows = tables[table]
        if table == "resume_entries":
            rows = rows.filter(F.col("section") == name)
        parts.append(rows.select(F.lit(name).alias("section"), "id", "user_id", F.col(label).alias("name")))
    return reduce(DataFrame.unionByName, parts)


def _requests(events: DataFrame) -> DataFrame:
    """Requests with their table, the name they give, and why they can never count."""
    op, name = F.col("op"), F.col("name")
    return events.select(
        "seq", "section", "op", F.col("actor_id").alias("actor"), F.col("target_id").alias("id"),
        _by_section({s: F.lit(spec.table) for s, spec in SECTIONS.items()}).alias("table"),
        _by_section({s: field_value(s, spec.name) for s, spec in SECTIONS.items()}).alias("name"),
    ).withColumn("reason", F.when(F.col("table").isNull(), "unknown_section")
                 .when(~op.isin("create", "update", "delete"), "unknown_op")
                 .when((op == "create") & (F.col("actor").isNull() | F.col("id").isNull()), "missing_id")
                 .when((op == "create") & name.isNull(), "missing_name"))


def judge(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """seq, section, op, table, id, actor, ``applied`` and ``reason`` of every request that
    counts or is rejected.  Requests for rows that their user does not own change
    nothing and are left out."""
    requests = _requests(events)
    never = requests.filter("reason is not null")
    requests = requests.filter("reason is null and id is not null and actor is not null")
    # Only rows that a request names, or whose language a request gives, matter.
    stored = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(table).alias("table"), "id", F.col("user_id").alias("actor"),
                             F.col("section") if table == "resume_entries" else
                             F.lit("experience" if table == "candidate_experience" else "education").alias("section"),
                             F.col("language") if table == "resume_entries" else F.lit(None).cast("string").alias("language"))
        for table in SECTION_TABLES])
    named = requests.select("table", "id").distinct()
    asked = requests.filter("section = 'languages' and name is not null").select(
        "actor", F.col("name").alias("language")).distinct()
    stored = stored.join(named, ["table", "id"], "left_semi").unionByName(
        stored.filter("section = 'languages'").join(asked, ["actor", "language"], "left_semi")
        .select(stored.columns)).distinct()
    stored = stored.select("section", "table", "id", "actor", F.col("language").alias("name"), F.lit("stored").alias("op"),
                           F.lit(-1).cast("long").alias("seq"))
    # Nobody but an owner, or whoever asked to create the row, can ever change it.
    claims = stored.unionByName(requests.filter("op = 'create'").drop("reason")).select("table", "id", "actor").distinct()
    log = (requests.drop("reason").join(claims, ["table", "id", "actor"], "left_semi").unionByName(stored)
           .withColumns({"applied": F.lit(True), "was": F.lit(None).cast("boolean"),
                         "reason": F.lit(None).cast("string")}))

    is_language = F.col("section") == "languages"
    op, applied, name = F.col("op"), F.col("applied"), F.col("name")
    while True:
        # What the row held before each request: whose it was, in which section, its language.
        row = F.struct((op != "delete").alias("held"), "actor", "section", name.alias("language"))
        seen = before_each(log.drop("reason"), ["table", "id"], "seq", latest={"row": F.when(applied, row)}).withColumn(
            "own", F.coalesce(F.col("row.held") & (F.col("row.actor") == F.col("actor"))
                              & (F.col("row.section") == F.col("section")), F.lit(False)))
        # How many rows of the user hold the language: those that took it less those that left it.
        change = lambda language, by: F.struct(language.alias("language"), F.lit(by).alias("by"))
        steps = F.array(change(F.when(op != "delete", name), 1),
                        change(F.when(F.col("own") & (op != "create"), F.col("row.language")), -1))
        held = before_each(
            seen.filter(is_language).select("table", "id", "seq", "actor", "applied", F.inline(steps)).filter("language is not null"),
            ["actor", "language"], "seq", total={"holders": F.when(applied, F.col("by")).otherwise(0)})
        held = held.filter("by = 1 and seq >= 0").select(F.col("seq").alias("_seq"), "holders")
        judged = seen.join(held, F.col("seq") == F.col("_seq"), "left")
        mine = (F.col("own") & (F.col("row.language") == name)).cast("int")
        taken = is_language & (F.coalesce("holders", F.lit(0)) - F.coalesce(mine, F.lit(0)) > 0)
        reason = (F.when((op == "create") & F.coalesce("row.held", F.lit(False)), "id_taken")
                  .when((op == "update") & F.col("own") & name.isNull(), "missing_name")
                  .when((op == "create") & taken, "language_taken")
                  .when((op == "update") & F.col("own") & taken, "language_taken"))
        verdict = (op == "stored") | (reason.isNull() & ((op == "create") | F.col("own")))
        log = materialize(judged.select("section", "table", "id", "actor", "name", "op", "seq", applied.alias("was"),
                                        verdict.alias("applied"), F.when(op != "stored", reason).alias("reason")), "sections")
        if log.filter("applied != was").isEmpty():
            break
    kept = ["seq", "section", "op", "table", "id", "actor", "applied", "reason"]
    return log.filter("op != 'stored' and (applied or reason is not null)").select(kept).unionByName(
        never.withColumn("applied", F.lit(False)).select(kept))


def _next_rows(name: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """A table after the applied ``changes`` to it (with section, body and received_at)."""
    sections = {s: spec for s, spec in SECTIONS.items() if spec.table == name}
    types = dict(rows.dtypes)
    fields = {c: [s for s in sections if c in sections[s].fields] for spec in sections.values() for c in spec.fields}
    values = [_by_section({s: field_value(s, c) for s in owners}).cast(types[c]).alias(c) for c, owners in fields.items()]
    made = F.when(F.col("op") == "create", F.col("seq"))
    filled = F.when(F.col("op") != "delete", F.col("seq"))
    last = changes.groupBy(F.col("id").alias("_id")).agg(
        F.max_by("op", "seq").alias("_op"),
        F.max_by(F.struct(*values, F.col("received_at").alias("updated_at")), filled).alias("_set"),
        F.max_by(F.struct("section", F.col("actor").alias("user_id"), F.col("received_at").alias("created_at")), made)
        .alias("_made"))
    merged = rows.join(last, F.col("id") == F.col("_id"), "left")
    stays = merged.filter("_id is null or (_op != 'delete' and _made is null)")
    is_set = F.col("_set").isNotNull()

    def changed(c: str) -> Column:
        if c in fields:
            mine = F.col("section").isin(fields[c]) if "section" in types else F.lit(True)
            return F.when(is_set & mine, F.col(f"_set.{c}")).otherwise(F.col(c))
        return F.when(is_set, F.col("_set.updated_at")).otherwise(F.col(c)) if c == "updated_at" else F.col(c)

    def created(c: str) -> Column:
        source = {"id": "_id", "section": "_made.section", "user_id": "_made.user_id", "created_at": "_made.created_at"}
        return F.col(source[c]) if c in source else F.col(f"_set.{c}") if c in fields or c == "updated_at" else F.lit(None)

    new = last.filter("_op != 'delete' and _made is not null")
    return stays.select(*[changed(c).alias(c) for c in rows.columns]).unionByName(
        new.select(*[created(c).cast(types[c]).alias(c) for c in rows.columns]))


def replay_section_changes(tables: dict[str, DataFrame], events: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(the three section tables after all requests, rejected requests with a reason).

    ``events`` may repeat deliveries.  An update replaces every field of its section;
    fields that a request lacks become NULL."""
    events = distinct_events(events)
    judged = judge(tables, events)
    bodies = events.select(F.col("seq").alias("_seq"), "received_at", "body")
    applied = materialize(judged.filter("applied").join(bodies, F.col("seq") == F.col("_seq")).drop("_seq"), "sections")
    after = {name: _next_rows(name, tables[name], applied.filter(F.col("table") == name)) for name in SECTION_TABLES}
    return after, judged.filter("not applied").select("seq", "section", "op", F.col("actor").alias("actor_id"),
                                                      F.col("id").alias("target_id"), "reason")


def apply_section_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply all requests for resume sections, write the next section tables and the
    rejected requests, and list every row of the five sections."""
    t = catalog(spark, source)
    after, rejects = replay_section_changes({name: t.table(name) for name in SECTION_TABLES}, t.table("section_events"))
    written = write_tables(spark, new_output_dir(spark, "sections", out), {**after, "rejects": rejects})
    return section_rows(written)
