"""Staff: staging the user and assignment extracts, current versions, the
primary facility, valid staff and orphans, and the name and time helpers
they rest on.

Both extracts hold several versions per key.  Update times arrive as text in
mixed layouts, so they are parsed first (unparseable times lose every tie), and
each "current" table keeps the newest version per key with ``best_per_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.columns import (
    clean_lower,
    clean_trim,
    coerce_boolean,
    flag_priority,
    is_boolean_text,
    normalize_name,
    parse_text_timestamp,
    text_to_boolean,
)
from caremart.operators.rows import best_per_key, is_true

STG_USERS_COLUMNS = ["user_id", "email", "name", "title", "role", "is_active", "updated_at_text"]
STG_ASSIGNMENT_COLUMNS = [
    "staff_id", "facility_id", "facility_name", "is_primary", "is_active", "updated_at_text", "datedoc_text",
]
USERS_CURRENT_COLUMNS = ["user_id", "email", "name", "title", "role", "is_active", "updated_at_ntz"]
DEDUP_COLUMNS = [
    "staff_id", "facility_id", "facility_name", "is_primary", "is_active", "updated_at_ntz", "datedoc_ntz",
]
PRIMARY_COLUMNS = ["staff_id", "primary_facility_id", "primary_facility", "primary_facility_updated_at_ntz"]
VALID_COLUMNS = [
    "staff_id", "user_id", "email", "name", "name_norm", "title", "role", "is_active",
    "primary_facility", "primary_facility_id", "primary_facility_updated_at_ntz",
]


def stage_users(raw: DataFrame, strict: bool = True, rejected: str | None = None) -> DataFrame:
    """Staged users: ``id`` becomes ``user_id``; trimmed name; trimmed,
    lower-cased email, title and role; coerced active flag; update time kept
    as text.  With ``strict`` an unknown flag text fails the job; otherwise the
    flag is NULL there, and the column named by ``rejected`` keeps the text."""
    active = F.col("isactive_table_users")
    return raw.select(
        F.col("id_table_users").alias("user_id"),
        clean_lower("email_table_users").alias("email"),
        clean_trim("name_table_users").alias("name"),
        clean_lower("title_table_users").alias("title"),
        clean_lower("role_table_users").alias("role"),
        (coerce_boolean(active) if strict else text_to_boolean(active)).alias("is_active"),
        F.col("updated_at_table_users").cast("string").alias("updated_at_text"),
        *([F.when(~is_boolean_text(active), active).alias(rejected)] if rejected else []),
    )


def stage_staff_locations(raw: DataFrame) -> DataFrame:
    """Staged assignments: facility id and trimmed name, flags as booleans
    (0 false, other numbers true), times kept as text."""
    def flag(c: str):
        return coerce_boolean(c, raw.schema[c].dataType, strict=False)

    return raw.select(
        F.col("staff_id_table_stafflocations").alias("staff_id"),
        F.col("location_id_table_stafflocations").alias("facility_id"),
        clean_trim("name_table_stafflocations").alias("facility_name"),
        flag("isprimary_table_stafflocations").alias("is_primary"),
        flag("isactive_table_stafflocations").alias("is_active"),
        F.col("updated_at_table_stafflocations").cast("string").alias("updated_at_text"),
        F.col("datedoc_table_stafflocations").cast("string").alias("datedoc_text"),
    )


def users_current(stg_users: DataFrame) -> DataFrame:
    """The newest version of each user: latest parseable update time, then the
    smallest name, NULLs last; remaining ties are broken on the other columns
    so the choice is stable.  Columns beyond the staged ones stay."""
    extra = [c for c in stg_users.columns if c not in STG_USERS_COLUMNS]
    parsed = stg_users.withColumn("updated_at_ntz", parse_text_timestamp("updated_at_text"))
    order = [
        F.col("updated_at_ntz").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("role").asc_nulls_last(),
        F.col("is_active").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in extra],
    ]
    return best_per_key(parsed, ["user_id"], order).select(*USERS_CURRENT_COLUMNS, *extra)


def staff_facilities_dedup(stg_assign: DataFrame) -> DataFrame:
    """The newest version of each (staff, facility) assignment, active or not."""
    parsed = stg_assign.select(
        "staff_id", "facility_id", "facility_name", "is_primary", "is_active",
        parse_text_timestamp("updated_at_text").alias("updated_at_ntz"),
        parse_text_timestamp("datedoc_text").alias("datedoc_ntz"),
    )
    order = [
        F.col("updated_at_ntz").desc_nulls_last(),
        F.col("datedoc_ntz").desc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("is_primary").asc_nulls_last(),
        F.col("is_active").asc_nulls_last(),
    ]
    return best_per_key(parsed, ["staff_id", "facility_id"], order).select(*DEDUP_COLUMNS)


def staff_primary_facility(dedup: DataFrame) -> DataFrame:
    """One facility per staff member among active assignments: flagged primary
    first (false and NULL rank equal), then the newest, then the smallest name.

    The active filter runs after deduplication, so a newer inactive version
    hides an older active one."""
    order = [
        flag_priority("is_primary").desc(),
        F.col("updated_at_ntz").desc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("facility_id").asc_nulls_last(),
    ]
    best = best_per_key(dedup.filter(is_true("is_active")), ["staff_id"], order)
    return best.select(
        "staff_id",
        F.col("facility_id").alias("primary_facility_id"),
        F.col("facility_name").alias("primary_facility"),
        F.col("updated_at_ntz").alias("primary_facility_updated_at_ntz"),
    )


def staff_valid(primary: DataFrame, current_users: DataFrame) -> DataFrame:
    """Staff with a current user record and a primary facility with an id.

    The primary facility is by construction one of the deduplicated
    assignments, so requiring a non-NULL facility id is all that matching it
    back to them would do.  The user's active flag is kept, not filtered."""
    p = primary.filter(F.col("primary_facility_id").isNotNull())
    u = current_users.withColumnRenamed("user_id", "__uid")
    joined = p.join(u, F.col("staff_id") == F.col("__uid"), "inner")
    return joined.select(
        "staff_id",
        F.col("__uid").alias("user_id"),
        "email",
        "name",
        normalize_name("name").alias("name_norm"),
        "title",
        "role",
        "is_active",
        "primary_facility",
        "primary_facility_id",
        "primary_facility_updated_at_ntz",
    )


def staff_facilities_orphans(primary: DataFrame, current_users: DataFrame) -> DataFrame:
    """Primary-facility rows whose staff member has no current user; a NULL
    staff id counts as an orphan."""
    u = current_users.select(F.col("user_id").alias("__uid"))
    return primary.join(u, F.col("staff_id") == F.col("__uid"), "left_anti").select(*PRIMARY_COLUMNS)


def normalize_staff_names(raw_users: DataFrame) -> DataFrame:
    """Every distinct trimmed user name with its matching form."""
    names = raw_users.select(clean_trim("name_table_users").alias("name")).distinct()
    return names.select("name", normalize_name("name").alias("name_norm"))


def parse_source_timestamps(raw_users: DataFrame, raw_assign: DataFrame) -> DataFrame:
    """Every distinct update-time text of both extracts with its parsed value."""
    assign_texts = raw_assign.select(
        F.explode(F.array("updated_at_table_stafflocations", "datedoc_table_stafflocations")).alias("text")
    )
    texts = (
        raw_users.select(F.col("updated_at_table_users").alias("text"))
        .unionByName(assign_texts)
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", parse_text_timestamp("text").alias("parsed"))


def coerce_flag_values(raw_users: DataFrame) -> DataFrame:
    """Every distinct active-flag text with its boolean and whether it is valid."""
    vals = raw_users.select(F.col("isactive_table_users").alias("raw")).distinct()
    return vals.select("raw", text_to_boolean("raw").alias("value"), is_boolean_text("raw").alias("valid"))


def staff_inputs(raw_users: DataFrame, raw_assign: DataFrame, strict: bool = False):
    """Current users, deduplicated assignments and primary facility, from the
    two raw extracts."""
    current = users_current(stage_users(raw_users, strict=strict))
    dedup = staff_facilities_dedup(stage_staff_locations(raw_assign))
    primary = staff_primary_facility(dedup)
    return current, dedup, primary


def staff_valid_from_raw(raw_users: DataFrame, raw_assign: DataFrame, strict: bool = False) -> DataFrame:
    current, _, primary = staff_inputs(raw_users, raw_assign, strict)
    return staff_valid(primary, current)
