"""Insert jobs: column defaults, auto-increment ids, insert-ignore, upsert and validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewarden.frames import create_local_dataframe
from tablewarden.operators.changes import (
    assign_ids,
    insert,
    validate_inserts,
    get_rows_to_insert,
    upsert,
)
from tablewarden.plans.changes.log import get_committed_statements
from tablewarden.plans.loading.batch import ParsedBatch
from tablewarden.schema import codes
from tablewarden.schema.hostel import BOOKINGS, GUESTS, SERVICES, STAFF
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.schema.registry import PERSONS, REGISTRY_TABLES
from tablewarden.sources.store import TableStore, get_output_store

# Catalog rows required by every installation. For duplicate ids, the first row is kept.
SEED_SERVICES = (
    (1, "Night stay"),
    (2, "Morning meal"),
    (900, "Sundries"),
    (901, None),
    (900, "Other"),
)


def service_catalog_seed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the seed services whose id does not exist yet, leaving existing rows unchanged."""
    services = TableStore(spark, data_dir).read(SERVICES)
    seed_rows = [(*row, index) for index, row in enumerate(SEED_SERVICES)]
    seed = create_local_dataframe(spark, seed_rows, f"{SERVICES.ddl}, number int")
    merged = insert(
        services, get_rows_to_insert(services, seed, SERVICES, "number"), SERVICES
    )
    get_output_store(spark, out_dir).write(SERVICES.name, merged.drop("inserted"))
    return merged


def staff_insert_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply staff inserts from the change log, filling omitted columns with their defaults.

    Inserts with a null id, a null login or a duplicate key are written to `refused_inserts`.
    """
    db = TableStore(spark, data_dir)
    staff = db.read(STAFF)
    inserts = get_committed_statements(db.read(CHANGE_LOG), STAFF, "insert").selectExpr(
        "seq",
        "staff_id",
        "login_name",
        "new_secret AS secret_value",
        "logged_at AS updated_at",
    )
    is_complete = "staff_id IS NOT NULL AND login_name IS NOT NULL"
    new_rows = get_rows_to_insert(staff, inserts.where(is_complete), STAFF, "seq")
    error_code = (
        f"if({is_complete}, {codes.DUPLICATE_KEY}, {codes.NULL_VALUE}) AS error_code"
    )
    rejected = (
        inserts.selectExpr("seq", "staff_id", "login_name", error_code)
        .join(new_rows, "seq", "left_anti")
        .distinct()
    )
    merged = insert(staff, new_rows, STAFF)
    get_output_store(spark, out_dir).write_all(
        {STAFF.name: merged.drop("inserted"), "refused_inserts": rejected}
    )
    return merged


def booking_auto_numbering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert logged bookings that have no id, assigning ids in log order. Return the new rows."""
    db = TableStore(spark, data_dir)
    bookings = db.read(BOOKINGS)
    inserts = (
        get_committed_statements(db.read(CHANGE_LOG), BOOKINGS, "insert")
        .where("booking_id IS NULL")
        .select("seq", *BOOKINGS.columns)
        .distinct()
    )
    new_rows = assign_ids(inserts, bookings, BOOKINGS, ["seq"])
    merged = insert(bookings, new_rows, BOOKINGS)
    get_output_store(spark, out_dir).write(BOOKINGS.name, merged.drop("inserted"))
    return new_rows


def guests_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert imported guests whose id does not exist yet, keeping the first line per id.

    Also writes `guest_insert_rejects`, and `insert_report` with added and ignored line counts.
    """
    db = TableStore(spark, data_dir)
    guests = db.read(GUESTS)
    batch = ParsedBatch.delivered(db, GUESTS)
    new_rows = get_rows_to_insert(
        guests, batch.rows.select(*GUESTS.columns, "raw_id"), GUESTS, "raw_id"
    )
    merged = insert(guests, new_rows, GUESTS)
    report = (
        batch.rows.selectExpr("count(*) AS lines")
        .withColumn("added", new_rows.selectExpr("count(*)").scalar())
        .selectExpr("added AS lines_added", "lines - added AS lines_ignored")
    )
    get_output_store(spark, out_dir).write_all(
        {
            GUESTS.name: merged.drop("inserted"),
            "guest_insert_rejects": batch.malformed,
            "insert_report": report,
        }
    )
    return merged


def guests_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    overwrite: Sequence[str] = ("street", "postcode", "city", "phone"),
) -> DataFrame:
    """Upsert imported guests: insert new ids and update the contact details of existing ones."""
    db = TableStore(spark, data_dir)
    batch = ParsedBatch.delivered(db, GUESTS)
    merged = upsert(db.read(GUESTS), batch.rows, GUESTS, "raw_id", overwrite)
    get_output_store(spark, out_dir).write_all(
        {GUESTS.name: merged.drop("effect"), "guest_upsert_rejects": batch.malformed}
    )
    return merged


def persons_checked_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert imported persons that satisfy the registry constraints. Return each row's status.

    Rejected rows are written to `refused_persons` with their error code, and malformed lines to
    `person_insert_rejects`.
    """
    db = TableStore(spark, data_dir)
    tables = db.read_all(REGISTRY_TABLES)
    batch = ParsedBatch.delivered(db, PERSONS)
    persons = tables[PERSONS.name]
    validated = validate_inserts(persons, batch.rows, PERSONS, "raw_id", tables)
    merged = insert(persons, validated.where("error_code IS NULL"), PERSONS)
    get_output_store(spark, out_dir).write_all(
        {
            PERSONS.name: merged.drop("inserted"),
            "refused_persons": validated.where("error_code IS NOT NULL"),
            "person_insert_rejects": batch.malformed,
        }
    )
    return validated.selectExpr(
        "raw_id", "person_id", "error_code IS NULL AS accepted", "error_code"
    )
