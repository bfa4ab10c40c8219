"""Guest and staff listings sorted by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, when

from tablewarden.functions.collation import phonebook_key, unicode_key
from tablewarden.operators.ordering import with_row_number, with_rank
from tablewarden.schema.hostel import GUESTS, STAFF
from tablewarden.sources.store import TableStore


def guest_register_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and number all guests by last name, ignoring case and accents."""
    return _build_guest_register(TableStore(spark, data_dir), unicode_key("last_name"))


def guest_register_phonebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and number all guests in German phone-book order, where ö sorts as oe."""
    return _build_guest_register(
        TableStore(spark, data_dir), phonebook_key("last_name")
    )


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number staff by active status (active first) and login name, omitting their secrets.

    `active_pos` is the row number among active staff only. Their rows are contiguous in the sort
    order, so it is computed as `pos` minus the number of rows that sort before them.
    """
    output_columns = [
        "staff_id",
        "login_name",
        "first_name",
        "last_name",
        "deactivated_on",
        "is_active",
    ]
    staff = TableStore(spark, data_dir).read(STAFF).select(*output_columns)
    active_offset = staff.selectExpr("count_if(is_active > 1)").scalar()
    order_by = [desc_nulls_last("is_active"), unicode_key("login_name"), "staff_id"]
    active_pos = when(col("is_active") == 1, col("pos") - active_offset)
    return with_row_number(staff, order_by).withColumn("active_pos", active_pos)


def _build_guest_register(store: TableStore, sort_key: Column) -> DataFrame:
    guests = store.read(GUESTS).select("guest_id", "last_name", "first_name")
    ranked = with_rank(guests, [sort_key], ["guest_id"], "name_rank")
    return ranked.select(*guests.columns, "name_rank", "pos")
