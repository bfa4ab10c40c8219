"""Address deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tablewarden.frames import row_counts
from tablewarden.operators.constraints import flag_orphans
from tablewarden.operators.dedup import (
    with_group_row_number,
    build_id_mapping,
    deduplicate_by_natural_key,
)
from tablewarden.operators.referential import remap_ids
from tablewarden.plans.quality.registry_checks import (
    duplicate_address_rows,
    duplicate_ids,
    find_registry_violations,
)
from tablewarden.schema.registry import ADDRESSES, PERSONS, REGISTRY_TABLES
from tablewarden.sources.layout import with_file_row
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store


def address_survivors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    match_on: Sequence[str] = tuple(ADDRESSES.values),
) -> DataFrame:
    """Deduplicate addresses, keeping the lowest ID, into the `address_survivors` table and view."""
    deduplicated = deduplicate_by_natural_key(
        TableStore(spark, data_dir).read(ADDRESSES), ADDRESSES.id, match_on
    )
    survivors = get_output_store(spark, out_dir).write(
        "address_survivors", deduplicated
    )
    survivors.createOrReplaceTempView("address_survivors")
    return survivors


def address_keep_first(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    match_on: Sequence[str] = ("street", "house_no", "postcode"),
) -> DataFrame:
    """Number the rows in each `match_on` group by ID and write the first of each to `addresses`."""
    addresses = with_file_row(TableStore(spark, data_dir).read(ADDRESSES))
    order_by = [*map(asc_nulls_last, ADDRESSES.columns), "file_row"]
    numbered = with_group_row_number(addresses, match_on, order_by).selectExpr(
        *ADDRESSES.columns, "row_no", "row_no = 1 AS kept"
    )
    deduplicated = numbered.where("kept").select(*ADDRESSES.columns)
    get_output_store(spark, out_dir).write(ADDRESSES.name, deduplicated)
    return numbered


def registry_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    match_on: Sequence[str] = tuple(ADDRESSES.values),
) -> DataFrame:
    """Deduplicate addresses and remap each person's foreign key to the surviving address.

    Issues found in the input are written to `repeated_ids`, `repeated_addresses` and
    `orphaned_persons`. Both cleaned tables are written along with their `row_counts` and
    `remaining_violations`. Returns the persons with two flags: `remapped`, and `orphan` for those
    whose address is missing from the input.
    """
    tables = TableStore(spark, data_dir).read_all(REGISTRY_TABLES)
    addresses = tables[ADDRESSES.name]
    (address_fk,) = PERSONS.foreign_keys
    persons = flag_orphans(tables[PERSONS.name], [address_fk], tables)
    persons = persons.withColumnRenamed(address_fk.name, "orphan")
    deduplicated = materialize(
        deduplicate_by_natural_key(addresses, ADDRESSES.id, match_on)
    )

    with get_output_store(spark, out_dir).draft() as draft:
        written_tables = draft.write_all(
            {
                "repeated_ids": duplicate_ids(spark, data_dir),
                "repeated_addresses": duplicate_address_rows(spark, data_dir),
                "orphaned_persons": persons.where("orphan").drop("orphan"),
                ADDRESSES.name: deduplicated.drop("merged_rows"),
            }
        )
        id_mapping = materialize(
            build_id_mapping(addresses, deduplicated, ADDRESSES.id, match_on)
        )
        remapped_persons = remap_ids(persons, address_fk.column, id_mapping)
        cleaned_tables = {
            ADDRESSES.name: written_tables[ADDRESSES.name],
            PERSONS.name: draft.write(
                PERSONS.name, remapped_persons.select(*PERSONS.columns)
            ),
        }
        violations = find_registry_violations(cleaned_tables)
        draft.write_all(
            {
                "row_counts": row_counts(cleaned_tables),
                "remaining_violations": violations,
            }
        )
    return remapped_persons.select(*PERSONS.columns, "remapped", "orphan")
