"""Schema of the registry database: persons and addresses.

Both tables are loaded without validation. The keys and rules below describe the cleaned data, so
jobs must not assume that the stored rows satisfy them.
"""

from tablewarden.schema.model import (
    Field,
    ForeignKey,
    Rule,
    Table,
    not_null,
    within_lengths,
)

# Minimal check: an email address only needs an @ with a dot somewhere after it.
EMAIL_FORMAT = Rule("bad_email", "email NOT LIKE '%@%.%'")

_ADDRESS_FIELDS = (
    Field("address_id", "bigint"),
    Field("street", "string", max_length=255),
    Field("house_no", "string", max_length=10),
    Field("postcode", "string", max_length=10),
    Field("city", "string", max_length=255),
    Field("state_code", "string", max_length=10),
)

ADDRESSES = Table(
    "addresses",
    _ADDRESS_FIELDS,
    key=("address_id",),
    rules=(
        not_null("null_id", "address_id"),
        not_null("null_postcode", "postcode"),
        within_lengths("too_long", _ADDRESS_FIELDS),
    ),
    key_holds=False,
)

_PERSON_FIELDS = (
    Field("person_id", "bigint"),
    Field("first_name", "string", max_length=255),
    Field("last_name", "string", max_length=255),
    Field("email", "string", max_length=255),
    Field("address_id", "bigint"),
)

PERSONS = Table(
    "persons",
    _PERSON_FIELDS,
    key=("person_id",),
    foreign_keys=(ForeignKey("unknown_address", "address_id", ADDRESSES),),
    rules=(
        not_null("null_id", "person_id"),
        not_null("null_email", "email"),
        within_lengths("too_long", _PERSON_FIELDS),
        EMAIL_FORMAT,
    ),
    key_holds=False,
)

REGISTRY_TABLES = (PERSONS, ADDRESSES)
