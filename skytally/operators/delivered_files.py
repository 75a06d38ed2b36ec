"""Parse incoming CSV and JSON files, provided as rows with a `file_id` and the file's `content`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    forall,
    from_csv,
    posexplode,
    split,
    when,
)

from skytally.functions.clock import parse_iso_timestamp
from skytally.functions.documents import (
    extract_array_elements,
    extract_field,
    is_object,
    parse_json_object,
)
from skytally.functions.values import trim_to_null
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_max_row_per_key
from skytally.schemas import AIRCRAFT_REFS, CONTACT_FIELDS

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}


def parse_csv_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """Parse each non-empty line after the header into `file_id`, `line` and a `record` struct of string fields.

    The corrupt record column, `record.misfit`, is null if and only if the line's field count matches `columns`.
    """
    lines = files.select(
        "file_id", posexplode(split("content", r"\r?\n")).alias("line_no", "line")
    )
    record = from_csv(
        "line",
        ", ".join(f"{name} string" for name in [*columns, "misfit"]),
        _CSV_OPTIONS,
    )
    # Wrapping from_csv in a generator stops Catalyst from inlining it into later filters, so each line is parsed once.
    parsed_once = explode(array(record))
    return lines.filter("line_no > 0 AND line != ''").select(
        "file_id", "line", parsed_once.alias("record")
    )


def aircraft_records(files: DataFrame) -> DataFrame:
    """Parse aircraft files into one row per line with its validation `status`, typed fields (if valid) and raw text."""
    raw_fields = {name: col(f"record.{name}") for name in AIRCRAFT_REFS}
    typed_fields = raw_fields | {
        "seats": raw_fields["seats"].try_cast("bigint"),
        "updated_at": parse_iso_timestamp(raw_fields["updated_at"]),
    }
    status = (
        when(col("record.misfit").isNotNull(), "field_count")
        .when(trim_to_null(raw_fields["icao24"]).isNull(), "no_address")
        .when(
            raw_fields["seats"].isNotNull() & typed_fields["seats"].isNull(),
            "bad_value",
        )
        .when(
            raw_fields["updated_at"].isNotNull() & typed_fields["updated_at"].isNull(),
            "bad_value",
        )
        .otherwise("ok")
    )
    fields = (
        when(col("status") == "ok", value).alias(name)
        for name, value in typed_fields.items()
    )
    records = parse_csv_records(files, list(AIRCRAFT_REFS)).withColumn("status", status)
    return records.select("file_id", "status", *fields, "line")


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the rows from `aircraft_records` that failed validation, with their raw text."""
    return records.filter("status != 'ok'").select("file_id", "status", "line")


def parse_contacts(files: DataFrame) -> DataFrame:
    """Parse JSON files into one row per contact, skipping any file that is not an array of objects."""
    objects = when(forall("elements", is_object), col("elements"))
    return (
        files.filter("file_type = 'json'")
        .select("file_id", extract_array_elements(col("content")).alias("elements"))
        .select("file_id", explode(objects).alias("text"))
        .withColumn("person", parse_json_object("text", CONTACT_FIELDS))
        .select(
            "file_id", *(extract_field("person", field) for field in CONTACT_FIELDS)
        )
    )


def get_latest_emails(files: DataFrame) -> DataFrame:
    """Return the latest non-null `csv_email` for each `id` in the CSV files, based on `file_id`."""
    emails = (
        parse_csv_records(files.filter("file_type = 'csv'"), ["id", "email"])
        .filter("record.misfit IS NULL")
        .select(
            col("record.id").try_cast("bigint").alias("id"),
            "file_id",
            col("record.email").alias("csv_email"),
        )
        .dropna()
    )
    return get_max_row_per_key(emails, ["id"], ["file_id"]).drop("file_id")


def join_contacts_with_emails(files: DataFrame) -> DataFrame:
    """Enrich the JSON contacts with their latest email from the CSV files, where available."""
    return Lookup(get_latest_emails(files), ["id"]).join(parse_contacts(files))
