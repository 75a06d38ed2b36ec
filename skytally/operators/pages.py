"""Airport pages: decoding airports and runways from them, and accounting for what does not fit.

A payload is `{"items": [airport, ...]}`. An airport is an object with the paths of `schemas.AIRPORT_FIELDS`
and `runways`, a list of objects with the paths of `schemas.RUNWAY_FIELDS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    json_object_keys,
    lit,
    posexplode,
    when,
)

from skytally.functions.documents import (
    extract_array_elements,
    extract_field,
    is_object,
    parse_json_object,
)
from skytally.functions.geo import has_valid_coordinates
from skytally.operators.ranking import get_max_row_per_key
from skytally.schemas import AIRPORT_FIELDS, AIRPORTS, RUNWAY_FIELDS, Field
from skytally.workspace import materialize_and_measure

# Runways stay text until they are exploded, so that one bad runway does not take the others with it.
_RUNWAYS_FIELD = Field("runways", "array<string>", "runways")
_ITEM_FIELDS = (*AIRPORT_FIELDS, _RUNWAYS_FIELD)

DECLARED_KEYS = sorted({field.path.partition(".")[0] for field in _ITEM_FIELDS})


def explode_page_items(messages: DataFrame) -> DataFrame:
    """One row per element of a page's `items`: the message's other columns, `item_index` and `item_json`."""
    carried = [name for name in messages.columns if name != "json_value"]
    items = extract_array_elements(col("json_value").cast("string"), "items")
    exploded = messages.select(
        *carried, posexplode(items).alias("item_index", "item_json")
    )
    return exploded.withColumn("item_index", col("item_index").cast("bigint"))


def decode_items(messages: DataFrame, only: list[str] | None = None) -> DataFrame:
    """`page_items` with the airport columns and the undecoded `runways`, or with `only` some of them."""
    fields = [field for field in _ITEM_FIELDS if only is None or field.name in only]
    items = explode_page_items(messages)
    # Behind a generator the parse cannot be copied into later filters, so each item is parsed once.
    parsed = items.withColumn(
        "item", explode(array(parse_json_object("item_json", fields)))
    )
    decoded = parsed.select(
        *items.columns, *(extract_field("item", field) for field in fields)
    )
    if _RUNWAYS_FIELD not in fields:
        return decoded
    return decoded.withColumn(
        "runways", extract_array_elements(col("item_json"), "runways", col("runways"))
    )


def decode_airports(messages: DataFrame) -> DataFrame:
    """Items as rows of the airports table. An item that is no object gives a row of nulls."""
    return decode_items(messages, list(AIRPORTS)).select(*AIRPORTS)


def explode_runways(items: DataFrame) -> DataFrame:
    """The `runways` of decoded items as rows of the runways table."""
    runways = items.select(
        col("api_id").alias("airport_api_id"), explode("runways").alias("runway_json")
    )
    parsed = runways.withColumn(
        "runway", parse_json_object("runway_json", RUNWAY_FIELDS)
    )
    return parsed.select(
        "airport_api_id", *(extract_field("runway", field) for field in RUNWAY_FIELDS)
    )


def decode_runways(messages: DataFrame) -> DataFrame:
    """The runways of all items, each with its airport's id."""
    return explode_runways(decode_items(messages, ["api_id", "runways"]))


def get_latest_runway_lists(messages: DataFrame) -> DataFrame:
    """`api_id` and undecoded `runways` of each delivered airport's newest item."""
    newest_first = ["updated_at", "version", "message_id", "item_index"]
    items = decode_items(
        messages, ["api_id", "updated_at", "version", "runways"]
    ).filter("api_id IS NOT NULL")
    newest = get_max_row_per_key(
        items.select("api_id", *newest_first, "runways"), ["api_id"], newest_first
    )
    return newest.select("api_id", "runways")


def validate_items(messages: DataFrame) -> DataFrame:
    """Decoded items with the `reason` why they cannot be used, or null. Only those with one keep `item_json`."""
    judged = decode_items(messages, list(AIRPORTS)).withColumn(
        "reason", _item_rejection_reason()
    )
    return judged.withColumn(
        "item_json", when(col("reason").isNotNull(), col("item_json"))
    )


def summarize_field_usage(messages: DataFrame) -> DataFrame:
    """Per top-level key that items really carry: whether it is decoded, how often it comes and since when."""
    objects = explode_page_items(messages).filter(is_object(col("item_json")))
    # Every object also yields a null key, whose count is the number of objects.
    keys = array_union(json_object_keys("item_json"), array(lit(None).cast("string")))
    usage, measured = materialize_and_measure(
        objects.select("received_at", explode(keys).alias("field"))
        .groupBy("field")
        .agg(count("*").alias("items"), F.min("received_at").alias("first_seen")),
        objects=F.max("items"),
    )
    return usage.filter("field IS NOT NULL").select(
        "field",
        col("field").isin(DECLARED_KEYS).alias("declared"),
        "items",
        (col("items") / lit(measured["objects"])).alias("share"),
        "first_seen",
    )


def _item_rejection_reason() -> Column:
    api_id = col("api_id")
    return (
        when(~is_object(col("item_json")), "not_object")
        .when(api_id.isNull() | (api_id == ""), "no_id")
        .when(~has_valid_coordinates().eqNullSafe(True), "bad_coordinates")
        .when(col("updated_at").isNull(), "bad_updated_at")
    )
