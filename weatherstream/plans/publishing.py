"""Publish landed objects to the topic, keyed by city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from weatherstream.errors import EmptyKeyListError, raise_on_rejects
from weatherstream.functions.evaluation import evaluate_once
from weatherstream.functions.json_text import (
    is_empty_document,
    is_value,
    get_string_field,
)
from weatherstream.functions.object_keys import object_key
from weatherstream.operators.joins import salted_join
from weatherstream.scratch import materialise
from weatherstream.sources.tables import TableSpec, Table
from weatherstream.sources.topic import Topic

REJECTED_OBJECTS = TableSpec(
    "rejected_objects",
    {"object_key": "string", "verdict": "string", "body_text": "string"},
)

PUBLISHABLE = "publishable"
EMPTY = "empty"


def classify_objects(objects: DataFrame) -> DataFrame:
    """Add each document's `city` and a `verdict`: publishable, empty, not_json or no_city."""
    body = col("body_text")
    verdict = (
        when(col("city").isNotNull(), PUBLISHABLE)
        .when(is_empty_document(body), EMPTY)
        .when(~is_value(body), "not_json")
        .otherwise("no_city")
    )
    with_city = objects.withColumn(
        "city", evaluate_once(get_string_field(body, "city"))
    )
    return with_city.withColumn("verdict", verdict)


def audit_objects(objects: DataFrame) -> DataFrame:
    """Classify each object, derive its expected key from its city and time, and flag mismatches."""
    observed_time = get_string_field(col("body_text"), "current", "time")
    return (
        classify_objects(objects)
        .withColumn("expected_key", object_key(col("city"), observed_time))
        .select("object_key", "put_id", "verdict", "expected_key")
        .withColumn("misfiled", col("expected_key") != col("object_key"))
    )


def publish(
    key_list: DataFrame,
    objects: DataFrame,
    topic: Topic,
    quarantine: Table,
    strict: bool = False,
    on: Sequence[str] = ("object_key",),
) -> DataFrame:
    """Publish the object for each entry in `key_list` to `topic` and return the published entries.

    `objects` must have one `body_text` per join key `on`. The body is published unchanged, once
    per entry. Empty documents are skipped. Missing and invalid objects are written to
    `quarantine` or, in `strict` mode, fail the job before anything is published.
    """
    if key_list.isEmpty():
        raise EmptyKeyListError("there are no object keys to publish")
    classified = classify_objects(objects.select(*on, "body_text"))
    entries = materialise(
        salted_join(key_list, classified, on, key_list.columns, "left").fillna(
            {"verdict": "missing", "body_text": ""}
        )
    )

    rejected = entries.filter(~col("verdict").isin(PUBLISHABLE, EMPTY))
    if strict:
        raise_on_rejects(rejected, "unusable landed object", ["object_key", "verdict"])
    reject_columns = list(REJECTED_OBJECTS.columns)
    quarantine.insert_missing(
        rejected.select(*reject_columns).distinct(), reject_columns
    )

    messages = entries.filter(col("verdict") == PUBLISHABLE).select(
        *key_list.columns,
        col("city").alias("msg_key"),
        col("body_text").alias("msg_value")
    )
    topic.publish(
        messages.select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
        )
    )
    return messages
