"""Profile the schema of row images: fields, types and keys. Field values are never returned.

``images`` arguments are the output of :func:`changeloom.operators.decoding.to_images`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    is_variant_null,
    isnotnull,
    isnull,
    json_object_keys,
    json_tuple,
    lit,
    map_entries,
    map_zip_with,
    when,
)

from changeloom.functions.expressions import (
    with_pushdown_barrier,
    is_kind,
    named_struct,
)
from changeloom.functions.json_values import json_type, scalars_differ
from changeloom.model import (
    CHILD_KINDS,
    PARENT_KINDS,
    PARENT_UPSERT,
    POSITION_COLUMNS,
    UPSERT_KINDS,
)
from changeloom.operators.decoding import BEFORE, IMAGE
from changeloom.operators.records import (
    count_records_where,
    deduplicate_records,
    build_offset_bitmaps,
)
from changeloom.rules import DEFAULT_RULES, SourceMapping
from changeloom.storage import stage

_COUNTED_TYPES = {
    "n_string": ["string"],
    "n_number": ["number"],
    "n_boolean": ["boolean"],
    "n_nested": ["object", "array"],
    "n_null": ["null"],
}


def summarize_field_lists(events: DataFrame) -> DataFrame:
    """Count each ordered field list in parent upsert images, with first and last seen times."""
    # VARIANT sorts object fields, so read their original order from the raw message.
    images = events.filter(is_kind(PARENT_UPSERT)).select(
        "*", json_tuple("msg_value", "after").alias("image_text")
    )
    field_names = array_join(array_distinct(json_object_keys("image_text")), ",")
    return (
        deduplicate_records(images, "arrival_ts", field_names.alias("member_names"))
        .groupBy("member_names")
        .agg(
            count("*").alias("n_records"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
        )
    )


def count_field_types(images: DataFrame) -> DataFrame:
    """Count how often each image field has each JSON type or is absent, per event kind."""
    # Append a null entry so each image yields one extra row, used to count the images.
    entries = array_append(map_entries(IMAGE.members()), lit(None))
    fields = images.select(*POSITION_COLUMNS, "kind", explode(entries).alias("member"))
    name = col("member.key")
    value_type = json_type(col("member.value"))
    type_counts = (
        count_records_where(col("type").isin(types)).alias(column)
        for column, types in _COUNTED_TYPES.items()
    )
    counts = stage(
        build_offset_bitmaps(
            fields, "kind", name.alias("member_name"), value_type.alias("type")
        )
        .groupBy("kind", "member_name")
        .agg(*type_counts, F.sum("n_records").alias("n_present"))
    ).rows
    image_counts = counts.filter(isnull("member_name")).selectExpr(
        "kind", "n_present AS n_images"
    )
    return (
        counts.filter(isnotnull("member_name"))
        .join(broadcast(image_counts), "kind")
        .selectExpr(
            "kind", "member_name", *_COUNTED_TYPES, "n_images - n_present AS n_absent"
        )
    )


def count_key_sources(
    images: DataFrame, source: SourceMapping = DEFAULT_RULES.source
) -> DataFrame:
    """Count events and transactions by kind, key source field and key parse status."""
    is_upsert = is_kind(PARENT_UPSERT)
    candidates = [
        *((is_kind(*PARENT_KINDS), field) for field in source.parent_key),
        *((is_upsert, field) for field in source.spare_upsert_key),
        (is_kind(*CHILD_KINDS), source.child_parent_key),
    ]

    def classify_key(field: str) -> Column:
        key = IMAGE[field]
        state = (
            when(key.integer() > 0, json_type(key.variant()))
            .when(key.integer().isNull(), "unparsed")
            .otherwise("not_positive")
        )
        return named_struct(key_member=lit(field), key_state=state)

    key_source = coalesce(
        *(
            when(applies & IMAGE[name].is_set(), classify_key(name))
            for applies, name in candidates
        ),
        named_struct(key_member=lit("none"), key_state=lit("none")),
    )
    keyed = images.select("*", with_pushdown_barrier(key=key_source))
    return (
        deduplicate_records(keyed, "tx_id", "kind", "key.*")
        .groupBy("kind", "key_member", "key_state")
        .agg(
            count("*").alias("n_events"),
            count_distinct("tx_id").alias("n_transactions"),
        )
    )


def count_field_changes(images: DataFrame) -> DataFrame:
    """Count the updates that contain, change or null out each image field, per event kind."""
    updates = images.filter(
        is_kind(*UPSERT_KINDS) & (col("op") == "u") & BEFORE.is_object()
    )
    value_pairs = map_zip_with(
        BEFORE.members(),
        IMAGE.members(),
        lambda _, old, new: named_struct(old=old, new=new),
    )
    fields = updates.select(
        *POSITION_COLUMNS, "kind", explode(value_pairs).alias("member_name", "sides")
    )

    old, new = col("sides.old"), col("sides.new")
    is_nulled = (
        old.isNotNull() & ~is_variant_null(old) & (new.isNull() | is_variant_null(new))
    )
    change_flags = scalars_differ(old, new).alias("changed"), is_nulled.alias("nulled")
    return (
        build_offset_bitmaps(fields, "kind", "member_name", *change_flags)
        .groupBy("kind", "member_name")
        .agg(
            F.sum("n_records").alias("n_present"),
            count_records_where(col("changed")).alias("n_changed"),
            count_records_where(col("nulled")).alias("n_nulled"),
        )
    )
