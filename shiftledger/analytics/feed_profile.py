"""Data profiling for the raw records: schema drift and duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.json_text import member_key, member_texts, member_type
from shiftledger.functions.sketches import distinct_sketch
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    literals,
    named_columns,
)
from shiftledger.operators.records import KNOWN_KEYS, parse_objects


def schema_drift(staged: DataFrame) -> DataFrame:
    """Count records per tenant, top-level key and JSON type. Absent known keys are reported as `missing`.

    Most records repeat across runs, so payloads are deduplicated and counted first, then parsed only once.
    """
    payloads = staged.groupBy("company_id", "raw_data").agg(
        *named_columns(
            n_records="count(*)",
            first_seen_at="min(staged_at)",
            last_seen_at="max(staged_at)",
        )
    )
    member_struct = (
        f"struct({member_key('member')} AS key, {member_type('member')} AS type)"
    )
    # Reverse the members so that a duplicate key resolves to its last occurrence.
    members_expr = (
        f"reverse(transform({member_texts('raw_data')}, member -> {member_struct}))"
    )
    parsed = with_columns_once(parse_objects(payloads, ["id"]), members=members_expr)
    known_keys = f"array({literals(KNOWN_KEYS)})"
    fields = with_columns_once(
        with_columns(parsed, sent="members.key").selectExpr(
            "*", f"explode(array_union({known_keys}, sent)) AS field_name"
        ),
        member="get(members, int(array_position(sent, field_name)) - 1)",
    )
    json_type = "coalesce(member.type, 'missing')"
    is_known = f"field_name IN ({literals(KNOWN_KEYS)})"
    return fields.groupBy(
        "company_id",
        "field_name",
        *named_columns(json_type=json_type, is_known=is_known),
    ).agg(
        *named_columns(
            n_records="sum(n_records)",
            first_seen_at="min(first_seen_at)",
            last_seen_at="max(last_seen_at)",
        )
    )


def staging_redundancy(staged: DataFrame) -> DataFrame:
    """Count records, bytes and approximate distinct payloads per tenant. The grand total has a null `company_id`."""
    payload_sketch = distinct_sketch(
        "if(raw_data IS NOT NULL, xxhash64(company_id, raw_data), NULL)"
    )
    per_tenant = staged.groupBy("company_id").agg(
        *named_columns(
            n_records="count(*)",
            raw_bytes="sum(octet_length(raw_data))",
            texts=payload_sketch,
        )
    )
    return per_tenant.rollup("company_id").agg(
        *named_columns(
            n_records="sum(n_records)",
            raw_bytes="coalesce(sum(raw_bytes), 0)",
            n_distinct="hll_sketch_estimate(hll_union_agg(texts))",
        )
    )
