"""Resolve the tenant of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, first_true_condition, named_columns
from shiftledger.operators.lookup import join_lookup


def attach_tenant(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the `company_id` for each row's `company_slug`, or a `tenant_problem` if it cannot be resolved.

    A slug must match exactly one company. Rows with an ambiguous slug are never assigned to a tenant.
    """
    tenant_lookup = (
        companies.withColumnRenamed("slug", "company_slug")
        .groupBy("company_slug")
        .agg(
            *named_columns(
                company_id="if(count(*) = 1, min(company_id), NULL)",
                _matches="count(*)",
            )
        )
    )
    failure_reason = first_true_condition(
        {"unknown_slug": "_matches IS NULL", "ambiguous_slug": "_matches > 1"}
    )
    return with_columns(
        join_lookup(deliveries, tenant_lookup, ["company_slug"]),
        tenant_problem=failure_reason,
    ).drop("_matches")
