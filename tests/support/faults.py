"""Fault injection helpers that make a job fail on a specific table write."""

from __future__ import annotations

from dataclasses import replace

from shiftledger.plans.warehouse import Warehouse
from shiftledger.sources.files import make_folder


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses a job's `except Exception` handlers."""


def inject_write_failure(
    warehouse: Warehouse, table_name: str, error: BaseException
) -> Warehouse:
    """Return a copy of `warehouse` where writing to `table_name` leaves an incomplete folder and raises `error`."""
    table = getattr(warehouse, table_name)

    class FailingTable(type(table)):
        def _new_folder(self, label: str) -> str:
            make_folder(
                self.spark, f"{super()._new_folder(label)}/part=0of8_2024-03-01"
            )
            raise error

    return replace(warehouse, **{table_name: FailingTable(**vars(table))})
