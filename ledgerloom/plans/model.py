"""The dimensional model as one lazily built object.

:class:`WarehouseModel` builds every cleansed table, dimension and fact from
a raw table source on first use and memoises it, so a job that needs, say,
the purchase-order fact builds each of its six dimensions exactly once.
Nothing is computed until a DataFrame is used, except the surrogate-key
layout of each dimension, which is checkpointed once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.plans import cleanse, dimensions, facts, kpis
from ledgerloom.plans.dimensions import DEFAULT_AS_OF, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from ledgerloom.sources.raw import TableSource

KPI_LAGS = (3, 6)


class WarehouseModel:
    """Silver tables, dimensions, facts and KPI building blocks over one raw
    table source.  ``silver`` and ``dims`` may supply already stored tables,
    which are used instead of rebuilding them."""

    def __init__(self, raw: TableSource, as_of: dt.date = DEFAULT_AS_OF,
                 calendar_start: dt.date = DEFAULT_CALENDAR_START,
                 calendar_end: dt.date = DEFAULT_CALENDAR_END,
                 silver: TableSource | None = None, dims: TableSource | None = None):
        self.raw = raw
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._silver = silver
        self._dims = dims

    # -- silver ---------------------------------------------------------
    def _clean(self, name: str) -> DataFrame:
        if self._silver is not None:
            return self._silver(name)
        source, builder = cleanse.SILVER_BUILDERS[name]
        return builder(self.raw(source))

    @cached_property
    def clean_material(self) -> DataFrame:
        return self._clean("clean_material")

    @cached_property
    def clean_material_plant(self) -> DataFrame:
        return self._clean("clean_material_plant")

    @cached_property
    def clean_stock(self) -> DataFrame:
        return self._clean("clean_stock")

    @cached_property
    def clean_batch_stock(self) -> DataFrame:
        return self._clean("clean_batch_stock")

    @cached_property
    def clean_valuation(self) -> DataFrame:
        return self._clean("clean_valuation")

    @cached_property
    def clean_po_item(self) -> DataFrame:
        return self._clean("clean_po_item")

    @cached_property
    def clean_po_header(self) -> DataFrame:
        return self._clean("clean_po_header")

    @cached_property
    def po_delivery_rollup(self) -> DataFrame:
        return self._clean("po_delivery_rollup")

    @cached_property
    def clean_demand_actual(self) -> DataFrame:
        return self._clean("clean_demand_actual")

    @cached_property
    def latest_demand_forecast(self) -> DataFrame:
        return cleanse.latest_demand_forecast(self.raw("demand_forecast"))

    @cached_property
    def clean_demand_forecast(self) -> DataFrame:
        if self._silver is not None:
            return self._silver("clean_demand_forecast")
        return cleanse.forecast_from_latest(self.latest_demand_forecast)

    @cached_property
    def clean_forecast_snapshot(self) -> DataFrame:
        if self._silver is not None:
            return self._silver("clean_forecast_snapshot")
        return cleanse.snapshots_from_latest(self.latest_demand_forecast)

    @cached_property
    def clean_inspection_lot(self) -> DataFrame:
        return self._clean("clean_inspection_lot")

    @cached_property
    def usage_decision_rollup(self) -> DataFrame:
        return self._clean("usage_decision_rollup")

    def silver_table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- dimensions -----------------------------------------------------
    def _dim(self, name: str, build) -> DataFrame:
        if self._dims is not None:
            return self._dims(name)
        return build()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dim("dim_date", lambda: dimensions.dim_date(
            self.clean_material.sparkSession, self.calendar_start, self.calendar_end))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._dim("dim_product", lambda: dimensions.dim_product(self.clean_material, self.as_of))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._dim("dim_location", lambda: dimensions.dim_location(self.clean_material_plant))

    @cached_property
    def dim_storage(self) -> DataFrame:
        return self._dim("dim_storage", lambda: dimensions.dim_storage(self.clean_stock, self.dim_location))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._dim("dim_supplier", lambda: dimensions.dim_supplier(self.clean_po_header))

    @cached_property
    def dim_currency(self) -> DataFrame:
        return self._dim("dim_currency", lambda: dimensions.dim_currency(self.clean_po_header))

    @cached_property
    def dim_uom(self) -> DataFrame:
        return self._dim("dim_uom", lambda: dimensions.dim_uom(self.clean_material, self.clean_po_item))

    @cached_property
    def dim_batch(self) -> DataFrame:
        return self._dim("dim_batch", lambda: dimensions.dim_batch(self.clean_batch_stock))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._dim("dim_customer", lambda: dimensions.dim_customer(self.clean_demand_actual))

    @cached_property
    def dim_customer_product(self) -> DataFrame:
        return self._dim("dim_customer_product", lambda: dimensions.dim_customer_product(
            self.clean_demand_actual, self.dim_customer, self.dim_product))

    @cached_property
    def dim_location_product(self) -> DataFrame:
        return self._dim("dim_location_product", lambda: dimensions.dim_location_product(
            self.clean_material_plant, self.dim_location, self.dim_product))

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- facts ----------------------------------------------------------
    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.fact_inventory(
            self.clean_stock, self.clean_batch_stock, self.clean_valuation,
            self.dim_product, self.dim_location, self.dim_storage, self.dim_batch, self.as_of)

    @cached_property
    def fact_purchase_order(self) -> DataFrame:
        return facts.fact_purchase_order(
            self.clean_po_item, self.clean_po_header, self.po_delivery_rollup,
            self.dim_product, self.dim_supplier, self.dim_location, self.dim_storage,
            self.dim_currency, self.dim_uom)

    @cached_property
    def fact_demand_actual(self) -> DataFrame:
        return facts.fact_demand_actual(self.clean_demand_actual, self.dim_product, self.dim_customer)

    @cached_property
    def fact_demand_forecast(self) -> DataFrame:
        return facts.fact_demand_forecast(self.clean_demand_forecast, self.dim_product, self.dim_customer)

    @cached_property
    def fact_batch_release_extern(self) -> DataFrame:
        return facts.fact_batch_release_extern(
            self.clean_inspection_lot, self.dim_product, self.dim_location, self.dim_batch)

    @cached_property
    def fact_batch_release_internal(self) -> DataFrame:
        return facts.fact_batch_release_internal(
            self.clean_inspection_lot, self.dim_product, self.dim_location, self.dim_batch)

    @cached_property
    def fact_demand_forecast_snapshot(self) -> DataFrame:
        return facts.fact_demand_forecast_snapshot(
            self.clean_forecast_snapshot, self.dim_product, self.dim_customer)

    def fact(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- KPI building blocks -------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        """Drill-across cells without vintages."""
        return kpis.cell_measures(self.clean_demand_actual, self.clean_demand_forecast)

    @cached_property
    def cells_with_lags(self) -> DataFrame:
        return kpis.cell_measures(self.clean_demand_actual, self.clean_demand_forecast,
                                  self.clean_forecast_snapshot, KPI_LAGS)

    @cached_property
    def monthly(self) -> DataFrame:
        return kpis.monthly_measures(self.cells)

    @cached_property
    def monthly_with_lags(self) -> DataFrame:
        return kpis.monthly_measures(self.cells_with_lags, KPI_LAGS)

    @property
    def last_actual_month(self):
        return kpis.horizon(self.clean_demand_actual)


SILVER_TABLES = tuple(cleanse.SILVER_BUILDERS)
DIMENSION_TABLES = ("dim_date", "dim_product", "dim_location", "dim_storage", "dim_supplier", "dim_currency",
                    "dim_uom", "dim_batch", "dim_customer", "dim_customer_product", "dim_location_product")
FACT_TABLES = ("fact_inventory", "fact_purchase_order", "fact_demand_actual", "fact_demand_forecast",
               "fact_batch_release_extern", "fact_batch_release_internal", "fact_demand_forecast_snapshot")
