"""The warehouse's model graph over one set of inputs.

Each model is a lazy DataFrame built from the ones before it, so any model
(and anything computed from it) is one Catalyst plan from the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from finpanel.session import shared_work_dir
from finpanel.operators.panel import fct_profitability, int_quarterly_metrics
from finpanel.operators.staging import stg_fred_macro, stg_sec_financials
from finpanel.operators.tagging import dim_company, tag_companies, tag_series
from finpanel.sources.tables import Inputs


class Models:
    """Raw tables -> staging -> panel -> marts.

    `reported_facts` and `macro_observations` default to the input tables.  A
    refresh from landed documents passes its landed raw tables, which are
    already tagged, as `tagged_facts` and `tagged_series`.

    With `materialize_panel`, the panel is checkpointed (written under the
    session's checkpoint folder, lineage cut) the first time it is used.
    Reports that read the panel or the fact more than once then compute the
    chain from the raw facts once; the panel has one row per company and
    quarter, so it is small next to the raw facts.
    """

    def __init__(
        self,
        inputs: Inputs,
        reported_facts: DataFrame | None = None,
        macro_observations: DataFrame | None = None,
        tagged_facts: DataFrame | None = None,
        tagged_series: DataFrame | None = None,
        materialize_panel: bool = False,
    ) -> None:
        self.inputs = inputs
        self._reported_facts = reported_facts
        self._macro_observations = macro_observations
        self._tagged_facts = tagged_facts
        self._tagged_series = tagged_series
        self._materialize_panel = materialize_panel

    @cached_property
    def reported_facts(self) -> DataFrame:
        if self._reported_facts is not None:
            return self._reported_facts
        return self.inputs.reported_facts

    @cached_property
    def macro_observations(self) -> DataFrame:
        if self._macro_observations is not None:
            return self._macro_observations
        return self.inputs.macro_observations

    @cached_property
    def companies(self) -> DataFrame:
        return self.inputs.companies

    @cached_property
    def concept_tags(self) -> DataFrame:
        return self.inputs.concept_tags

    @cached_property
    def series_catalog(self) -> DataFrame:
        return self.inputs.series_catalog

    @cached_property
    def tagged_facts(self) -> DataFrame:
        """Raw long fact table: dollar us-gaap facts of mapped concepts of known filers."""
        if self._tagged_facts is not None:
            return self._tagged_facts
        return tag_companies(self.reported_facts, self.concept_tags, self.companies)

    @cached_property
    def tagged_series(self) -> DataFrame:
        """Raw long macro table: observations of catalogued series."""
        if self._tagged_series is not None:
            return self._tagged_series
        return tag_series(self.macro_observations, self.series_catalog)

    @cached_property
    def stg_sec_financials(self) -> DataFrame:
        return stg_sec_financials(self.tagged_facts)

    @cached_property
    def stg_fred_macro(self) -> DataFrame:
        return stg_fred_macro(self.tagged_series, self.series_catalog)

    @cached_property
    def int_quarterly_metrics(self) -> DataFrame:
        panel = int_quarterly_metrics(self.stg_sec_financials, self.stg_fred_macro)
        if self._materialize_panel:
            shared_work_dir(self.inputs.spark)
            panel = panel.checkpoint(eager=True)
        return panel

    @cached_property
    def dim_company(self) -> DataFrame:
        return dim_company(self.companies)

    @cached_property
    def fct_profitability(self) -> DataFrame:
        return fct_profitability(self.int_quarterly_metrics, self.dim_company)
