"""Lazily built inputs shared by the entry points of one run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import fixes, osm, ratings, visits
from ..sources import tables
from ..sources.stages import cut_lineage


class Inputs:
    """Raw tables of one input folder and the derived tables most reports start from."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def raw_nodes(self) -> DataFrame:
        return tables.read_nodes(self.spark, self.base_dir)

    @cached_property
    def raw_ways(self) -> DataFrame:
        return tables.read_ways(self.spark, self.base_dir)

    @cached_property
    def raw_fixes(self) -> DataFrame:
        return tables.read_scanpoints(self.spark, self.base_dir)

    @cached_property
    def batches(self) -> DataFrame:
        return tables.read_batches(self.spark, self.base_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.base_dir)

    @cached_property
    def nodes(self) -> DataFrame:
        return osm.normalize_nodes(self.raw_nodes)

    @cached_property
    def ways(self) -> DataFrame:
        return osm.normalize_ways(self.raw_ways)

    @cached_property
    def pois(self) -> DataFrame:
        return osm.poi_nodes(self.nodes)

    @cached_property
    def places(self) -> DataFrame:
        """``pois``, written once per run for reports that read them several times."""
        return cut_lineage(self.pois, "places")

    @cached_property
    def members(self) -> DataFrame:
        return osm.poi_way_members(self.ways)

    @cached_property
    def catalog(self) -> DataFrame:
        return osm.catalog(self.places, self.members)

    @cached_property
    def points(self) -> DataFrame:
        return fixes.fix_points(self.raw_fixes)

    @cached_property
    def flat_points(self) -> DataFrame:
        """Clean fixes, written once per run: matching reads them twice, and parsing their texts takes longer than that."""
        return cut_lineage(fixes.flat_points(self.points), "fixes")

    @cached_property
    def place_index(self):
        return visits.place_index(self.places)

    @cached_property
    def visits(self) -> DataFrame:
        """Visit table of the preprocessing job (catalog with repeats)."""
        found = visits.detect(self.flat_points, self.catalog, index=self.place_index)
        return cut_lineage(found.select(*visits.VISIT_COLUMNS, *visits.SOURCE_COLUMNS), "visits")

    @cached_property
    def node_visits(self) -> DataFrame:
        """Visits against the place nodes only (no way repeats)."""
        return visits.detect(self.flat_points, self.places, index=self.place_index)

    @cached_property
    def visit_counts(self) -> DataFrame:
        return visits.counts_by_name(self.visits)

    @cached_property
    def items(self) -> DataFrame:
        """Item dictionary of the catalog (dense ids in name byte order), written once per run."""
        return cut_lineage(ratings.item_dictionary(self.catalog), "items")
